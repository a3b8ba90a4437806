WITH renames AS (
    SELECT statepostal, target_name AS full_name, last(new_value ORDER BY entered_at, override_id) AS new_value
    FROM desk_overrides WHERE kind = 'rename' AND new_value IS NOT NULL GROUP BY ALL
)
SELECT statepostal, full_name, coalesce(new_value, full_name) AS repaired_name,
    repaired_name <> full_name AS was_repaired, regexp_matches(repaired_name, '[ÃÂ][\x{80}-\x{BF}]') AS still_garbled,
    n_lines
FROM (SELECT statepostal, full_name, count(*) AS n_lines FROM state_lines WHERE full_name IS NOT NULL GROUP BY ALL)
LEFT JOIN renames USING (statepostal, full_name)
