WITH from_states AS (
    SELECT *, CASE feed WHEN 'us_house' THEN 'U.S. House' WHEN 'state_senate' THEN 'State Senate'
            WHEN 'state_house' THEN 'State House' END AS officename,
        regexp_replace(strip_accents(lower(regexp_replace(full_name, '"[^"]*"', '', 'g'))), '[^a-z]', '', 'g') AS bare
    FROM state_current WHERE officename IS NOT NULL AND full_name IS NOT NULL AND party IS DISTINCT FROM 'WI'
), from_wire AS (
    SELECT *, nullif(regexp_extract(seatname, 'District (\d+[A-Z]*)', 1), '') AS district, regexp_replace(
        strip_accents(lower(regexp_replace(concat(first_name, last_name), '"[^"]*"', '', 'g'))), '[^a-z]', '', 'g'
    ) AS bare
    FROM wire_current
)
SELECT s.statepostal, feed, line_no, full_name, raceid, candidateid, winner, levenshtein(s.bare, w.bare)::INT AS n_edits
FROM from_states s
LEFT JOIN from_wire w ON w.statepostal = s.statepostal AND w.officename = s.officename AND w.district = s.district
    AND levenshtein(s.bare, w.bare) <= 3
QUALIFY row_number() OVER (PARTITION BY s.statepostal, feed, line_no ORDER BY n_edits, record_no) = 1
