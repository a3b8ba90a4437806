WITH sides AS (
    SELECT e.*, previous_at, fetched_at AS newer_at, true AS is_new
    FROM state_entries e JOIN state_downloads USING (statepostal, feed, fetched_at) WHERE previous_at IS NOT NULL
    UNION ALL
    SELECT e.*, fetched_at, next_at, false
    FROM state_entries e JOIN state_downloads USING (statepostal, feed, fetched_at) WHERE next_at IS NOT NULL
)
SELECT statepostal, feed, newer_at AS fetched_at, county_id_sos, precinct_id, office_id, district, cand_order,
    previous_at,
    CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_new) THEN 'added' ELSE 'removed' END AS change_kind,
    max(votecount) FILTER (NOT is_new) AS old_votecount, max(votecount) FILTER (is_new) AS new_votecount,
    max(precinctsreporting) FILTER (NOT is_new) AS old_reporting,
    max(precinctsreporting) FILTER (is_new) AS new_reporting
FROM sides GROUP BY ALL
HAVING count(*) = 1 OR old_votecount IS DISTINCT FROM new_votecount OR old_reporting IS DISTINCT FROM new_reporting
