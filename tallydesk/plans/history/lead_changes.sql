WITH leaders AS (
    SELECT raceid, reportingunitid, fetched_at, arg_max(candidateid, votes) AS new_candidateid, max(votes, 2) AS top
    FROM wire_general GROUP BY ALL HAVING top[1] > 0 AND top[1] IS DISTINCT FROM top[2]
), changes AS (
    SELECT *, lag(new_candidateid) OVER (PARTITION BY raceid, reportingunitid ORDER BY fetched_at) AS old_candidateid
    FROM leaders QUALIFY old_candidateid <> new_candidateid
)
SELECT raceid, reportingunitid, fetched_at,
    row_number() OVER (PARTITION BY raceid, reportingunitid ORDER BY fetched_at) AS change_no,
    old_candidateid, new_candidateid, top[1] - coalesce(top[2], 0) AS vote_gap
FROM changes
