WITH polls AS (
    SELECT raceid, reportingunitid, fetched_at, sum(votes) AS total,
        coalesce(first(precinctsreportingpct ORDER BY votes DESC, winner DESC, record_no), 0) AS progress
    FROM wire_general GROUP BY ALL
)
SELECT raceid, reportingunitid, min(fetched_at) FILTER (total > 0) AS first_votes_at,
    min(fetched_at) FILTER (progress >= 0.5) AS half_at, min(fetched_at) FILTER (progress >= 0.9) AS ninety_at,
    min(fetched_at) FILTER (progress >= 1) AS complete_at, last(progress ORDER BY fetched_at) AS last_progress
FROM polls GROUP BY ALL
