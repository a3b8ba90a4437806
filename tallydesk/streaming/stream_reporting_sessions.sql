WITH updates AS (
    SELECT statepostal, reportingunitid, updated_at,
        lag(updated_at) OVER (PARTITION BY statepostal, reportingunitid ORDER BY updated_at) AS before
    FROM wire_records WHERE election = 'general' AND unit_level = 'county' AND updated_at IS NOT NULL
    GROUP BY statepostal, reportingunitid, updated_at
), in_sessions AS (
    SELECT *, max(if(updated_at <= before + INTERVAL 60 MINUTE, NULL, updated_at)) OVER (
        PARTITION BY statepostal, reportingunitid ORDER BY updated_at
    ) AS first_update_at
    FROM updates
)
SELECT statepostal, reportingunitid, first_update_at, max(updated_at) AS last_update_at, count(*) AS n_updates
FROM in_sessions GROUP BY ALL
