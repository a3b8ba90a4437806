SELECT statepostal, time_bucket(INTERVAL 15 MINUTE, updated_at) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS n_updates, max(updated_at) AS last_update_at
FROM (SELECT DISTINCT statepostal, raceid, reportingunitid, updated_at FROM wire_records WHERE updated_at IS NOT NULL)
GROUP BY statepostal, window_start
