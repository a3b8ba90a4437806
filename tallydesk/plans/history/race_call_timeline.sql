SELECT raceid, reportingunitid, candidateid, fetched_at, if(winner, 'called', 'retracted') AS event_kind, statepostal,
    officename, last_name, votes,
    votes - coalesce(max(votes) OVER (
        PARTITION BY raceid, reportingunitid, fetched_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ), 0) AS vote_lead,
    precinctsreportingpct
FROM wire_general WHERE unit_level IN ('state', 'national')
QUALIFY winner <> lag(winner, 1, false) OVER (PARTITION BY raceid, reportingunitid, candidateid ORDER BY fetched_at)
