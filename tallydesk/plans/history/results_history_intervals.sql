WITH polls AS (
    SELECT election, fetched_at, lead(fetched_at) OVER (PARTITION BY election ORDER BY fetched_at) AS next_at
    FROM wire_entries GROUP BY election, fetched_at
), marked AS (
    SELECT *, to_json([votecount, precinctsreporting, winner::BIGINT]) AS figures,
        (lag(next_at) OVER history = fetched_at AND lag(figures) OVER history = figures) IS NOT TRUE AS opens
    FROM wire_entries JOIN polls USING (election, fetched_at)
    WINDOW history AS (PARTITION BY election, raceid, reportingunitid, candidateid ORDER BY fetched_at)
), runs AS (
    SELECT *, max(if(opens, fetched_at, NULL)) OVER (
        PARTITION BY election, raceid, reportingunitid, candidateid ORDER BY fetched_at
    ) AS valid_from
    FROM marked
)
SELECT election, raceid, reportingunitid, candidateid, valid_from, last(next_at ORDER BY fetched_at) AS valid_to,
    count(*) AS n_polls, votecount, precinctsreporting, winner
FROM runs GROUP BY ALL
