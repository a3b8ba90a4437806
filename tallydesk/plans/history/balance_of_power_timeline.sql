WITH entries AS (
    SELECT *, votes > 0 AND NOT bool_or(winner) OVER (PARTITION BY fetched_at, raceid, reportingunitid)
        AND count(*) OVER (PARTITION BY fetched_at, raceid, reportingunitid ORDER BY votes DESC) = 1 AS leads
    FROM wire_general WHERE unit_level = 'state'
), seats AS (
    SELECT fetched_at, officename, if(officename LIKE 'U.S.%', 'US', statepostal) AS area, party, winner, leads,
        0 AS held
    FROM entries WHERE officename IN ('U.S. Senate', 'U.S. House', 'State Senate', 'State House') AND party IS NOT NULL
    UNION ALL
    SELECT DISTINCT fetched_at, officename, 'US', holdovers.party, false, false, held
    FROM entries, (VALUES ('Dem', 33), ('GOP', 30), ('Ind', 2)) AS holdovers(party, held)
    WHERE officename = 'U.S. Senate'
)
SELECT fetched_at, officename, area, party, count(*) FILTER (winner) AS n_called, count(*) FILTER (leads) AS n_leading,
    sum(held)::BIGINT AS n_holdover, n_called + n_holdover AS n_seats
FROM seats GROUP BY fetched_at, officename, area, party
