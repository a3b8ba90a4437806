WITH entries AS (
    SELECT *, votes > 0 AND NOT bool_or(winner) OVER (PARTITION BY fetched_at, statepostal)
        AND count(*) OVER (PARTITION BY fetched_at, statepostal ORDER BY votes DESC) = 1 AS leads
    FROM wire_general JOIN state_votes ON abbreviation = statepostal
    WHERE officename = 'President' AND unit_level = 'state'
), states AS (
    SELECT fetched_at, last_name, statepostal, electvotes, bool_or(winner) AS is_called, bool_or(leads) AS is_leading
    FROM entries GROUP BY ALL
), tallies AS (
    SELECT fetched_at, last_name, sum(if(is_called, electvotes, 0))::BIGINT AS called_ev,
        sum(if(is_leading, electvotes, 0))::BIGINT AS leading_ev
    FROM (SELECT DISTINCT fetched_at, unnest(['Tervane', 'Okravel']) AS last_name FROM wire_general)
    LEFT JOIN states USING (fetched_at, last_name) GROUP BY ALL
)
SELECT *, called_ev - lag(called_ev) OVER (PARTITION BY last_name ORDER BY fetched_at) AS called_change,
    called_ev > (SELECT coalesce(sum(electvotes), 0) / 2 FROM state_votes) AS has_majority
FROM tallies
