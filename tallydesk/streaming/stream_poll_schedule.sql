WITH numbered AS (
    SELECT statepostal, fetched_at, row_number() OVER (PARTITION BY statepostal ORDER BY fetched_at) AS poll_no
    FROM state_results GROUP BY statepostal, fetched_at
)
SELECT *, poll_no % 5 = 1 AS is_due, min(fetched_at) OVER (PARTITION BY statepostal, (poll_no - 1) // 5) AS shown_at
FROM numbered
