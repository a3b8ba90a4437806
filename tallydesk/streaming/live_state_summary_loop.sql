WITH polls AS (
    SELECT statepostal, fetched_at, count(*) AS n_rows,
        to_json(list([votecount_text, reporting_text] ORDER BY feed_no, line_no)) AS counts,
        counts IS DISTINCT FROM lag(counts) OVER (PARTITION BY statepostal ORDER BY fetched_at) AS is_new
    FROM local_lines GROUP BY statepostal, fetched_at
)
SELECT statepostal, fetched_at, n_rows, if(is_new, 'published', 'unchanged') AS outcome,
    max(if(is_new, fetched_at, NULL)) OVER (PARTITION BY statepostal ORDER BY fetched_at) AS serving_version
FROM polls
