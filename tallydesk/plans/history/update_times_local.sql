SELECT election, fetched_at, statepostal, officename, updated_at,
    strftime(local, '%b ') || lpad(day(local)::VARCHAR, 2, ' ') || strftime(local, ', %I:%M %p') AS updated_text,
    n_unreadable
FROM (
    SELECT election, fetched_at, statepostal, officename, max(e.updated_at) AS updated_at,
        timezone('America/Chicago', timezone('UTC', max(e.updated_at))) AS local,
        count(*) - count(e.updated_at) AS n_unreadable
    FROM wire_entries e GROUP BY ALL
)
