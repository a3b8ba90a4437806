WITH appearances AS (
    SELECT *, max(fetched_at) OVER (PARTITION BY statepostal, feed) AS last_applied,
        to_json([votecount, precinctsreporting]) AS figures,
        figures <> lag(figures) OVER (PARTITION BY race, cand_order ORDER BY fetched_at) AS is_update
    FROM state_entries JOIN state_downloads USING (statepostal, feed, fetched_at) WHERE n_chars > 100
)
SELECT statepostal, feed, county_id_sos, precinct_id, office_id, district, cand_order,
    last(full_name ORDER BY fetched_at) AS full_name, last(votecount ORDER BY fetched_at) AS votecount,
    last(precinctsreporting ORDER BY fetched_at) AS precinctsreporting, min(fetched_at) AS first_seen_at,
    max(fetched_at) AS last_seen_at, count(*) FILTER (is_update) AS n_updates,
    max(fetched_at) < max(last_applied) AS is_removed
FROM appearances GROUP BY ALL
