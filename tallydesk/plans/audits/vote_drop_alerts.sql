SELECT statepostal, feed, county_id_sos, precinct_id, office_id, district, cand_order, fetched_at, full_name,
    votecount, previous_at, previous_votecount, previous_votecount - votecount AS votes_lost, (
        SELECT min(later.fetched_at) FROM state_entries later
        WHERE later.race = e.race AND later.cand_order IS NOT DISTINCT FROM e.cand_order
            AND later.fetched_at > e.fetched_at AND later.votecount >= e.previous_votecount
    ) AS recovered_at
FROM (
    SELECT *, lag(fetched_at) OVER history AS previous_at, lag(votecount) OVER history AS previous_votecount
    FROM state_entries WHERE votecount IS NOT NULL
    WINDOW history AS (PARTITION BY race, cand_order ORDER BY fetched_at)
) e
WHERE votecount < previous_votecount
