WITH in_force AS (
    SELECT statepostal, county_id_sos, precinct_id, office_id, district, cand_order,
        last(votecount ORDER BY fetched_at, line_no) AS votes
    FROM typed_lines WHERE feed = 'precinct' AND votecount IS NOT NULL GROUP BY ALL
)
SELECT statepostal, county_id_sos, office_id, district, cand_order, county_name, sum(votes)::BIGINT AS votes,
    count(*) AS n_precincts
FROM in_force LEFT JOIN coded_counties USING (statepostal, county_id_sos) GROUP BY ALL
