WITH tiers AS (
    SELECT tier, if(tier = 'nation', NULL, e.statepostal) AS statepostal,
        if(tier = 'county', e.county_id_sos, NULL) AS county_id_sos, party, sum(votes)::BIGINT AS votes,
        count(DISTINCT [e.statepostal, e.county_id_sos, precinct_id]) AS n_precincts
    FROM state_current e, unnest(['county', 'state', 'nation']) AS levels(tier)
    WHERE feed = 'precinct' AND office_id = '0101' GROUP BY 1, 2, 3, 4
)
SELECT tier, statepostal, county_id_sos, party, county_name, votes,
    votes / nullif(sum(votes) OVER (PARTITION BY tier, statepostal, county_id_sos), 0) AS vote_share, n_precincts
FROM tiers LEFT JOIN coded_counties USING (statepostal, county_id_sos)
