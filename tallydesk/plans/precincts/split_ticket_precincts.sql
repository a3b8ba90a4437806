SELECT statepostal, county_id_sos, precinct_id, president_share, senate_share,
    if(president_share > 0.5, 'DFL', 'R') AS president_party, (president_dem - senate_dem)::BIGINT AS dem_vote_gap
FROM precinct_tickets
WHERE (president_share > 0.5 AND senate_share < 0.5) OR (president_share < 0.5 AND senate_share > 0.5)
