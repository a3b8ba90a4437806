SELECT abbreviation AS statepostal, state_name, dem_lead / nullif(total_votes, 0) AS dem_margin,
    (popular_vote_2016_dem - popular_vote_2016_gop) / nullif(popular_vote_2016_total, 0) AS previous_margin,
    dem_margin - previous_margin AS swing, (dem_margin * previous_margin < 0) IS TRUE AS flipped
FROM state_votes LEFT JOIN presidential_areas ON is_newest AND unit_level = 'state' AND area_id = abbreviation
