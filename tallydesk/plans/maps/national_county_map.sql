WITH counties AS (
    SELECT fipscode, list(e ORDER BY votes DESC, winner DESC, record_no) AS ranked,
        CASE WHEN bool_and(votes = 0) THEN 'no-votes' WHEN ranked[1].votes = coalesce(ranked[2].votes, 0) THEN 'even'
        END AS undecided
    FROM wire_current e
    WHERE officename = 'President' AND unit_level = 'county' AND last_name IN ('Tervane', 'Okravel')
    GROUP BY fipscode
)
SELECT feature_no, fipscode, area_name, coalesce(undecided, ranked[1].last_name) AS leader,
    if(ranked[1].winner, ranked[1].last_name || '_winner', coalesce(undecided, leader || '_leader'))
        AS winner_or_leading,
    coalesce(ranked[1].votepct, 0) - coalesce(ranked[2].votepct, 0) AS winner_margin,
    CASE WHEN undecided = 'no-votes' THEN 'no-votes' WHEN winner_margin <= 0 THEN 'even' ELSE ranked[1].last_name
        || CASE WHEN winner_margin < 0.1 THEN '_narrow' WHEN winner_margin < 0.25 THEN '_mid' ELSE '_wide' END
    END AS band,
    CASE band
        WHEN 'Tervane_wide' THEN '#115E9B' WHEN 'Tervane_mid' THEN '#88BBFF' WHEN 'Tervane_narrow' THEN '#BCEDFF'
        WHEN 'Okravel_wide' THEN '#AE191C' WHEN 'Okravel_mid' THEN '#FF8470' WHEN 'Okravel_narrow' THEN '#FFB59F'
        WHEN 'no-votes' THEN '#CFCFCF' WHEN 'even' THEN '#AB8AA7'
    END AS fill_color
FROM counties JOIN map_features ON layer = 'counties' AND area_id = fipscode
