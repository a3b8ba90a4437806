WITH states AS (
    SELECT statepostal, list(e ORDER BY votes DESC, winner DESC, record_no) AS ranked,
        list(last_name) FILTER (winner) AS called,
        CASE WHEN bool_and(votes = 0) THEN 'no-votes' WHEN ranked[1].votes = coalesce(ranked[2].votes, 0) THEN 'even'
        END AS undecided
    FROM wire_current e
    WHERE officename = 'President' AND unit_level = 'state' AND last_name IN ('Tervane', 'Okravel')
    GROUP BY statepostal
)
SELECT s.statepostal, feature_no, state_name, coalesce(undecided, ranked[1].last_name) AS leader,
    if(ranked[1].winner, ranked[1].last_name || '_winner', coalesce(undecided, leader || '_leader'))
        AS winner_or_leading,
    if(len(called) = 1, called[1], 'no-winner') AS winner_only,
    coalesce(ranked[1].votepct, 0) - coalesce(ranked[2].votepct, 0) AS winner_margin,
    CASE winner_only WHEN 'Tervane' THEN '#115E9B' WHEN 'Okravel' THEN '#AE191C' ELSE '#CFCFCF' END AS fill_color
FROM states s
LEFT JOIN state_votes ON abbreviation = s.statepostal
LEFT JOIN map_features ON layer = 'states' AND area_name = state_name
