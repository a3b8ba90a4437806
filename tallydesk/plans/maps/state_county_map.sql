WITH counties AS (
    SELECT statepostal, reportingunitname AS county, list(e ORDER BY votes DESC, record_no) AS ranked,
        CASE WHEN bool_and(votes = 0) THEN 'no-votes' WHEN ranked[1].votes = coalesce(ranked[2].votes, 0) THEN 'even'
        END AS undecided
    FROM wire_current e
    WHERE officename = 'President' AND unit_level = 'county' AND last_name IN ('Tervane', 'Okravel')
        AND reportingunitname IS NOT NULL
    GROUP BY statepostal, reportingunitname
)
SELECT c.statepostal, county, feature_no, coalesce(undecided, ranked[1].last_name) AS leader,
    coalesce(undecided, leader || if(ranked[1].winner, '_winner', '_leader')) AS winner_or_leading,
    round((coalesce(ranked[1].votepct, 0) - coalesce(ranked[2].votepct, 0))::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE
        AS winner_margin,
    CASE leader WHEN 'Tervane' THEN '#115E9B' WHEN 'Okravel' THEN '#AE191C' WHEN 'even' THEN '#E7E7E7'
        ELSE '#F0F0F0' END AS fill_color
FROM counties c
LEFT JOIN map_features f ON layer = 'counties' AND f.statepostal = c.statepostal AND lower(area_name) = lower(county)
