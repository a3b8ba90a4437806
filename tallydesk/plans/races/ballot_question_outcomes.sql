WITH questions AS (
    SELECT statepostal, feed, county_id_sos, precinct_id, office_id, district,
        sum(if(full_name = 'YES', votes, 0))::BIGINT AS yes_votes,
        sum(if(full_name = 'NO', votes, 0))::BIGINT AS no_votes
    FROM state_current WHERE feed IN ('county', 'local', 'school') AND contains(race_seat, 'QUESTION') GROUP BY ALL
)
SELECT * EXCLUDE (yes_votes, no_votes), (
        SELECT last(question_title ORDER BY line_no) FROM question_lookup l
        WHERE l.statepostal = q.statepostal AND l.office_id = q.office_id AND CASE q.feed
            WHEN 'local' THEN fips_code = q.district
            WHEN 'school' THEN school_dist_num = q.district
            ELSE l.county_id_sos = q.county_id_sos AND fips_code IS NULL AND school_dist_num IS NULL
        END
    ) AS question_title,
    yes_votes, no_votes, yes_votes / nullif(yes_votes + no_votes, 0) AS yes_share,
    CASE WHEN yes_votes > no_votes THEN 'passing' WHEN yes_votes < no_votes THEN 'failing'
        WHEN yes_votes > 0 THEN 'even' ELSE 'no-votes' END AS outcome
FROM questions q
