SELECT statepostal, concat(county_id_sos, office_id, school_dist_num) AS lookup_key, line_no, fips_code, question_num,
    question_title, replace(replace(question_body, '^', ';'), '&bull;', '•') AS question_text,
    count(*) OVER same_key AS n_lines, count(DISTINCT question_body) OVER same_key AS n_bodies
FROM question_lookup
WINDOW same_key AS (PARTITION BY statepostal, concat(county_id_sos, office_id, school_dist_num))
QUALIFY line_no = max(line_no) OVER same_key
