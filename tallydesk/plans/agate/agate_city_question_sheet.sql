WITH entries AS (
    SELECT *, upper(replace(place_name, 'ß', 'SS')) AS heading, (
        SELECT last(question ORDER BY q.line_no) FROM worded_questions q
        WHERE q.statepostal = a.statepostal AND q.fips_code = a.district AND q.office_id = a.office_id
            AND list_contains(counties, q.county_id_sos)
    ) AS question
    FROM printed_answers a JOIN metro_cities USING (statepostal, district) WHERE feed = 'local'
)
SELECT statepostal, dense_rank() OVER in_sheet AS race_no, place_no, heading,
    heading IS DISTINCT FROM max(heading) OVER (in_sheet GROUPS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS show_heading,
    question, answer AS full_name, votes, pct
FROM entries
WINDOW in_sheet AS (PARTITION BY statepostal ORDER BY place_name, office_id, district, first_line)
