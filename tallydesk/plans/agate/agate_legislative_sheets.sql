WITH entries AS (
    SELECT *, if(feed = 'us_senate', race_seat, regexp_extract(race_seat, '(?s).* (District .*)', 1)) AS heading,
        coalesce(race_reporting, 0) AS r, coalesce(race_precincts, 0) AS t,
        dense_rank() OVER (PARTITION BY statepostal, feed ORDER BY office_id, district, first_line) AS race_no
    FROM printed_entries
    WHERE (feed = 'us_senate' AND race_seat IS NOT NULL)
        OR (feed IN ('us_house', 'state_senate', 'state_house') AND contains(race_seat, ' District '))
), lines AS (
    SELECT statepostal, feed, race_no, -1 AS place_no, '@Elex_Head1:' || heading AS line_text
    FROM entries WHERE entries.place_no = 1
    QUALIFY heading IS DISTINCT FROM lag(heading) OVER (PARTITION BY statepostal, feed ORDER BY race_no)
    UNION ALL
    SELECT statepostal, feed, race_no, 0, format(
        '@Elex_Precinct:{:,} of {:,} precincts ({}%)', r, t,
        coalesce(round_even(100 * (r / nullif(t, 0)), 0), 0)::BIGINT
    )
    FROM entries WHERE place_no = 1
    UNION ALL
    SELECT statepostal, feed, race_no, place_no, concat(
        '@Elex_Text_2tabsPlusPct:', chr(9), full_name, if(incumbent = 'True', ' (i)', ''),
        CASE WHEN party IN ('WI', 'NP') THEN '' WHEN party IN ('DFL', 'Dem') THEN ' - D'
            WHEN party = 'GOP' THEN ' - R' ELSE ' - ' || party END,
        chr(9), format('{:,}', votes), chr(9), pct, '%'
    )
    FROM entries
)
SELECT statepostal, feed, row_number() OVER (PARTITION BY statepostal, feed ORDER BY race_no, place_no) AS line_no,
    line_text
FROM lines
