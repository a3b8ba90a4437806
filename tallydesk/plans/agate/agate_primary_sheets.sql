WITH major AS (
    SELECT *, coalesce(nullif(seatname, ''), officename) AS seat, if(party IN ('DFL', 'Dem'), 'D', 'R') AS side,
        try_cast(regexp_extract(seat, 'District (\d+)', 1) AS HUGEINT) AS district_no,
        min(record_no) OVER (PARTITION BY statepostal, officename, seat) AS seat_record,
        row_number() OVER (PARTITION BY statepostal, officename, seat, side ORDER BY votes DESC, record_no) AS place
    FROM wire_entries
    WHERE election = 'primary' AND is_newest AND unit_level = 'state' AND party IN ('DFL', 'Dem', 'R', 'GOP')
        AND officename IN ('U.S. Senate', 'U.S. House', 'State Senate', 'State House')
    QUALIFY count(*) OVER (PARTITION BY statepostal, officename, seat, side) > 1
), lines AS (
    SELECT *, -1 AS step, concat(
        '@Elex_Head1:', coalesce(nullif(regexp_extract(seat, 'District \d+[A-z]*'), ''), seat), ': ', side
    ) AS line_text
    FROM major WHERE place = 1
    UNION ALL
    SELECT *, 0, format(
        '@Elex_Precinct:{:,} of {:,} precincts ({}%)', coalesce(precinctsreporting, 0), coalesce(precinctstotal, 0),
        round_even(100 * coalesce(precinctsreportingpct, 0), 0)::BIGINT
    )
    FROM major WHERE place = 1
    UNION ALL
    SELECT *, place, concat(
        '@Elex_Text_2tabsPlusPct:', if(winner, '<saxo:ch value="226 136 154"/>', ''), chr(9),
        first_name, ' ', last_name, if(incumbent, ' (i)', ''), chr(9), format('{:,}', votes), chr(9),
        round_even(100 * coalesce(votepct, 0), 0)::BIGINT, '%'
    )
    FROM major
)
SELECT statepostal, officename,
    row_number() OVER (PARTITION BY statepostal, officename ORDER BY district_no, seat_record, side, step) AS line_no,
    line_text
FROM lines
