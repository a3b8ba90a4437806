WITH entries AS (
    SELECT *, upper(replace(place_name, 'ß', 'SS')) AS heading,
        regexp_extract(race_seat, '([A-z. \d]+) \([A-z. #\d]+\)(?: \(Elect (\d+)\))?', ['title', 'seats']) AS seat,
        replace(replace(upper(seat['title']), 'COUNCIL MEMBER', 'CITY COUNCIL'), 'SPECIAL ELECTION FOR', 'SPECIAL: ')
            AS subheading
    FROM printed_entries JOIN metro_cities USING (statepostal, district)
    WHERE feed = 'local' AND NOT contains(race_seat, 'QUESTION') AND seat['title'] <> ''
)
SELECT statepostal, dense_rank() OVER in_sheet AS race_no, place_no, heading,
    heading IS DISTINCT FROM max(heading) OVER (in_sheet GROUPS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS show_heading,
    subheading, nullif(seat['seats'], '') AS open_seats, full_name, votes, pct
FROM entries
WINDOW in_sheet AS (PARTITION BY statepostal ORDER BY place_name, office_id, district, first_line)
