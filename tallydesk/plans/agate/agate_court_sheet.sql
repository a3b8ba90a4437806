WITH entries AS (
    SELECT *, regexp_extract(race_seat, '([A-z ]+) - ([A-z \d]+) (\d+)', ['title', 'court', 'number']) AS seat,
        upper(seat['court']) AS heading,
        upper(seat['title']) || ' - SEAT ' || try_cast(seat['number'] AS HUGEINT) AS subheading
    FROM printed_entries WHERE feed IN ('high_court', 'district_court') AND heading <> ''
)
SELECT statepostal, dense_rank() OVER in_sheet AS race_no, place_no, heading,
    heading IS DISTINCT FROM max(heading) OVER (in_sheet GROUPS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS show_heading,
    subheading,
    coalesce(race_reporting, 0) AS precinctsreporting, coalesce(race_precincts, 0) AS precinctstotal,
    full_name, votes, pct
FROM entries
WINDOW in_sheet AS (PARTITION BY statepostal ORDER BY feed = 'district_court', office_id, district, first_line)
