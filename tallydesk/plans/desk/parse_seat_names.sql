WITH seats AS (
    SELECT DISTINCT feed, seatname, CASE
        WHEN feed IN ('us_house', 'state_senate', 'state_house') THEN 'district'
        WHEN feed IN ('high_court', 'district_court') THEN 'court'
        WHEN feed IN ('local', 'school') THEN 'local'
    END AS form
    FROM state_results WHERE seatname IS NOT NULL
), parsed AS (
    SELECT *, CASE form
        WHEN 'district' THEN regexp_extract(seatname, '((.*) District (.*))()', ['whole', 'a', 'b', 'c'])
        WHEN 'court' THEN regexp_extract(seatname, '(([A-z ]+) - ([A-z \d]+) (\d+))', ['whole', 'a', 'b', 'c'])
        ELSE regexp_extract(
            seatname, '(([A-z. \d]+) \(([A-z. #\d]+)\)(?: \(Elect (\d+)\))?)', ['whole', 'a', 'b', 'c']
        )
    END AS g
    FROM seats WHERE form IS NOT NULL
)
SELECT feed, seatname, if(g.whole <> '', g.a, NULL) AS title,
    if(g.whole <> '' AND form <> 'district', g.b, NULL) AS body_name,
    CASE WHEN g.whole = '' THEN NULL WHEN form = 'district' THEN g.b WHEN form = 'court' THEN g.c END AS seat,
    if(form = 'local', nullif(g.c, ''), NULL) AS open_seats,
    nullif(regexp_extract(seatname, 'QUESTION (\d+)', 1), '') AS question_no, g.whole = '' AS parse_error
FROM parsed
