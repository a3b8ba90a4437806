WITH entries AS (
    SELECT *, upper(replace(county_name, 'ß', 'SS')) || ' COUNTY' AS heading, replace(
        replace(upper(replace(race_seat, 'ß', 'SS')), 'COUNTY ', ''),
        'SOIL AND WATER SUPERVISOR DISTRICT', 'SOIL AND WATER SUPERVISOR'
    ) AS subheading
    FROM printed_entries JOIN (
        SELECT statepostal, county_id_sos, arg_min(county_name, fipscode) AS county_name
        FROM county_lookup WHERE metro GROUP BY ALL
    ) USING (statepostal, county_id_sos)
    WHERE feed = 'county'
)
SELECT statepostal, dense_rank() OVER in_sheet AS race_no, place_no, heading,
    heading IS DISTINCT FROM max(heading) OVER (in_sheet GROUPS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS show_heading,
    subheading,
    coalesce(race_reporting, 0) AS precinctsreporting, coalesce(race_precincts, 0) AS precinctstotal,
    CASE full_name WHEN 'YES' THEN 'Yes' WHEN 'NO' THEN 'No' ELSE full_name END AS full_name, votes, pct
FROM entries
WINDOW in_sheet AS (PARTITION BY statepostal ORDER BY county_name, office_id, district, first_line)
