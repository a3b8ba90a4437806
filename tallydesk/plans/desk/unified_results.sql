SELECT * REPLACE (
    CASE WHEN party_code IN ('DFL', 'Dem') THEN 'D' WHEN party_code = 'GOP' THEN 'R' ELSE party_code END AS party_code
)
FROM (
    SELECT 'wire' AS origin, statepostal, record_no AS seq_no, officename, seatname, unit_level,
        concat_ws(' ', first_name, last_name) AS full_name, party AS party_code, votecount, votepct AS votefrac,
        winner, updated_at
    FROM wire_current
    UNION ALL
    SELECT feed, statepostal, line_no, NULL, seatname, if(feed = 'precinct', 'precinct', 'statewide'), full_name,
        party, votecount, votepct / 100, false, fetched_at
    FROM state_current
)
