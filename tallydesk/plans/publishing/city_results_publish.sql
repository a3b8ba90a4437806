WITH kept AS (
    SELECT * FROM local_lines WHERE feed = 'local' AND contains(seatname, '(Velmora)')
), versions AS (
    SELECT statepostal, fetched_at, to_json(list([votecount_text, reporting_text] ORDER BY line_no)) AS counts
    FROM kept GROUP BY statepostal, fetched_at
    QUALIFY counts IS DISTINCT FROM lag(counts) OVER (PARTITION BY statepostal ORDER BY fetched_at)
), assigned AS (
    SELECT statepostal, target_name AS full_name, last(new_value ORDER BY entered_at, override_id) AS new_value
    FROM desk_overrides WHERE kind = 'party' GROUP BY ALL
)
SELECT statepostal, fetched_at AS lastupdated, line_no, officename, full_name, party AS party_orig,
    coalesce(new_value, '') AS party, votecount, votepct, false AS winner, 'local' AS unit_level, precinctsreporting,
    precinctstotal, precinctsreportingpct, seatname, NULL::VARCHAR AS fipscode, county_id_sos
FROM kept JOIN versions USING (statepostal, fetched_at) LEFT JOIN assigned USING (statepostal, full_name)
