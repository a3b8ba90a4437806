WITH versions AS (
    SELECT statepostal, fetched_at, to_json(list([votecount_text, reporting_text] ORDER BY feed_no, line_no)) AS counts
    FROM local_lines GROUP BY statepostal, fetched_at
    QUALIFY counts IS DISTINCT FROM lag(counts) OVER (PARTITION BY statepostal ORDER BY fetched_at)
)
SELECT statepostal, fetched_at AS lastupdated, officename, line_no, full_name, party, votecount, votepct,
    false AS winner, 'statewide' AS unit_level, precinctsreporting, precinctstotal, precinctsreportingpct, seatname,
    NULL::VARCHAR AS fipscode, county_id_sos
FROM local_lines JOIN versions USING (statepostal, fetched_at)
