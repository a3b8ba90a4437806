WITH places AS (
    SELECT statepostal, 'local' AS feed, fips_code AS district, county_id_sos, location_name, line_no FROM city_lookup
    UNION ALL
    SELECT statepostal, 'school', school_dist_num, county_id_sos, location_name, line_no FROM school_lookup
), kept AS (
    SELECT l.* REPLACE (if(p.line_no IS NULL, l.county_id_sos, p.county_id_sos) AS county_id_sos),
        p.location_name, p.line_no AS lookup_line
    FROM local_lines l LEFT JOIN places p USING (statepostal, feed, district)
    WHERE full_name IS DISTINCT FROM 'WRITE-IN'
), full_polls AS (
    SELECT statepostal, fetched_at FROM state_downloads JOIN local_feeds USING (feed)
    WHERE n_chars > 100 GROUP BY ALL HAVING count(*) = 5
), versions AS (
    SELECT statepostal, fetched_at,
        to_json(list([votecount_text, reporting_text] ORDER BY feed_no, line_no, lookup_line)) AS counts
    FROM kept JOIN full_polls USING (statepostal, fetched_at)
    GROUP BY statepostal, fetched_at HAVING bool_or(feed = 'high_court')
    QUALIFY counts IS DISTINCT FROM lag(counts) OVER (PARTITION BY statepostal ORDER BY fetched_at)
)
SELECT statepostal, fetched_at AS lastupdated, officename, line_no, lookup_line, county_id_sos, office_id, seatname,
    district, full_name, suffix, incumbent, party, precinctsreporting, precinctstotal, votecount, votepct,
    votes_office, location_name, precinctsreportingpct
FROM kept JOIN versions USING (statepostal, fetched_at)
