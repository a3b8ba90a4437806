WITH kept AS (
    SELECT l.*, p.precinct_name, p.line_no AS lookup_line, c.fips AS county_fips
    FROM typed_lines l
    JOIN state_downloads USING (statepostal, feed, fetched_at)
    LEFT JOIN precinct_lookup p USING (statepostal, county_id_sos, precinct_id)
    LEFT JOIN coded_counties c USING (statepostal, county_id_sos)
    WHERE feed = 'precinct' AND office_id = '0101' AND n_chars > 100
), versions AS (
    SELECT statepostal, fetched_at, to_json(list(votecount_text ORDER BY line_no, lookup_line)) AS counts
    FROM kept GROUP BY statepostal, fetched_at
    QUALIFY counts IS DISTINCT FROM lag(counts) OVER (PARTITION BY statepostal ORDER BY fetched_at)
)
SELECT statepostal, fetched_at AS lastupdated, line_no, lookup_line, 'pres' AS officename, precinct_id, precinct_name,
    full_name, party, votecount, votepct, 'p' AS unit_level, county_fips
FROM kept JOIN versions USING (statepostal, fetched_at)
