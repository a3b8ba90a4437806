WITH records AS (
    SELECT *, to_json(struct_pack(
        officename, statepostal, first_name, last_name, party, uncontested, votecount, votepct, winner, unit_level,
        precinctsreporting, precinctstotal, precinctsreportingpct, seatname, fipscode, lastupdated
    )) AS common, to_json(struct_pack(incumbent, reportingunitid, reportingunitname)) AS by_unit
    FROM wire_records WHERE election = 'general'
), due AS (
    SELECT statepostal, fetched_at, count(*) FILTER (n_chars > 100 AND feed_no IS NOT NULL) = 5 AS has_local_feeds,
        bool_or(n_chars > 100 AND feed = 'precinct') AS has_precincts
    FROM state_downloads LEFT JOIN local_feeds USING (feed) GROUP BY statepostal, fetched_at
    QUALIFY row_number() OVER (PARTITION BY statepostal ORDER BY fetched_at) % 5 = 1
), places AS (
    SELECT statepostal, 'local' AS feed, fips_code AS district FROM city_lookup
    UNION ALL
    SELECT statepostal, 'school', school_dist_num FROM school_lookup
), kept(product, area, version_at, position, may_open, watched) AS (
    SELECT 'wire_national_publish', 'US', fetched_at, [record_no], unit_level = 'national', concat(common, electwon)
    FROM records WHERE unit_level IN ('state', 'national') AND NOT contains(officename, 'Court')
    UNION ALL
    SELECT 'wire_statewide_publish', statepostal, fetched_at, [record_no], unit_level = 'state',
        concat(common, by_unit, electwon)
    FROM records WHERE NOT contains(officename, 'U.S. House') AND officename NOT IN ('U.S. Senate', 'President')
    UNION ALL
    SELECT 'wire_county_publish', statepostal, fetched_at, [record_no], unit_level = 'state', concat(common, by_unit)
    FROM records WHERE unit_level IN ('state', 'county') AND officename IN ('U.S. Senate', 'President')
    UNION ALL
    SELECT 'local_results_joined_publish', statepostal, fetched_at, [feed_no, line_no], feed = 'high_court',
        to_json([votecount_text, reporting_text])::VARCHAR
    FROM local_lines JOIN due USING (statepostal, fetched_at) LEFT JOIN places USING (statepostal, feed, district)
    WHERE has_local_feeds AND full_name IS DISTINCT FROM 'WRITE-IN'
    UNION ALL
    SELECT 'precinct_president_flat_publish', statepostal, fetched_at, [l.line_no], true, votecount_text
    FROM typed_lines l JOIN due USING (statepostal, fetched_at)
    LEFT JOIN precinct_lookup USING (statepostal, county_id_sos, precinct_id)
    WHERE has_precincts AND feed = 'precinct' AND office_id = '0101'
), versions AS (
    SELECT product, area, version_at, count(*) AS n_rows, to_json(list(watched ORDER BY position)) AS content
    FROM kept GROUP BY product, area, version_at HAVING first(may_open ORDER BY position)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY product, area ORDER BY version_at)
)
SELECT product, area, version_at, n_rows, version_at = max(version_at) OVER (PARTITION BY product, area) AS is_latest
FROM versions
