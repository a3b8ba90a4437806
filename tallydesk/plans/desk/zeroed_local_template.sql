WITH places AS (
    SELECT statepostal, 'local' AS feed, fips_code AS district, county_id_sos, location_name, line_no FROM city_lookup
    UNION ALL
    SELECT statepostal, 'school', school_dist_num, county_id_sos, location_name, line_no FROM school_lookup
)
SELECT statepostal, '2020-10-30 12:00:00' AS lastupdated, officename, l.line_no, p.line_no AS lookup_line,
    if(p.line_no IS NULL, l.county_id_sos, p.county_id_sos) AS county_id_sos, office_id, seatname, district,
    full_name, suffix, incumbent, party, 0::BIGINT AS precinctsreporting, precinctstotal, 0::BIGINT AS votecount,
    0::DOUBLE AS votepct, 0::BIGINT AS votes_office, location_name, 0::DOUBLE AS precinctsreportingpct
FROM local_lines l
JOIN state_downloads USING (statepostal, feed, fetched_at)
LEFT JOIN places p USING (statepostal, feed, district)
WHERE next_at IS NULL AND full_name IS DISTINCT FROM 'WRITE-IN'
