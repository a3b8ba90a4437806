WITH uses AS (
    SELECT statepostal, 'city' AS lookup_name, district AS code, NULL AS precinct_id, (
        SELECT count(*) FROM city_lookup l WHERE l.statepostal = e.statepostal AND l.fips_code = e.district
    ) AS n_matches
    FROM state_current e WHERE feed = 'local'
    UNION ALL
    SELECT statepostal, 'school', district, NULL, (
        SELECT count(*) FROM school_lookup l WHERE l.statepostal = e.statepostal AND l.school_dist_num = e.district
    )
    FROM state_current e WHERE feed = 'school'
    UNION ALL
    SELECT statepostal, 'county', county_id_sos, NULL, (
        SELECT count(*) FROM county_lookup l WHERE l.statepostal = e.statepostal AND l.county_id_sos = e.county_id_sos
    )
    FROM state_current e WHERE feed IN ('county', 'precinct')
    UNION ALL
    SELECT statepostal, 'precinct', county_id_sos, precinct_id, (
        SELECT count(*) FROM precinct_lookup l
        WHERE l.statepostal = e.statepostal AND l.county_id_sos = e.county_id_sos AND l.precinct_id = e.precinct_id
    )
    FROM state_current e WHERE feed = 'precinct'
)
SELECT *, count(*) AS n_entries FROM uses WHERE n_matches <> 1 GROUP BY ALL
