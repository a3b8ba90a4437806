WITH RECURSIVE members AS (
    SELECT statepostal, fipscode, 'city ' || fips_code AS place
    FROM city_lookup JOIN county_lookup USING (statepostal, county_id_sos)
    UNION
    SELECT statepostal, fipscode, if(location_name = 'VELMORA', 'special', 'school ' || school_dist_num)
    FROM school_lookup JOIN county_lookup USING (statepostal, county_id_sos)
), links AS (
    SELECT DISTINCT a.fipscode, b.fipscode AS other FROM members a JOIN members b USING (statepostal, place)
), reached(fipscode, origin) AS (
    SELECT fipscode, fipscode FROM county_lookup
    UNION
    SELECT other, origin FROM reached JOIN links USING (fipscode) WHERE origin < other
)
SELECT fipscode, statepostal, group_id, count(*) OVER linked AS n_counties, bool_or(metro) OVER linked AS touches_metro
FROM county_lookup JOIN (SELECT fipscode, min(origin) AS group_id FROM reached GROUP BY fipscode) USING (fipscode)
WINDOW linked AS (PARTITION BY group_id)
