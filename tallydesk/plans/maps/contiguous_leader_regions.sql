WITH RECURSIVE led AS (
    SELECT area_id, if(dem_lead > 0, 'Tervane', 'Okravel') AS leader, abs(dem_lead) AS lead
    FROM presidential_areas
    WHERE is_newest AND unit_level = 'county' AND dem_lead <> 0
        AND area_id IN (SELECT area_id FROM map_features WHERE layer = 'counties')
), borders AS (
    SELECT DISTINCT area_id, leader, if(n < 0, -n - 1, n) AS arc
    FROM map_features JOIN led USING (area_id), unnest(flatten(arcs)) AS numbers(n) WHERE layer = 'counties'
), links AS (
    SELECT DISTINCT a.area_id, b.area_id AS neighbor FROM borders a JOIN borders b USING (arc, leader)
), reached(area_id, origin) AS (
    SELECT area_id, area_id FROM led
    UNION
    SELECT neighbor, origin FROM reached JOIN links USING (area_id) WHERE origin < neighbor
)
SELECT area_id, leader, region_id, count(*) OVER region AS n_areas, (sum(lead) OVER region)::BIGINT AS region_lead
FROM led JOIN (SELECT area_id, min(origin) AS region_id FROM reached GROUP BY area_id) USING (area_id)
WINDOW region AS (PARTITION BY region_id)
