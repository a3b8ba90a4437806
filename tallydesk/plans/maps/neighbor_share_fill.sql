WITH RECURSIVE counties AS (
    SELECT * FROM map_features WHERE layer = 'counties' AND area_id IS NOT NULL
), borders AS (
    SELECT DISTINCT area_id, if(n < 0, -n - 1, n) AS arc FROM counties, unnest(flatten(arcs)) AS numbers(n)
), links AS (
    SELECT DISTINCT a.area_id, b.area_id AS neighbor FROM borders a JOIN borders b USING (arc)
), filled(fetched_at, area_id, dem_share, fill_round) USING KEY (fetched_at, area_id) AS (
    SELECT fetched_at, area_id, coalesce(dem_votes, 0) / list_sum([dem_votes, gop_votes]), 0
    FROM presidential_areas
    WHERE unit_level = 'county' AND area_id IS NOT NULL AND list_sum([dem_votes, gop_votes]) > 0
    UNION ALL
    SELECT f.fetched_at, neighbor, avg(f.dem_share), max(f.fill_round) + 1
    FROM filled f JOIN links USING (area_id)
    ANTI JOIN recurring.filled known ON known.fetched_at = f.fetched_at AND known.area_id = neighbor
    GROUP BY f.fetched_at, neighbor
)
SELECT fetched_at, area_id, dem_share, fill_round
FROM (SELECT DISTINCT fetched_at FROM wire_general) CROSS JOIN (SELECT DISTINCT area_id FROM counties)
LEFT JOIN filled USING (fetched_at, area_id)
