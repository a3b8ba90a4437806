WITH led AS (
    SELECT file_id, list(struct_pack(area_id, area_name, leader) ORDER BY shape_no) AS geometries
    FROM map_shapes JOIN (
        SELECT area_id, CASE WHEN dem_lead > 0 THEN 'Tervane' WHEN dem_lead < 0 THEN 'Okravel'
            WHEN dem_votes <> 0 THEN 'even' ELSE 'no-votes' END AS leader
        FROM presidential_areas
        WHERE is_newest AND unit_level = 'county' AND coalesce(dem_votes, gop_votes) IS NOT NULL
    ) USING (area_id)
    WHERE layer = 'counties' GROUP BY file_id
)
SELECT file_name, file_id, try_cast(document -> 'bbox' AS DOUBLE[]) AS bbox,
    try_cast(document -> 'arcs' AS BIGINT[][][]) AS shared_arcs, coalesce(geometries, []) AS geometries
FROM json_files LEFT JOIN led USING (file_id)
WHERE kind = 'topology' AND json_type(document) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, file_id DESC) = 1
