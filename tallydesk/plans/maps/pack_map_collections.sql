SELECT statepostal, 'GeometryCollection' AS collection_type, count(*) AS n_features,
    list(struct_pack(area_id, area_name, geom_type, arcs, dem_votes, gop_votes) ORDER BY feature_no) AS geometries
FROM map_features
LEFT JOIN (SELECT * FROM presidential_areas WHERE is_newest AND unit_level = 'county') USING (area_id)
WHERE layer = 'counties' AND statepostal IS NOT NULL
GROUP BY statepostal
