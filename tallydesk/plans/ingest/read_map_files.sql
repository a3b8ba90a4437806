SELECT file_id, layer, shape_no, area_id, area_name, geom_type,
    coalesce(len(regexp_extract_all(arcs, '-?[0-9][0-9.eE+-]*')), 0) AS n_arcs
FROM map_shapes
