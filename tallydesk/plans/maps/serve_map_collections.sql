SELECT statepostal, geometry_no, g.area_id, g.area_name, g.geom_type, g.dem_votes, g.gop_votes,
    len(g.arcs) AS n_rings, len(flatten(g.arcs)) AS n_arcs
FROM ({{pack_map_collections}}), unnest(geometries) WITH ORDINALITY AS listed(g, geometry_no)
