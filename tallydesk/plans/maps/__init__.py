"""Election result maps. Geometries are processed as rows; rendering is left to the map client."""

from tallydesk.plans.maps.choropleths import (
    electoral_map,
    national_county_map,
    state_county_map,
)
from tallydesk.plans.maps.documents import (
    pack_map_collections,
    rebuild_map_documents,
    serve_map_collections,
)
from tallydesk.plans.maps.neighbors import (
    contiguous_leader_regions,
    neighbor_share_fill,
)

__all__ = [
    "contiguous_leader_regions",
    "electoral_map",
    "national_county_map",
    "neighbor_share_fill",
    "pack_map_collections",
    "rebuild_map_documents",
    "serve_map_collections",
    "state_county_map",
]
