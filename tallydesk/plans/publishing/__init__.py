"""Publish results as compressed files, writing a new version on every change and maintaining a latest copy."""

from tallydesk.plans.publishing.arrays import serve_json_arrays
from tallydesk.plans.publishing.state_products import (
    city_results_publish,
    local_results_joined_publish,
    local_results_summary_publish,
    precinct_major_party_publish,
    precinct_president_flat_publish,
)
from tallydesk.plans.publishing.wire_products import (
    desk_calls_publish,
    rehearsal_publish,
    wire_county_publish,
    wire_incumbents_publish,
    wire_national_publish,
    wire_statewide_publish,
    wire_uncontested_publish,
)

__all__ = [
    "city_results_publish",
    "desk_calls_publish",
    "local_results_joined_publish",
    "local_results_summary_publish",
    "precinct_major_party_publish",
    "precinct_president_flat_publish",
    "rehearsal_publish",
    "serve_json_arrays",
    "wire_county_publish",
    "wire_incumbents_publish",
    "wire_national_publish",
    "wire_statewide_publish",
    "wire_uncontested_publish",
]
