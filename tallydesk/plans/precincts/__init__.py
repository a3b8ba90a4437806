"""Analyses of the current precinct results."""

from tallydesk.plans.precincts.rollups import (
    approx_precinct_quantiles,
    precinct_county_rollup,
    precinct_district_rollup,
)
from tallydesk.plans.precincts.scrutiny import (
    precinct_check_sample,
    precinct_outliers,
    split_ticket_precincts,
)

__all__ = [
    "approx_precinct_quantiles",
    "precinct_check_sample",
    "precinct_county_rollup",
    "precinct_district_rollup",
    "precinct_outliers",
    "split_ticket_precincts",
]
