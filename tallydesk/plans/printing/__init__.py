"""Tables and topline reports for the print desk, built from the latest wire poll or as scheduled editions."""

from tallydesk.plans.printing.bundle import print_bundle_export
from tallydesk.plans.printing.editions import scheduled_print_runs
from tallydesk.plans.printing.sheets import (
    electoral_vote_sheet,
    president_county_sheet,
    senate_county_sheet,
)
from tallydesk.plans.printing.topline import topline_report

__all__ = [
    "electoral_vote_sheet",
    "president_county_sheet",
    "print_bundle_export",
    "scheduled_print_runs",
    "senate_county_sheet",
    "topline_report",
]
