"""Election night history: changes between consecutive feed snapshots."""

from tallydesk.plans.history.downloads import print_editions_as_of, snapshot_diff
from tallydesk.plans.history.stored import (
    results_history_intervals,
    results_upsert_latest,
)
from tallydesk.plans.history.timelines import (
    balance_of_power_timeline,
    electoral_vote_timeline,
    lead_changes,
    outstanding_vote_estimate,
    race_call_timeline,
    reporting_milestones,
    update_times_local,
)

__all__ = [
    "balance_of_power_timeline",
    "electoral_vote_timeline",
    "lead_changes",
    "outstanding_vote_estimate",
    "print_editions_as_of",
    "race_call_timeline",
    "reporting_milestones",
    "results_history_intervals",
    "results_upsert_latest",
    "snapshot_diff",
    "update_times_local",
]
