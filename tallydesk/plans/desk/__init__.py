"""Results desk plans: manual corrections, indexes and a unified view of the wire and state feeds."""

from tallydesk.plans.desk.both_sources import candidate_name_matching, unified_results
from tallydesk.plans.desk.corrections import (
    manual_winner_overrides,
    repair_candidate_names,
)
from tallydesk.plans.desk.indexes import parse_seat_names, question_index
from tallydesk.plans.desk.templates import (
    zeroed_local_template,
    zeroed_results_template,
)

__all__ = [
    "candidate_name_matching",
    "manual_winner_overrides",
    "parse_seat_names",
    "question_index",
    "repair_candidate_names",
    "unified_results",
    "zeroed_local_template",
    "zeroed_results_template",
]
