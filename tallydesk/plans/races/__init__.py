"""Current race standings."""

from tallydesk.plans.races.presidency import state_swing, tipping_point_state
from tallydesk.plans.races.state_races import (
    ballot_question_outcomes,
    multi_seat_leaders,
    race_bundles,
    seats_and_votes,
)
from tallydesk.plans.races.wire_races import (
    closest_races,
    contest_leaders,
    incumbents_trailing,
)

__all__ = [
    "ballot_question_outcomes",
    "closest_races",
    "contest_leaders",
    "incumbents_trailing",
    "multi_seat_leaders",
    "race_bundles",
    "seats_and_votes",
    "state_swing",
    "tipping_point_state",
]
