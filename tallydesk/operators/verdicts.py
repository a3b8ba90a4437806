"""Area result labels for pages and maps, as column expressions over `compute_area_standings` output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.formats import text
from tallydesk.operators.ranking import SortOrder, top_two_margin, compute_standings

NO_VOTES = "no-votes"
EVEN = "even"
NO_WINNER = "no-winner"

# Exclusive upper bounds of the narrow and mid margin bands, as vote fractions. Any other lead is wide.
NARROW_BELOW, MID_BELOW = 0.1, 0.25


def compute_area_standings(
    entries: DataFrame, area_key: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the top two wire entries per area, plus the `all_zero` and `only_called` aggregates the labels need."""
    winner_name = F.when(F.col("winner"), F.col("last_name"))
    return compute_standings(
        entries,
        area_key,
        order_by,
        ["last_name", "votes", "votepct", "winner"],
        kinds=["winner", F.col("votes") < 0],
        all_zero=F.bool_and(F.col("votes") == 0),
        only_called=F.when(F.count_if("winner") == 1, F.max(winner_name)),
    )


def leader() -> Column:
    """Return `no-votes`, `even`, or the leading candidate's name."""
    return _verdict_if_leading(F.col("first.last_name"))


def winner_or_leading(call_overrides_count: bool = True) -> Column:
    """Return the same label as `leader`, with names suffixed by `_winner` or `_leader`.

    A race may be called before any votes are in, or while it is tied. `call_overrides_count` controls whether
    such a call is shown. A call for a trailing candidate is never shown.
    """
    is_called = F.col("first.winner")
    label = text(
        F.col("first.last_name"), F.when(is_called, "_winner").otherwise("_leader")
    )
    return (
        F.when(is_called, label).otherwise(_verdict_if_leading(label))
        if call_overrides_count
        else _verdict_if_leading(label)
    )


def winner_only() -> Column:
    """Return the called winner's name, regardless of rank, if there is exactly one; otherwise `no-winner`."""
    return F.coalesce("only_called", F.lit(NO_WINNER))


def margin_band(include_name: bool = False) -> Column:
    """Return `no-votes`, `even`, or the leader's margin band, e.g. `narrow` or `Tervane_narrow`."""
    margin = top_two_margin("votepct")
    band = (
        F.when(margin < NARROW_BELOW, "narrow")
        .when(margin < MID_BELOW, "mid")
        .otherwise("wide")
    )
    label = text(F.col("first.last_name"), "_", band) if include_name else band
    return F.when(F.col("all_zero"), NO_VOTES).when(margin <= 0, EVEN).otherwise(label)


def _verdict_if_leading(label: Column) -> Column:
    return (
        F.when(F.col("all_zero"), NO_VOTES)
        .when(top_two_margin("votes") == 0, EVEN)
        .otherwise(label)
    )
