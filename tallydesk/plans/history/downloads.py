"""Snapshot diffs and point-in-time views of state feed downloads."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.election import PRESIDENT_OFFICE_ID
from tallydesk.functions.times import timestamp_literal
from tallydesk.operators.materialize import broadcast_if_small
from tallydesk.sources import state_feed
from tallydesk.sources.state_feed import CANDIDATE_KEY, DOWNLOAD_KEY

FIRST_EDITION_TIME = datetime(2020, 11, 4, 2, 0)
LAST_EDITION_TIME = datetime(2020, 11, 4, 15, 0)
EDITION_INTERVAL = timedelta(minutes=15)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidates `added`, `removed` or `changed` between consecutive downloads of a feed.

    Only vote counts and precincts reporting are compared, so reordering a file produces no changes.
    """
    lines = state_feed.read_lines(spark, data_dir)
    window = Window.partitionBy(*CANDIDATE_KEY).orderBy("fetched_at")
    metrics = F.struct("votecount", "precinctsreporting")
    # Use lag/lead to compare consecutive snapshots in a single pass and avoid a self-join.
    entries = (
        state_feed.get_entry_metrics(lines)
        .withColumns(
            {
                "new": metrics,
                "old": F.lag(metrics).over(window),
                "seen_before_at": F.lag("fetched_at").over(window),
                "seen_again_at": F.lead("fetched_at").over(window),
            }
        )
        .join(broadcast_if_small(state_feed.summarize_downloads(lines)), DOWNLOAD_KEY)
    )
    old, new, previous_at, next_at = map(
        F.col, ("old", "new", "previous_at", "next_at")
    )
    null_metrics = F.when(F.lit(False), new)
    in_previous = F.col("seen_before_at").eqNullSafe(previous_at)
    in_next = F.col("seen_again_at").eqNullSafe(next_at)
    change_structs = F.array(
        F.when(
            ~in_previous,
            _change_struct("added", "previous_at", "fetched_at", null_metrics, new),
        ),
        F.when(
            in_previous & (old != new),
            _change_struct("changed", "previous_at", "fetched_at", old, new),
        ),
        F.when(
            ~in_next,
            _change_struct("removed", "fetched_at", "next_at", new, null_metrics),
        ),
    )
    changes = entries.select(*CANDIDATE_KEY, F.inline(change_structs)).filter(
        F.col("change_kind").isNotNull()
    )
    return changes.select(*DOWNLOAD_KEY, *changes.drop(*DOWNLOAD_KEY).columns)


def _change_struct(
    kind: str, old_time_col: str, new_time_col: str, old: Column, new: Column
) -> Column:
    return F.struct(
        F.col(new_time_col).alias("fetched_at"),
        F.col(old_time_col).alias("previous_at"),
        F.lit(kind).alias("change_kind"),
        old.votecount.alias("old_votecount"),
        new.votecount.alias("new_votecount"),
        old.precinctsreporting.alias("old_reporting"),
        new.precinctsreporting.alias("new_reporting"),
    )


def print_editions_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    first_edition: datetime = FIRST_EDITION_TIME,
    last_edition: datetime = LAST_EDITION_TIME,
) -> DataFrame:
    """Reconstruct each state's presidential vote totals as of every quarter-hour print edition.

    A download is available once its last line has landed. Each edition uses the most recently fetched download
    available, so an older download that completes late never replaces a newer one.
    """
    lines = state_feed.read_lines(spark, data_dir, ["precinct"])
    presidential = state_feed.entries(
        lines.filter(F.col("office_id") == PRESIDENT_OFFICE_ID)
    )
    downloads = (
        lines.groupBy(*DOWNLOAD_KEY)
        .agg(F.max("landed_at").alias("on_hand_at"))
        .join(
            presidential.groupBy(*DOWNLOAD_KEY).agg(
                *state_feed.major_party_vote_aggs()
            ),
            DOWNLOAD_KEY,
            "left",
        )
        .fillna(0)
    )
    edition_numbers = F.sequence(
        F.lit(0), F.lit((last_edition - first_edition) // EDITION_INTERVAL)
    )
    editions = F.transform(
        edition_numbers,
        lambda n: timestamp_literal(first_edition) + n * F.lit(EDITION_INTERVAL),
    )
    available_totals = F.when(
        F.col("on_hand_at") <= F.col("edition_at"),
        F.struct("fetched_at", "dem_votes", "gop_votes"),
    )
    return (
        downloads.withColumn("edition_at", F.explode(editions))
        .groupBy("edition_at", "statepostal")
        .agg(F.max(available_totals).alias("held"))
        .select("edition_at", "statepostal", "held.*")
    )
