"""Persisted summaries of the archives. Reruns with the same `out_dir` process only new data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.functions.numbers import false_if_null
from tallydesk.operators.materialize import broadcast_if_small, repartition_for_window
from tallydesk.operators.ranking import last_per_key
from tallydesk.plans.history.incremental import IncrementalSnapshotTable
from tallydesk.session import resolve_output_dir
from tallydesk.sinks.tables import (
    BY_POLL,
    BY_REPORTING_UNIT,
    BY_STATE,
    BY_STATE_AND_POLL,
)
from tallydesk.sources import state_feed, wire_feed
from tallydesk.sources.state_feed import FEED_KEY
from tallydesk.sources.tables import read_table, build_string_schema

_STATE_VALUE_COLUMNS = ["votecount", "precinctsreporting"]
_WIRE_CANDIDATE_KEY = ["election", *wire_feed.CANDIDATE]
_WIRE_VALUE_COLUMNS = ["votecount", "precinctsreporting", "winner"]


def results_upsert_latest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert state feed downloads into a table of each candidate's latest results.

    Undersized downloads are skipped. Candidates missing from the feed's latest download are soft-deleted with
    `is_removed`. `n_updates` counts changes to the vote count or the number of precincts reporting.
    """
    output_dir = resolve_output_dir(spark, out_dir, "results_upsert_latest")
    return LATEST_RESULTS.catch_up(state_feed.read_lines(spark, data_dir), output_dir)


def results_history_intervals(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 table from wire feed polls, with one row per candidate and interval of unchanged results.

    Rows with `valid_from <= t < valid_to` reproduce the poll at time t. A null `valid_to` marks an open interval.
    """
    output_dir = resolve_output_dir(spark, out_dir, "results_history_intervals")
    return HISTORY_INTERVALS.catch_up(
        read_table(spark, data_dir, "wire_results"), output_dir
    )


def _select_line_observations(lines: DataFrame) -> DataFrame:
    columns = [
        *state_feed.CANDIDATE_KEY,
        "fetched_at",
        "line_no",
        "full_name",
        *_STATE_VALUE_COLUMNS,
    ]
    return state_feed.cast_numeric_columns(
        lines.select(*columns, state_feed.line_char_count().alias("length"))
    )


def _is_full_download() -> Column:
    return state_feed.download_char_count() > state_feed.SHORT_DOWNLOAD_BYTES


def _select_record_observations(records: DataFrame) -> DataFrame:
    columns = [*_WIRE_CANDIDATE_KEY, "fetched_at", "record_no", *_WIRE_VALUE_COLUMNS]
    return records.withColumn("winner", false_if_null("winner")).select(*columns)


def _merge_downloads(
    stored: DataFrame, lines: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Merge new downloads with the stored rows, each of which summarizes a candidate's earlier observations."""
    partitioned = repartition_for_window(lines, state_feed.CANDIDATE_KEY)
    observations = last_per_key(
        partitioned, [*state_feed.CANDIDATE_KEY, "fetched_at"], "line_no"
    ).select(
        *state_feed.CANDIDATE_KEY,
        "full_name",
        *_STATE_VALUE_COLUMNS,
        F.col("fetched_at").alias("first_seen_at"),
        F.col("fetched_at").alias("last_seen_at"),
        F.lit(0).alias("n_updates"),
    )
    candidate_window = Window.partitionBy(*state_feed.CANDIDATE_KEY).orderBy(
        "last_seen_at"
    )
    cumulative_window = candidate_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_update = F.struct(*_STATE_VALUE_COLUMNS) != F.lag(
        F.struct(*_STATE_VALUE_COLUMNS)
    ).over(candidate_window)
    latest_downloads = broadcast_if_small(
        downloads.groupBy(*FEED_KEY).agg(F.max("fetched_at").alias("newest_at"))
    )
    return (
        observations.unionByName(stored.drop("is_removed"))
        .withColumn("n_updates", F.col("n_updates") + F.when(is_update, 1).otherwise(0))
        .withColumns(
            {
                "first_seen_at": F.min("first_seen_at").over(cumulative_window),
                "n_updates": F.sum("n_updates").over(cumulative_window),
                "is_last": F.lead("last_seen_at").over(candidate_window).isNull(),
            }
        )
        .filter("is_last")
        .join(latest_downloads, FEED_KEY)
        .withColumn("is_removed", F.col("last_seen_at") < F.col("newest_at"))
    )


def _extend_intervals(
    stored: DataFrame, records: DataFrame, polls: DataFrame
) -> DataFrame:
    """Build validity intervals. Open intervals count as poll 0, so the first new poll extends or closes them."""
    election_window = Window.partitionBy("election").orderBy("fetched_at")
    poll_columns = {
        "poll_no": F.row_number().over(election_window),
        "next_at": F.lead("fetched_at").over(election_window),
    }
    polls = broadcast_if_small(polls.withColumns(poll_columns))
    observations = (
        last_per_key(
            repartition_for_window(records, _WIRE_CANDIDATE_KEY),
            [*_WIRE_CANDIDATE_KEY, "fetched_at"],
            "record_no",
        )
        .join(polls, wire_feed.POLL)
        .withColumns({"valid_from": F.col("fetched_at"), "n_polls": F.lit(1)})
    )
    open_intervals = (
        stored.filter(F.col("valid_to").isNull())
        .join(polls.filter("poll_no = 1"), "election")
        .withColumns({"poll_no": F.lit(0), "next_at": F.col("fetched_at")})
    )
    group_columns = [*_WIRE_CANDIDATE_KEY, *_WIRE_VALUE_COLUMNS]
    columns = [*group_columns, "valid_from", "n_polls", "poll_no", "next_at"]
    # Gaps and islands: this difference is constant across consecutive polls where a candidate's values are unchanged.
    island_id = F.col("poll_no") - F.row_number().over(
        Window.partitionBy(*group_columns).orderBy("poll_no")
    )
    return (
        observations.select(*columns)
        .unionByName(open_intervals.select(*columns))
        .withColumn("stretch", island_id)
        .groupBy(*group_columns, "stretch")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("next_at", "poll_no").alias("valid_to"),
            F.sum("n_polls").alias("n_polls"),
        )
    )


LATEST_RESULTS = IncrementalSnapshotTable(
    series=FEED_KEY,
    sequence="line_no",
    subject=state_feed.CANDIDATE_KEY,
    appearance=_select_line_observations,
    schema=f"""
        {build_string_schema(state_feed.CANDIDATE_KEY)}, full_name string, votecount bigint, precinctsreporting bigint,
        first_seen_at timestamp_ntz, last_seen_at timestamp_ntz, n_updates bigint, is_removed boolean""",
    key=state_feed.CANDIDATE_KEY,
    layout=BY_STATE,
    appearance_layout=BY_STATE_AND_POLL,
    fold=_merge_downloads,
    usable=_is_full_download,
)

HISTORY_INTERVALS = IncrementalSnapshotTable(
    series=["election"],
    sequence="record_no",
    subject=_WIRE_CANDIDATE_KEY,
    appearance=_select_record_observations,
    schema="""
        election string, raceid bigint, reportingunitid string, candidateid bigint, valid_from timestamp_ntz,
        valid_to timestamp_ntz, n_polls bigint, votecount bigint, precinctsreporting bigint, winner boolean""",
    key=[*_WIRE_CANDIDATE_KEY, "valid_from"],
    layout=BY_REPORTING_UNIT,
    appearance_layout=BY_POLL,
    fold=_extend_intervals,
    absence_counts=True,
)
