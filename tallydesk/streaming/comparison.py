"""Streaming comparison of state feed and wire vote counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import (
    GENERAL,
    STATE_DEM,
    STATE_GOP,
    STATE_HOUSE,
    STATE_SENATE,
    WIRE_DEM,
    WIRE_GOP,
)
from tallydesk.functions.codes import map_codes
from tallydesk.functions.numbers import readable_count
from tallydesk.functions.times import period_index, seconds_between, timestamp_literal
from tallydesk.session import resolve_output_dir
from tallydesk.sinks.tables import StoredTable
from tallydesk.streaming.runner import CATCH_UP, Pace, first_sightings, run_stateful

JOIN_WINDOW_MINUTES = 30

# Identifies a party's candidate for a legislative seat, using the state feed's codes.
_CANDIDATE_JOIN_KEY = ["statepostal", "feed", "district", "party"]
_FEED_BY_OFFICE = {STATE_SENATE: "state_senate", STATE_HOUSE: "state_house"}
_WIRE_TO_STATE_PARTY = {WIRE_DEM: STATE_DEM, WIRE_GOP: STATE_GOP}
_SEAT_PREFIX = "District "

_PAIR_SCHEMA = """
    statepostal string, feed string, state_at timestamp_ntz, line_no bigint, wire_at timestamp_ntz,
    record_no bigint, district string, party string, vote_gap bigint"""


def stream_source_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Join state and wire legislative vote counts fetched within 30 minutes of each other to show which is ahead.

    `vote_gap` is the state count minus the wire count. A stream-stream join without a watermark would keep
    unbounded state. Instead, counts are written to a table and each micro-batch is joined with the stored counts
    in its time window, so a pair is appended when the second of its two counts arrives.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_source_comparison")
    state_counts = _select_state_counts(pace.read(spark, data_dir, "state_results"))
    counts_stream = state_counts.unionByName(
        _select_wire_counts(pace.read(spark, data_dir, "wire_results"))
    ).dropna()
    counts_table = StoredTable(spark, f"{output_dir}/counts", counts_stream.schema)
    pairs_table = StoredTable(spark, f"{output_dir}/pairs", _PAIR_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest, latest = batch_df.agg(
            F.min("fetched_at"), F.max("fetched_at")
        ).first()
        tolerance = F.lit(timedelta(minutes=JOIN_WINDOW_MINUTES))
        in_window = F.col("fetched_at").between(
            timestamp_literal(earliest) - tolerance,
            timestamp_literal(latest) + tolerance,
        )
        pairs_table.upsert(
            _join_new_counts(
                batch_df, counts_table.read(before=batch_id).filter(in_window)
            ),
            batch_id,
        )
        counts_table.upsert(batch_df, batch_id)

    run_stateful(first_sightings(counts_stream), output_dir, pace, process_batch)
    return pairs_table.read()


def _select_state_counts(lines: DataFrame) -> DataFrame:
    return lines.filter(
        F.col("feed").isin(*_FEED_BY_OFFICE.values())
        & F.col("party").isin(*_WIRE_TO_STATE_PARTY.values())
    ).select(
        *_CANDIDATE_JOIN_KEY,
        F.lit(False).alias("is_wire"),
        "fetched_at",
        F.col("line_no").alias("seq_no"),
        readable_count(F.col("votecount")).alias("votecount"),
    )


def _select_wire_counts(records: DataFrame) -> DataFrame:
    seat = F.col("seatname")
    return records.filter(F.col("election") == GENERAL).select(
        "statepostal",
        map_codes(F.col("officename"), _FEED_BY_OFFICE).alias("feed"),
        F.when(
            seat.startswith(_SEAT_PREFIX), F.substr(seat, F.lit(len(_SEAT_PREFIX) + 1))
        ).alias("district"),
        map_codes(F.col("party"), _WIRE_TO_STATE_PARTY).alias("party"),
        F.lit(True).alias("is_wire"),
        "fetched_at",
        F.col("record_no").alias("seq_no"),
        "votecount",
    )


def _join_new_counts(new_counts: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Return the state/wire pairs within the join window that have at least one new count.

    The join key includes a time bucket to avoid matching each count against the candidate's full history.
    """
    all_counts = new_counts.withColumn("is_new", F.lit(True)).unionByName(
        stored_counts.withColumn("is_new", F.lit(False))
    )
    count_struct = F.struct("fetched_at", "seq_no", "votecount", "is_new")
    period = F.col("period")
    all_counts = all_counts.withColumn(
        "period", period_index(F.col("fetched_at"), JOIN_WINDOW_MINUTES)
    )
    nearby_periods = F.explode(F.sequence(period - 1, period + 1)).alias("period")
    state_counts = all_counts.filter("NOT is_wire").select(
        *_CANDIDATE_JOIN_KEY, count_struct.alias("state"), nearby_periods
    )
    wire_counts = all_counts.filter("is_wire").select(
        *_CANDIDATE_JOIN_KEY, count_struct.alias("wire"), period
    )
    state, wire = F.col("state"), F.col("wire")
    return (
        state_counts.join(wire_counts, [*_CANDIDATE_JOIN_KEY, "period"])
        .filter(state.is_new | wire.is_new)
        .filter(
            F.abs(seconds_between(state.fetched_at, wire.fetched_at))
            <= 60 * JOIN_WINDOW_MINUTES
        )
        .select(
            *_CANDIDATE_JOIN_KEY,
            state.fetched_at.alias("state_at"),
            state.seq_no.alias("line_no"),
            wire.fetched_at.alias("wire_at"),
            wire.seq_no.alias("record_no"),
            (state.votecount - wire.votecount).alias("vote_gap"),
        )
    )
