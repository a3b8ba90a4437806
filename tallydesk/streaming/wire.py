"""Streaming jobs that process wire feed records as they arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.election import GENERAL
from tallydesk.functions.times import period_index, seconds_between, update_time
from tallydesk.session import resolve_output_dir
from tallydesk.sinks.tables import (
    BY_REPORTING_UNIT,
    BY_STATE,
    PartitionedTable,
    StoredTable,
)
from tallydesk.sources.wire_feed import CANDIDATE, CONTEST_KEY, is_at_level
from tallydesk.streaming.runner import CATCH_UP, Pace, first_sightings, run_stateful

SESSION_GAP_MINUTES = 60

_ELECTION_CANDIDATE_KEY = ["election", *CANDIDATE]
_UNIT_KEY = ["statepostal", "reportingunitid"]
_WINDOW_SCHEMA = """
    statepostal string, window_start timestamp_ntz, window_end timestamp_ntz, n_updates bigint,
    last_update_at timestamp_ntz"""
_SESSION_SCHEMA = """
    statepostal string, reportingunitid string, first_update_at timestamp_ntz, last_update_at timestamp_ntz,
    n_updates bigint"""


def stream_latest_results(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert each candidate's latest results into a stored table.

    Records are ordered by the feed's update time, so a stale record in a later poll never overwrites a newer one.
    """
    job_dir = resolve_output_dir(spark, out_dir, "stream_latest_results")
    record = F.struct(
        "updated_at",
        "fetched_at",
        "record_no",
        "votecount",
        "votepct",
        "winner",
        "precinctsreporting",
    )
    latest_df = (
        _read_record_stream(spark, data_dir, pace)
        .groupBy(*_ELECTION_CANDIDATE_KEY)
        .agg(F.max(record).alias("record"))
        .select(*_ELECTION_CANDIDATE_KEY, "record.*")
        .drop("record_no")
    )
    target = PartitionedTable(
        spark,
        f"{job_dir}/latest",
        latest_df.schema,
        BY_REPORTING_UNIT,
        _ELECTION_CANDIDATE_KEY,
    )
    run_stateful(latest_df, job_dir, pace, target.upsert_changes)
    return target.read()


def stream_race_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Emit one alert per called winner, even if the feed repeats, retracts or reissues the call.

    `alerts` is an append-only log. The returned `calls` table holds the earliest record of each call and is
    updated if an earlier record arrives late.
    """
    job_dir = resolve_output_dir(spark, out_dir, "stream_race_calls")
    winner_columns = ("statepostal", "officename", "seatname", "last_name", "party")
    earliest_df = (
        _read_record_stream(spark, data_dir, pace)
        .filter(F.col("winner") & is_at_level("state", "national"))
        .groupBy(*_ELECTION_CANDIDATE_KEY)
        .agg(
            F.min(
                F.struct(
                    F.col("fetched_at").alias("called_at"), "record_no", *winner_columns
                )
            ).alias("call")
        )
        .select(*_ELECTION_CANDIDATE_KEY, "call.*")
        .drop("record_no")
    )
    calls = PartitionedTable(
        spark,
        f"{job_dir}/calls",
        earliest_df.schema,
        BY_REPORTING_UNIT,
        _ELECTION_CANDIDATE_KEY,
    )
    alerts = StoredTable(spark, f"{job_dir}/alerts", earliest_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = calls.read(
            batch_id, like=batch_df.select(*_ELECTION_CANDIDATE_KEY)
        )
        alerts.upsert(
            batch_df.join(existing_df, _ELECTION_CANDIDATE_KEY, "left_anti"), batch_id
        )
        calls.upsert(batch_df.subtract(existing_df), batch_id)

    run_stateful(earliest_df, job_dir, pace, write_batch)
    return calls.read()


def stream_update_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Count distinct contest updates per state in 15-minute tumbling windows of the feed's update time."""
    job_dir = resolve_output_dir(spark, out_dir, "stream_update_windows")
    window_key = ["statepostal", "window_start", "window_end"]
    windows = StoredTable(spark, f"{job_dir}/windows", _WINDOW_SCHEMA, window_key)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = batch_df.withColumn(
            "window", F.window("updated_at", "15 minutes")
        ).select(
            "statepostal",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.lit(1).alias("n_updates"),
            F.col("updated_at").alias("last_update_at"),
        )
        windows.merge(windowed_df, batch_id, n_updates=F.sum, last_update_at=F.max)

    updates_df = _deduplicate_updates(
        _read_record_stream(spark, data_dir, pace), ["statepostal", *CONTEST_KEY]
    )
    run_stateful(updates_df, job_dir, pace, write_batch)
    return windows.read()


def stream_reporting_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Sessionize each county's updates, starting a new session after a gap of more than an hour.

    A late update can bridge a gap and merge two sessions into one. Spark's session windows would require
    a watermark or a full rewrite of the result in every batch, so sessions are merged in the stored table.
    """
    job_dir = resolve_output_dir(spark, out_dir, "stream_reporting_sessions")
    county_df = _read_record_stream(spark, data_dir, pace).filter(
        (F.col("election") == GENERAL) & is_at_level("county")
    )
    sessions = PartitionedTable(
        spark, f"{job_dir}/sessions", _SESSION_SCHEMA, BY_STATE, _UNIT_KEY
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_sessions_df = batch_df.withColumns(
            {
                "first_update_at": F.col("updated_at"),
                "last_update_at": F.col("updated_at"),
                "n_updates": F.lit(1),
            }
        )
        existing_df = sessions.read(batch_id, like=batch_df.select(*_UNIT_KEY))
        sessions.upsert(
            _merge_sessions(
                new_sessions_df.drop("updated_at").unionByName(existing_df)
            ),
            batch_id,
        )

    run_stateful(_deduplicate_updates(county_df, _UNIT_KEY), job_dir, pace, write_batch)
    return sessions.read()


def _read_record_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return pace.read(spark, data_dir, "wire_results").withColumn(
        "updated_at", update_time(F.col("lastupdated"))
    )


def _deduplicate_updates(records_df: DataFrame, key_columns: list[str]) -> DataFrame:
    return first_sightings(
        records_df.select(*key_columns, "updated_at").dropna(subset="updated_at")
    )


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each reporting unit's sessions that are at most `SESSION_GAP_MINUTES` apart."""
    aggregations = [
        F.min("first_update_at").alias("first_update_at"),
        F.max("last_update_at").alias("last_update_at"),
        F.sum("n_updates").alias("n_updates"),
    ]
    # Sessions starting in the same hour always merge, so pre-aggregating limits even a hot key to one row per hour.
    hourly = sessions_df.groupBy(
        *_UNIT_KEY,
        period_index(F.col("first_update_at"), SESSION_GAP_MINUTES).alias("hour"),
    )
    unit_window = Window.partitionBy(*_UNIT_KEY).orderBy("hour")
    previous_end = F.max("last_update_at").over(
        unit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        seconds_between(previous_end, F.col("first_update_at"))
        > 60 * SESSION_GAP_MINUTES
    )
    return (
        hourly.agg(*aggregations)
        .withColumn("after_pause", is_new_session)
        .withColumn("session_no", F.count_if("after_pause").over(unit_window))
        .groupBy(*_UNIT_KEY, "session_no")
        .agg(*aggregations)
    )
