"""Debouncing: buffer each poll until its rows stop arriving, to avoid publishing and then correcting a partial poll.

The watermark is the latest `landed_at` seen by the stream, and `quiet_timers` uses it to detect inactive polls. A poll
can be too large for a single key's state, so the rows themselves are buffered in the `held` table. Late data is never
dropped: a row behind the watermark is released immediately as a correction.

The watermark does not advance without new data, so the buffer is also flushed when a stream has caught up, and when
a running stream has received nothing for the quiet period.
"""

import threading
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.times import epoch_micros
from tallydesk.operators.materialize import (
    broadcast_if_small,
    create_empty_df,
    checkpoint_to_storage,
)
from tallydesk.session import RECOMMENDED_SETTINGS, STATE_STORE_SETTING, clone_session
from tallydesk.sinks.tables import PartitionedTable, Partitioning
from tallydesk.streaming import quiet_timers
from tallydesk.streaming.runner import Pace, RunningStream, start_batches

DEFAULT_QUIET_SECONDS = 60

# Timers require RocksDB, which opens one state store per shuffle partition. The state is only one record per open
# poll, so use few partitions and disable the megabytes of disk preallocation per store.
_TIMER_SESSION_SETTINGS = {
    STATE_STORE_SETTING: RECOMMENDED_SETTINGS[STATE_STORE_SETTING],
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

StreamReaderFn = Callable[[SparkSession], DataFrame]
BatchHandler = Callable[[DataFrame], None]


def start_poll_stream(
    spark: SparkSession,
    read_stream: StreamReaderFn,
    key_col: str,
    folder: str,
    pace: Pace,
    quiet_seconds: int | None,
    handler: BatchHandler,
) -> RunningStream:
    """Pass rows from `read_stream` to `handler` as they arrive or, if `quiet_seconds` is set, as polls are released.

    A poll is keyed by `key_col` and `fetched_at`. Delivery is at-least-once: rows may be replayed after a restart.
    """
    if quiet_seconds is None:
        return start_batches(
            read_stream(spark), folder, pace, lambda batch_df, _: handler(batch_df)
        )
    return DebouncedStream(
        spark, read_stream, key_col, f"{folder}/holding", pace, quiet_seconds, handler
    )


class DebouncedStream:
    """A running stream that releases inactive polls. It runs in its own session but emits rows in the caller's."""

    def __init__(
        self,
        spark: SparkSession,
        read_stream: StreamReaderFn,
        key_col: str,
        folder: str,
        pace: Pace,
        quiet_seconds: int,
        handler: BatchHandler,
    ):
        self._spark = spark
        stream_df = read_stream(clone_session(spark, _TIMER_SESSION_SETTINGS))
        self._owner = key_col
        self._pace = pace
        self._quiet_seconds = quiet_seconds
        self._take = handler
        self._held = PartitionedTable(
            spark, f"{folder}/held", stream_df.schema, Partitioning([key_col])
        )
        self._lock = threading.Lock()
        self._last_busy = time.monotonic()
        rows_and_releases = self._clocked(stream_df).unionByName(
            self._releases(stream_df), allowMissingColumns=True
        )
        self.query = start_batches(rows_and_releases, folder, pace, self._step)

    def awaitTermination(self, timeout: int) -> bool:
        terminated = self.query.awaitTermination(timeout)
        refresh_seconds = self._pace.refresh_seconds
        with self._lock:
            # New files can go undetected for a full refresh interval.
            is_idle = (
                refresh_seconds is not None
                and time.monotonic() - self._last_busy
                > self._quiet_seconds + refresh_seconds
            )
            if (
                refresh_seconds is None if terminated else is_idle
            ) and not self._held.is_empty():
                self._take(remaining_rows := self._held.read())
                self._held.replace(remaining_rows.limit(0))
        return terminated

    def stop(self) -> None:
        self.query.stop()

    def _clocked(self, stream_df: DataFrame) -> DataFrame:
        """Wrap each row in a struct column, advancing the stream's watermark from `landed_at`."""
        timestamped_df = stream_df.select(
            F.struct("*").alias("row"),
            F.timestamp_micros(epoch_micros("landed_at")).alias("clock"),
        )
        return timestamped_df.withWatermark("clock", "0 seconds").select("row")

    def _releases(self, stream_df: DataFrame) -> DataFrame:
        quiet_micros = self._quiet_seconds * 10**6
        landed_micros = epoch_micros("landed_at")
        arrivals = stream_df.select(
            F.col(self._owner).alias("owner"),
            epoch_micros("fetched_at").alias("fetched"),
            debounce_bucket(self._quiet_seconds).alias("period"),
            landed_micros.alias("first"),
            landed_micros.alias("last"),
        )
        # Spark drops input to a stateful operator that is behind the watermark, so these rows get a far-future event
        # time. A query uses the minimum of its watermarks, so the one on the data rows still fires the timers.
        return (
            arrivals.mapInArrow(
                quiet_timers.combine_sightings, quiet_timers.SIGHTING_SCHEMA
            )
            .withColumn("never_late", F.expr("TIMESTAMP_LTZ '2200-01-01'"))
            .withWatermark("never_late", "0 seconds")
            .groupBy("owner", "fetched")
            .transformWithState(
                quiet_timers.QuietPolls(quiet_micros),
                quiet_timers.RELEASE_SCHEMA,
                "Append",
                "EventTime",
            )
        )

    def _step(self, batch_df: DataFrame, _: int) -> None:
        with self._lock:
            # Checkpointing evaluates the batch once and in full, which commits the state. A union takes the
            # session of its left DataFrame, so this also moves the batch to the caller's session.
            batch_df = create_empty_df(self._spark, batch_df.schema).union(
                checkpoint_to_storage(batch_df)
            )
            n_new_rows, n_releases = batch_df.agg(
                F.count("row"), F.count("through")
            ).first()
            new_rows = batch_df.filter("row IS NOT NULL").select("row.*")
            if n_releases:
                due_polls = (
                    batch_df.filter("row IS NULL")
                    .groupBy("owner", "fetched")
                    .agg(F.max("through").alias("through"))
                )
                self._release(new_rows, broadcast_if_small(due_polls))
            elif n_new_rows:
                self._held.upsert(new_rows, self._held.next_batch())
            if n_new_rows:
                self._last_busy = time.monotonic()

    def _release(self, new_rows: DataFrame, due_polls: DataFrame) -> None:
        """Pass due rows to the handler and buffer the rest.

        Rows are deleted from `held` only after the handler returns, so an interruption in between loses no data.
        """
        matches_poll = (F.col(self._owner) == F.col("owner")) & (
            epoch_micros("fetched_at") == F.col("fetched")
        )
        is_due = matches_poll & (epoch_micros("landed_at") <= F.col("through"))
        buffered_due_rows = self._held.read(
            like=due_polls.select(F.col("owner").alias(self._owner))
        ).join(due_polls, is_due, "left_semi")
        released_rows = buffered_due_rows.unionByName(
            new_rows.join(due_polls, is_due, "left_semi")
        )
        if not released_rows.isEmpty():
            self._take(released_rows)
        self._held.revise(
            new_rows.join(due_polls, is_due, "left_anti"),
            buffered_due_rows.select(self._owner, "fetched_at", "landed_at"),
        )


def debounce_bucket(quiet_seconds: int) -> Column:
    """Bucket `landed_at` into intervals short enough that a poll's rows in one bucket are always released together."""
    return F.call_function(
        "div", epoch_micros("landed_at"), F.lit(max(1, quiet_seconds * 10**6 // 2))
    )
