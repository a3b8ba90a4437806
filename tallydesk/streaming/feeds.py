"""Feeds that give a live loop all rows of a poll, backed by its own staging table or by a raw file archive."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.sinks.tables import PartitionedTable
from tallydesk.sources import night_files
from tallydesk.sources.page_archive import PageArchive
from tallydesk.sources.state_feed import POLL_KEY
from tallydesk.sources.tables import (
    RESULT_PARTITIONS,
    SCHEMAS,
    create_file_stream_reader,
    is_archive,
)
from tallydesk.streaming.holding import start_poll_stream
from tallydesk.streaming.runner import Pace, RunningStream, start_batches


class PollFeed(Protocol):
    def rows_of(self, polls: DataFrame) -> DataFrame:
        """Return the rows of `polls`, keyed by `fetched_at` and optionally `statepostal`, reading only their files."""

    def with_rows(self, polls: DataFrame) -> DataFrame:
        """Filter `polls` to those that still have rows. All of them must have had rows at some point."""


class StagingTable:
    """Append-only table of streamed rows, partitioned by poll. It may contain duplicates."""

    def __init__(self, spark: SparkSession, path: str, table: str):
        self._rows = PartitionedTable(
            spark, path, SCHEMAS[table], RESULT_PARTITIONS[table]
        )

    def add(self, df: DataFrame) -> None:
        self._rows.upsert(df, self._rows.next_batch())

    def rows_of(self, polls: DataFrame) -> DataFrame:
        return self._rows.read(like=polls)

    def with_rows(self, polls: DataFrame) -> DataFrame:
        return polls


def open_feed(
    spark: SparkSession, data_dir: str, table: str, folder: str
) -> StagingTable | PageArchive:
    """Open `table` directly if it is an archive; otherwise open its staging table under `folder`."""
    if not is_archive(spark, data_dir, table):
        return StagingTable(spark, f"{folder}/inbox", table)
    page_format = (
        night_files.wire_page_format()
        if table == "wire_results"
        else night_files.result_page_format()
    )
    return PageArchive(spark, f"{data_dir}/{table}", page_format)


def follow_feed(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    refresh: Callable[[PollFeed, DataFrame], None],
    *,
    pace: Pace,
    quiet_seconds: int | None,
    wanted: Column,
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> RunningStream:
    """Start a stream that calls `refresh` with a results table's feed and the per-state polls each batch changed.

    For a plain table, rows matching `wanted` are passed through `condense` and appended to a staging table. An archive
    already stores rows by poll and may retract them, so only its page list is streamed and the archive is the feed.
    """
    feed = open_feed(spark, data_dir, table, folder)
    if isinstance(feed, PageArchive):
        if quiet_seconds is not None:
            raise ValueError(
                "polls are held before they are archived; give live_raw_files_loop the quiet time"
            )
        pages = feed.pages.follow(
            create_file_stream_reader(spark, SCHEMAS[table], pace.files_per_batch)
        ).filter(wanted)
        return start_batches(
            pages,
            folder,
            pace,
            lambda batch_df, _: refresh(
                feed, checkpoint_to_storage(feed.touched_polls(batch_df))
            ),
        )

    def process_batch(batch_df: DataFrame) -> None:
        feed.add(condense(batch_df))
        refresh(feed, checkpoint_to_storage(batch_df.select(*POLL_KEY).distinct()))

    def read_stream(session: SparkSession) -> DataFrame:
        return pace.read(session, data_dir, table).filter(wanted)

    key_col = "election" if table == "wire_results" else "statepostal"
    return start_poll_stream(
        spark, read_stream, key_col, folder, pace, quiet_seconds, process_batch
    )
