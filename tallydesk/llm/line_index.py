"""An LSM-style index of previously seen line hashes, stored as levels of sorted runs.

A run is a Parquet table, bucketed and sorted by hash, containing the lines first seen in a range of consecutive
batches. Each batch adds a run at level 0, and two runs at the same level are compacted into one at the next, so
each batch is joined against a logarithmic number of runs. All runs share the same bucketing, so only the incoming
batch is shuffled or sorted.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.session import get_shuffle_partitions
from tallydesk.sinks.files import open_folder

# The two halves of a line's 128-bit hash.
HASH_COLUMNS = ["high", "low"]

# Spark only uses the stored sort order of single-file buckets when this setting is enabled.
_BUCKET_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"
_RUN_DIR_PATTERN = re.compile(r"batches-(\d+)-(\d+)-buckets-(\d+)-[0-9a-f]+")


class IndexRun(NamedTuple):
    first_batch: int
    last_batch: int
    n_buckets: int
    path: str

    @property
    def level(self) -> int:
        return (self.last_batch - self.first_batch).bit_length()


@contextmanager
def trusting_stored_order(spark: SparkSession) -> Iterator[None]:
    """Let sort-merge joins planned in this context use the runs' stored order instead of re-sorting them."""
    previous_value = spark.conf.get(_BUCKET_ORDERING_CONF)
    spark.conf.set(_BUCKET_ORDERING_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_BUCKET_ORDERING_CONF, previous_value)


class LineIndex:
    """An index of runs in one directory, which later sessions can reopen. Concurrent writers are not supported.

    `n_buckets` is fixed by the first batch and defaults to the session's number of shuffle partitions.
    A run is visible once Spark writes its `_SUCCESS` marker. Cleanup of compacted runs is left to storage retention.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        self._spark = spark
        self._folder = open_folder(spark, path)
        self._tables: dict[IndexRun, DataFrame] = {}
        self._n_buckets = next(
            (run.n_buckets for run in self.runs()),
            n_buckets or get_shuffle_partitions(spark),
        )

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first."""
        active_runs: list[IndexRun] = []
        for run in sorted(
            self._complete_runs(), key=lambda run: (run.first_batch, -run.last_batch)
        ):
            if not active_runs or run.first_batch > active_runs[-1].last_batch:
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch of lines (`high`, `low`, `doc`). Batch ids must be consecutive, starting at 0.

        Returns the hashes not seen in earlier batches, each with its largest `doc`. Replaying a batch
        is idempotent: it returns the same result and leaves the index unchanged.
        """
        for run in self._complete_runs():
            if run.first_batch == run.last_batch == batch_id:
                return self._read(run)
        runs = self._compacted()
        if batch_id != (expected := runs[-1].last_batch + 1 if runs else 0):
            raise ValueError(f"the next batch is {expected}, not {batch_id}")
        new_hashes = lines.groupBy(*HASH_COLUMNS).agg(F.max("doc").alias("doc"))
        if self._n_buckets != get_shuffle_partitions(self._spark):
            new_hashes = new_hashes.repartition(self._n_buckets, *HASH_COLUMNS)
        for run in runs:
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), HASH_COLUMNS, "left_anti"
            )
        return self._read(self._write(new_hashes, batch_id, batch_id))

    def _compacted(self) -> list[IndexRun]:
        """Compact runs until each level has at most one, and return the active runs."""
        runs = self.runs()
        while len(runs) > 1 and runs[-2].level == runs[-1].level:
            older, newer = runs[-2:]
            joined = (
                self._read(older)
                .hint("merge")
                .join(
                    self._read(newer).toDF(*HASH_COLUMNS, "newer_doc"),
                    HASH_COLUMNS,
                    "full",
                )
            )
            merged = joined.select(
                *HASH_COLUMNS, F.coalesce("doc", "newer_doc").alias("doc")
            )
            runs[-2:] = [self._write(merged, older.first_batch, newer.last_batch)]
        return runs

    def _complete_runs(self) -> Iterator[IndexRun]:
        for name in self._folder.names():
            if (match := _RUN_DIR_PATTERN.fullmatch(name)) and self._folder.holds(
                f"{name}/_SUCCESS"
            ):
                yield IndexRun(*map(int, match.groups()), f"{self._folder.path}/{name}")

    def _write(self, entries: DataFrame, first_batch: int, last_batch: int) -> IndexRun:
        name = f"batches-{first_batch}-{last_batch}-buckets-{self._n_buckets}-{uuid.uuid4().hex[:8]}"
        run = IndexRun(
            first_batch, last_batch, self._n_buckets, f"{self._folder.path}/{name}"
        )
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            "parquet.enable.dictionary": "false",
        }
        with self._table_name() as table, trusting_stored_order(self._spark):
            writer = entries.write.bucketBy(run.n_buckets, *HASH_COLUMNS).sortBy(
                *HASH_COLUMNS
            )
            writer.saveAsTable(table, "parquet", path=run.path, **options)
        return run

    def _read(self, run: IndexRun) -> DataFrame:
        if run not in self._tables:
            location = run.path.replace("\\", "\\\\").replace("'", "\\'")
            with self._table_name() as table:
                self._spark.sql(
                    f"""CREATE TABLE {table} (high bigint, low bigint, doc bigint) USING parquet
                    CLUSTERED BY (high, low) SORTED BY (high, low) INTO {run.n_buckets} BUCKETS LOCATION '{location}'"""
                )
                self._tables[run] = self._spark.table(table)
        return self._tables[run]

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for a short-lived external table, since Spark reads bucketing metadata only from its catalog."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
