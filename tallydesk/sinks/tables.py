"""Tables that are updated incrementally across runs and micro-batches."""

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallydesk.operators.materialize import (
    broadcast_if_small,
    create_empty_df,
    checkpoint_to_storage,
    estimated_size_agg,
)
from tallydesk.session import get_shuffle_partitions
from tallydesk.sinks.files import Folder, open_folder

# After this many change batches, a keyed table is compacted into a full snapshot to keep reads cheap.
CHANGES_PER_SNAPSHOT = 16
# A partition that exceeds this many pieces is compacted into one.
PIECES_PER_PARTITION = 8

_BATCH_DIR_PATTERN = re.compile(r"(\d+)-(changes|snapshot)-[0-9a-f]+")
_PARTITION = "_partition"
_PIECE_LIST = "_pieces.json"
_ANY = "*"

# A manifest: maps each partition to the batch directories that contain its pieces.
_PartitionPieces = dict[str, list[str]]


class _Batch(NamedTuple):
    number: int
    kind: str
    path: str


class StoredTable:
    """A directory of numbered Parquet batches, each a full snapshot or the changes since the previous batch.

    A batch is committed once Spark writes its success marker, so an interrupted write exposes no partial
    state. Committed batch numbers are never rewritten, so replays are idempotent. With a `key`, a batch's
    rows replace all earlier rows with the same key. Files are never modified or deleted.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = open_folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = list(key)

    def next_batch(self) -> int:
        return _next_batch_number(self._folder)

    def read(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state before the given batch.

        With `like`, whose columns must be a subset of the key, filter the rows with a null-safe semi join.
        The filter is applied at the scan, so a small update doesn't require ranking a large table.
        """
        batches = _get_live_batches(self._folder, before)
        rows = self._load([batch.path for batch in batches])
        if like is not None and batches:
            filter_keys = broadcast_if_small(
                like.select(F.struct("*").alias("_wanted")).distinct()
            )
            rows = rows.join(
                filter_keys, F.struct(*like.columns) == F.col("_wanted"), "left_semi"
            )
        return (
            self._newest_per_key(rows) if self._key and len(batches) > 1 else rows
        ).drop("_batch")

    def added_in(self, batch_id: int) -> DataFrame:
        """Return the rows that the given batch appended to an unkeyed table."""
        return self._load(
            [
                batch.path
                for batch in _get_live_batches(self._folder)
                if batch.number == batch_id
            ]
        ).drop("_batch")

    def upsert_changes(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert only new or changed rows. Expects one row per key."""
        columns = self._schema.names
        existing = self.read(batch_id, like=rows.select(*self._key)).select(
            F.struct(*columns).alias("_stored")
        )
        self.upsert(
            rows.join(existing, F.struct(*columns) == F.col("_stored"), "left_anti"),
            batch_id,
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows as the given batch. If the table has no key, they are appended."""
        if batch_id >= self.next_batch():
            self._write_changes(self._stamped(rows, batch_id), batch_id)

    def merge(
        self, rows: DataFrame, batch_id: int, **aggregations: Callable[[str], Column]
    ) -> None:
        """Merge the rows with existing rows by key, using the given aggregation for each non-key column."""
        existing = self.read(batch_id, like=rows.select(*self._key))
        combined = rows.unionByName(existing, allowMissingColumns=True)
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in aggregations.items()
        ]
        self.upsert(combined.groupBy(*self._key).agg(*agg_exprs), batch_id)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with the given rows."""
        batch_id = self.next_batch()
        self._write_snapshot(self._stamped(rows, batch_id), batch_id)

    def replace_if_changed(self, rows: DataFrame) -> None:
        """Overwrite the table unless it already contains exactly these rows."""
        rows = rows.select(*self._schema.names)
        existing = self.read()
        if (
            not self.next_batch()
            or not rows.exceptAll(existing).union(existing.exceptAll(rows)).isEmpty()
        ):
            self.replace(rows)

    def _write_changes(self, changes: DataFrame, batch_id: int) -> None:
        live_paths = (
            [batch.path for batch in _get_live_batches(self._folder)]
            if self._key
            else []
        )
        if len(live_paths) < CHANGES_PER_SNAPSHOT:
            _write_batch(changes, self._folder, batch_id, "changes")
        else:
            self._write_snapshot(
                self._newest_per_key(self._load(live_paths).unionByName(changes)),
                batch_id,
            )

    def _write_snapshot(self, rows: DataFrame, batch_id: int) -> None:
        _write_batch(rows, self._folder, batch_id, "snapshot")

    def _stamped(self, rows: DataFrame, batch_id: int) -> DataFrame:
        cast_exprs = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self._schema
        ]
        return rows.selectExpr(*cast_exprs, f"{batch_id}L AS _batch")

    def _load(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(list(self._schema)).add("_batch", "long")
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, schema)
        )

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        recency_rank = F.rank().over(
            Window.partitionBy(*self._key).orderBy(F.desc("_batch"))
        )
        return rows.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


@dataclass(frozen=True)
class Partitioning:
    """A table's partitioning scheme: by column values, or by hash buckets of those values.

    Directory names keep only the alphanumeric characters of the values, so different values may share a
    partition. This causes some extra reads but does not affect results.
    """

    columns: Sequence[str]
    n_buckets: int | None = None
    is_small: bool = (
        False  # whether each partition is guaranteed to fit in one task, e.g. with one row per poll
    )

    def name(self, known_columns: Collection[str]) -> Column:
        """Build the partition name expression, with wildcards for parts that `known_columns` can't determine."""
        if self.n_buckets:
            bucket = F.pmod(
                F.xxhash64(*[F.col(column).cast("string") for column in self.columns]),
                F.lit(self.n_buckets),
            )
            return (
                bucket.cast("string") if all(self._told(known_columns)) else F.lit(_ANY)
            )
        sanitize_sql = "coalesce(nullif(upper(left(regexp_replace(string({}), '[^A-Za-z0-9]', ''), 40)), ''), '0')"
        parts = [
            sanitize_sql.format(column) if column in known_columns else f"'{_ANY}'"
            for column in self.columns
        ]
        return F.expr(f"concat_ws('_', {', '.join(parts)})")

    def as_told(self, name: str, known_columns: Collection[str]) -> str:
        """Mask a partition name with wildcards to match what `name(known_columns)` returns for its rows."""
        return "_".join(
            part if is_known else _ANY
            for part, is_known in zip(name.split("_"), self._told(known_columns))
        )

    def _told(self, known_columns: Collection[str]) -> list[bool]:
        known_mask = [column in known_columns for column in self.columns]
        return [all(known_mask)] if self.n_buckets else known_mask


BY_STATE = Partitioning(["statepostal"])
BY_POLL = Partitioning(["fetched_at"])
BY_STATE_AND_POLL = Partitioning(["statepostal", "fetched_at"])
BY_REPORTING_UNIT = Partitioning(["reportingunitid"], n_buckets=16)
POLLS_BY_AREA = Partitioning(["area"], is_small=True)
POLLS_BY_STATE = Partitioning(["statepostal"], is_small=True)


class PartitionedTable(StoredTable):
    """A stored table whose updates read and write only the affected partitions.

    Each batch adds a *piece* to every partition it has rows for, and writes a manifest of the live pieces of all
    partitions. A commit can therefore also drop or rewrite a partition atomically, and reads need only the latest
    manifest, regardless of the number of batches. With a `key`, the partition columns must be a subset of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Partitioning,
        key: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, key)
        self._partitioning = partitioning

    def is_empty(self) -> bool:
        return not self._pieces()

    def read(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read as in `StoredTable.read`. With `like`, partitions are pruned before their files are listed."""
        manifest = self._pieces(before)
        if like is None or not manifest:
            return self._current(manifest).drop("_batch")
        candidates, filter_rows = self._narrow(manifest, like)
        return self._current(candidates, filter_rows).drop("_batch")

    def added_in(self, batch_id: int) -> DataFrame:
        manifest = self._pieces(batch_id + 1)
        batch_pieces = {
            name: dirs[-1:]
            for name, dirs in manifest.items()
            if dirs[-1].startswith(f"{batch_id:09d}-")
        }
        return (
            self._current(batch_pieces)
            .filter(F.col("_batch") == batch_id)
            .drop("_batch")
        )

    def revise(self, rows: DataFrame, delete_keys: DataFrame) -> None:
        """Atomically delete the existing rows that match `delete_keys` on its columns, and add `rows`."""
        batch_id = self.next_batch()
        manifest = self._pieces()
        changes = self._stamped(rows, batch_id)
        candidates, filter_rows = (
            self._narrow(manifest, delete_keys) if manifest else ({}, None)
        )
        if candidates:
            affected = self._current(candidates, filter_rows).agg(
                F.collect_set(self._partitioning.name(self._schema.names))
            )
            to_rewrite = {name: manifest.pop(name) for name in affected.first()[0]}
            retained = self._current(
                to_rewrite, lambda existing: filter_rows(existing, "left_anti")
            )
            changes = (
                self._newest_per_key(changes.unionByName(retained))
                if self._key
                else changes.unionByName(retained)
            )
        self._commit(changes, batch_id, manifest)

    def follow(self, reader: DataStreamReader) -> DataFrame:
        """Stream the currently live pieces and all later ones. Rewriting a partition emits its rows again."""
        batch_id = self.next_batch()
        live_pieces = "', '".join(
            f"{batch_dir}/{_PARTITION}={name}"
            for name, dirs in self._pieces(batch_id).items()
            for batch_dir in dirs
        )
        piece_expr = "regexp_extract(_metadata.file_path, '.*/([0-9]{9}-changes-[0-9a-f]+/.*)/', 1)"
        self._folder.create("")
        rows = reader.schema(self._schema).parquet(
            self._folder.path, recursiveFileLookup=True
        )
        return rows.filter(
            f"{piece_expr} IN ('{live_pieces}') OR {piece_expr} >= '{batch_id:09d}'"
        )

    def _write_changes(self, changes: DataFrame, batch_id: int) -> None:
        self._commit(changes, batch_id, self._pieces())

    def _write_snapshot(self, rows: DataFrame, batch_id: int) -> None:
        self._commit(rows, batch_id, {})

    def _commit(
        self, rows: DataFrame, batch_id: int, manifest: _PartitionPieces
    ) -> None:
        folder = _new_batch_name(batch_id, "changes")
        for name in self._write_pieces(rows, folder):
            manifest[name] = [*manifest.get(name, []), folder]
        if to_compact := {
            name: dirs
            for name, dirs in manifest.items()
            if len(dirs) > PIECES_PER_PARTITION
        }:
            compacted_dir = f"{folder}/merged"
            manifest |= {
                name: [compacted_dir]
                for name in self._write_pieces(self._current(to_compact), compacted_dir)
            }
        self._folder.write_bytes(
            f"{folder}/{_PIECE_LIST}", json.dumps(manifest).encode()
        )
        self._folder.write_bytes(f"{folder}/_SUCCESS", b"")

    def _write_pieces(self, rows: DataFrame, folder: str) -> list[str]:
        with_partition = rows.withColumn(
            _PARTITION, self._partitioning.name(rows.columns)
        )
        if self._partitioning.is_small:
            repartitioned = with_partition.repartition(
                get_shuffle_partitions(self._spark), _PARTITION
            )
        else:
            # Rebalancing writes one file per small partition and splits skewed partitions across tasks as needed.
            repartitioned = with_partition.hint("rebalance", F.col(_PARTITION))
        options = {
            **self._folder.write_options,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        repartitioned.write.partitionBy(_PARTITION).options(**options).parquet(
            f"{self._folder.path}/{folder}"
        )
        return [
            name.partition("=")[2]
            for name in self._folder.names(folder)
            if name.startswith(f"{_PARTITION}=")
        ]

    def _pieces(self, before: int | None = None) -> _PartitionPieces:
        for batch in _iter_committed_batches(self._folder):
            if before is None or batch.number < before:
                return json.loads(
                    self._folder.read_bytes(
                        f"{batch.path.rpartition('/')[2]}/{_PIECE_LIST}"
                    )
                )
        return {}

    def _narrow(
        self, manifest: _PartitionPieces, like: DataFrame
    ) -> tuple[_PartitionPieces, Callable[..., DataFrame]]:
        """Return the partitions that could match `like`, and a function that semi-joins rows against it."""
        known_columns, filter_keys = like.columns, checkpoint_to_storage(
            like.distinct()
        )
        n_bytes, names = filter_keys.agg(
            estimated_size_agg(filter_keys),
            F.collect_set(self._partitioning.name(known_columns)),
        ).first()
        filter_keys, names = broadcast_if_small(
            filter_keys.select(F.struct("*").alias("_wanted")), n_bytes
        ), set(names)
        candidates = {
            name: dirs
            for name, dirs in manifest.items()
            if self._partitioning.as_told(name, known_columns) in names
        }
        return candidates, lambda rows, how="left_semi": rows.join(
            filter_keys, F.struct(*known_columns) == F.col("_wanted"), how
        )

    def _current(
        self,
        manifest: _PartitionPieces,
        keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        paths = [
            f"{self._folder.path}/{batch_dir}/{_PARTITION}={name}"
            for name, dirs in manifest.items()
            for batch_dir in dirs
        ]
        rows = keep(self._load(paths))
        return (
            self._newest_per_key(rows)
            if self._key and len(paths) > len(manifest)
            else rows
        )


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Save the rows as the latest snapshot of a Parquet table, and return a DataFrame that reads from it."""
    table = StoredTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def save_json(rows: DataFrame, path: str) -> None:
    """Save the rows as the latest snapshot of a JSON Lines table."""
    folder = open_folder(rows.sparkSession, path)
    _write_batch(
        rows,
        folder,
        _next_batch_number(folder),
        "snapshot",
        "json",
        ignoreNullFields="false",
    )


def save_model(model: MLWritable, path: str) -> None:
    """Save a fitted Spark ML model as the latest snapshot under the path."""
    writer = model.write()
    folder = open_folder(writer.sparkSession, path)
    name = _new_batch_name(_next_batch_number(folder), "snapshot")
    writer.save(f"{folder.path}/{name}")
    folder.write_bytes(f"{name}/_SUCCESS", b"")


def get_latest_snapshot_path(spark: SparkSession, path: str) -> str:
    """Return the directory written by the latest `save_table`, `save_json` or `save_model` call for this path."""
    batches = _get_live_batches(open_folder(spark, path))
    if not batches:
        raise FileNotFoundError(f"nothing has been saved to {path}")
    return batches[0].path


def _iter_committed_batches(folder: Folder) -> Iterator[_Batch]:
    """Yield the committed batches, newest first."""
    for name in reversed(folder.names()):
        if (match := _BATCH_DIR_PATTERN.fullmatch(name)) and folder.holds(
            f"{name}/_SUCCESS"
        ):
            yield _Batch(int(match[1]), match[2], f"{folder.path}/{name}")


def _next_batch_number(folder: Folder) -> int:
    return next((batch.number + 1 for batch in _iter_committed_batches(folder)), 0)


def _get_live_batches(folder: Folder, before: int | None = None) -> list[_Batch]:
    """Return the batches back to and including the latest snapshot, newest first."""
    live_batches = []
    for batch in _iter_committed_batches(folder):
        if before is None or batch.number < before:
            live_batches.append(batch)
            if batch.kind == "snapshot":
                break
    return live_batches


def _new_batch_name(batch_id: int, kind: str) -> str:
    """Generate a batch directory name. The random suffix avoids collisions with output from interrupted attempts."""
    return f"{batch_id:09d}-{kind}-{uuid.uuid4().hex[:8]}"


def _write_batch(
    rows: DataFrame,
    folder: Folder,
    batch_id: int,
    kind: str,
    file_format: str = "parquet",
    **options: str,
) -> None:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.save(
        f"{folder.path}/{_new_batch_name(batch_id, kind)}", file_format, **options
    )
