"""Incremental merging of a snapshot archive into a stored table, applying each row exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.numbers import false_if_null
from tallydesk.operators.materialize import broadcast_if_small, checkpoint_to_storage
from tallydesk.sinks.tables import PartitionedTable, Partitioning, StoredTable
from tallydesk.sources.tables import rows_of, build_string_schema


@dataclass(frozen=True)
class IncrementalSnapshotTable:
    """A table updated incrementally from an archive, in which each `series` is a sequence of snapshots.

    The columns that `fold` needs from each row are persisted in `appearances`, so the archive only has to hold
    new data: rows removed from it stay applied, and duplicates of ingested rows are ignored.
    New snapshots are merged into the stored rows. For late-arriving rows and out-of-order snapshots, only the
    affected subjects are recomputed from `appearances`.

    Each batch is written to `appearances` first, then to the `snapshots` ledger, then to the target table. If a
    run is interrupted between these writes, the next run completes the batch.
    """

    series: Sequence[str]
    sequence: str  # column that uniquely identifies a row within a snapshot
    subject: Sequence[str]  # key of the entity whose history a row belongs to
    appearance: Callable[
        [DataFrame], DataFrame
    ]  # projects archive rows to the columns to persist
    schema: str
    key: Sequence[str]
    layout: Partitioning  # target table partitioning, by subject columns
    appearance_layout: (
        Partitioning  # `appearances` partitioning, by snapshot key columns
    )
    # (existing rows, appearances to apply, snapshots of their series) -> rows to upsert
    fold: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    # boolean aggregate over a snapshot's appearances that checks whether it is valid to apply
    usable: Callable[[], Column] = lambda: F.count("*") > 0
    # whether an out-of-order snapshot also affects the history of subjects missing from it
    absence_counts: bool = False

    def catch_up(self, archive: DataFrame, folder: str) -> DataFrame:
        """Apply unprocessed archive rows and return the full table."""
        spark = archive.sparkSession
        source_rows = self.appearance(archive)
        # Only an optimization to skip ingested snapshots: a count or checksum mismatch just triggers a row-level check.
        checksum = F.sum(F.xxhash64(self.sequence).cast("decimal(20,0)"))
        snapshot_stats = source_rows.groupBy(*self._snapshot).agg(
            F.count("*").alias("n_rows"), checksum.alias("checksum")
        )
        ledger_schema = f"{build_string_schema(self.series)}, fetched_at timestamp_ntz, n_rows bigint, is_applied boolean"

        ingested_stats = StoredTable(
            spark, f"{folder}/delivered", snapshot_stats.schema
        )
        appearances = PartitionedTable(
            spark, f"{folder}/appearances", source_rows.schema, self.appearance_layout
        )
        ledger = StoredTable(
            spark, f"{folder}/snapshots", ledger_schema, self._snapshot
        )
        target = PartitionedTable(
            spark,
            f"{folder}/table",
            f"{self.schema}, is_void boolean",
            self.layout,
            self.key,
        )
        if appearances.next_batch() > target.next_batch():
            self._apply(appearances, ledger, target)

        pending = checkpoint_to_storage(
            snapshot_stats.join(
                ingested_stats.read(), snapshot_stats.columns, "left_anti"
            )
        )
        if not pending.isEmpty():
            new_rows = rows_of(source_rows, pending.select(*self._snapshot)).distinct()
            if batch_id := target.next_batch():
                ingested_rows = appearances.read(like=pending.select(*self._snapshot))
                new_rows = checkpoint_to_storage(
                    new_rows.join(
                        ingested_rows, [*self._snapshot, self.sequence], "left_anti"
                    )
                )
            if not batch_id or not new_rows.isEmpty():
                appearances.upsert(new_rows, batch_id)
                self._apply(appearances, ledger, target)
            ingested_stats.upsert(pending, ingested_stats.next_batch())
        return target.read().filter("NOT is_void").drop("is_void")

    @property
    def _snapshot(self) -> list[str]:
        return [*self.series, "fetched_at"]

    def _apply(
        self, appearances: StoredTable, ledger: StoredTable, target: StoredTable
    ) -> None:
        batch_id = target.next_batch()
        new_rows = appearances.added_in(batch_id)
        by_snapshot = (
            appearances.read(like=new_rows.select(*self._snapshot))
            if batch_id
            else new_rows
        ).groupBy(*self._snapshot)
        ledger.upsert(
            by_snapshot.agg(
                F.count("*").alias("n_rows"), self.usable().alias("is_applied")
            ),
            batch_id,
        )
        snapshots = checkpoint_to_storage(
            self._standing(ledger.read(before=batch_id), ledger.read())
        )

        def read_active_rows(filter_keys: DataFrame) -> DataFrame:
            return target.read(like=filter_keys).filter("NOT is_void").drop("is_void")

        new_snapshots = snapshots.filter("NOT is_behind").select(*self._snapshot)
        existing = read_active_rows(new_snapshots.select(*self.series))
        changes = self.fold(
            existing, appearances.read(like=new_snapshots), new_snapshots
        ).select(*existing.columns)
        if not batch_id:
            target.upsert(changes.withColumn("is_void", F.lit(False)), batch_id)
            return
        changes = changes.subtract(existing).withColumn("is_void", F.lit(False))

        old_snapshots = snapshots.filter("is_behind")
        backfilled = snapshots.filter("is_behind AND NOT was_applied")
        late_keys = new_rows.join(old_snapshots, self._snapshot, "left_semi").select(
            *self.subject
        )
        late_keys = late_keys.union(
            appearances.read(like=backfilled.select(*self._snapshot)).select(
                *self.subject
            )
        )
        if self.absence_counts:
            late_keys = late_keys.union(
                read_active_rows(backfilled.select(*self.series)).select(*self.subject)
            )
        late_keys = broadcast_if_small(
            late_keys.select(F.struct("*").alias("_late")).distinct()
        )
        if not late_keys.isEmpty():
            is_late = F.struct(*self.subject) == F.col("_late")
            replay_snapshots = snapshots.join(
                late_keys.select("_late.*"), list(self.series), "left_semi"
            ).select(*self._snapshot)
            replay_rows = appearances.read(like=replay_snapshots).join(
                late_keys, is_late, "left_semi"
            )
            recomputed = self.fold(
                existing.limit(0), replay_rows, replay_snapshots
            ).select(*existing.columns)
            replacements = self._replacing(
                read_active_rows(late_keys.select("_late.*")),
                checkpoint_to_storage(recomputed),
            )
            changes = changes.join(late_keys, is_late, "left_anti").unionByName(
                replacements
            )
        target.upsert(changes, batch_id)

    def _standing(self, ledger_before: DataFrame, ledger_after: DataFrame) -> DataFrame:
        """Return the usable snapshots with `was_applied` and `is_behind` flags.

        A snapshot is behind if it was fetched at or before the latest applied snapshot in its series.
        """
        prior_status = ledger_before.select(
            *self._snapshot, F.col("is_applied").alias("was_applied")
        )
        watermark = F.max(F.when(F.col("was_applied"), F.col("fetched_at"))).over(
            Window.partitionBy(*self.series)
        )
        flags = {
            "was_applied": false_if_null("was_applied"),
            "is_behind": false_if_null(F.col("fetched_at") <= watermark),
        }
        return (
            ledger_after.filter("is_applied")
            .join(prior_status, self._snapshot, "left")
            .withColumns(flags)
        )

    def _replacing(self, existing: DataFrame, recomputed: DataFrame) -> DataFrame:
        """Return the recomputed rows, plus a tombstone for each existing key that is missing from them."""
        tombstones = (
            existing.select(*self.key)
            .subtract(recomputed.select(*self.key))
            .withColumn("is_void", F.lit(True))
        )
        return recomputed.withColumn("is_void", F.lit(False)).unionByName(
            tombstones, allowMissingColumns=True
        )
