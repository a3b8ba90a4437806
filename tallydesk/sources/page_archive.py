"""Archive the rows parsed from raw files, replacing a page's rows when it is retried.

An archive is a folder of three stored tables. `rows` holds the valid lines or records from each page's latest attempt,
numbered from 1 within each download. `pages` holds one row per page, and `quarantine` holds all rejected input with
the reason. The final contents don't depend on file arrival order or batching.

A page that sorts after its download's existing pages is appended. A retry or an out-of-order page atomically rewrites
its poll's partition, so readers see either the old attempt or the new one in full. `pages` is written last, so
re-ingesting the same files after an interrupted run repeats the same work.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.election import NATION
from tallydesk.operators.materialize import (
    broadcast_if_small,
    checkpoint_to_storage,
    estimated_size_agg,
)
from tallydesk.operators.ranking import last_per_key
from tallydesk.session import run_concurrently
from tallydesk.sinks.files import open_folder
from tallydesk.sinks.tables import (
    BY_POLL,
    BY_STATE,
    BY_STATE_AND_POLL,
    PartitionedTable,
)
from tallydesk.sources import downloads
from tallydesk.sources.night_files import PageFormat
from tallydesk.sources.state_feed import POLL_KEY
from tallydesk.sources.tables import RESULT_PARTITIONS, SCHEMAS, build_string_schema

REPLACED_REASON = "replaced by a later try"

_FILE_COLUMNS = ["statepostal", "file_id", "file_name", "fetched_at"]
_QUARANTINE_SCHEMA = """
    statepostal string, file_id bigint, file_name string, fetched_at timestamp_ntz,
    reason string, number_in_file bigint, content string"""

# `states` lists the states in the page's current rows; `states_ever` also includes those from earlier attempts.
_PAGE_METADATA_SCHEMA = """
    fetched_at timestamp_ntz, file_name string, file_id bigint, n_bytes bigint, n_rows bigint, n_unusable bigint,
    rows_before bigint, states array<string>, states_ever array<string>"""


class PageArchive:
    def __init__(self, spark: SparkSession, path: str, page_format: PageFormat):
        self._format = page_format
        self._page = [*page_format.download, "file_name"]
        self._is_by_state = "statepostal" in page_format.download
        open_folder(spark, path).create("rows")

        base_schema = SCHEMAS[page_format.table]
        row_schema = (
            base_schema
            if "fetched_at" in base_schema
            else f"{base_schema}, fetched_at timestamp_ntz"
        )
        partitioning = RESULT_PARTITIONS.get(page_format.table, BY_STATE_AND_POLL)
        self.rows = PartitionedTable(
            spark,
            f"{path}/rows",
            f"{row_schema}, file_name string, row_in_page bigint",
            partitioning,
        )
        page_schema = f"{build_string_schema(name for name in page_format.download if name != 'fetched_at')}, {_PAGE_METADATA_SCHEMA}"
        partitioning = BY_STATE if self._is_by_state else BY_POLL
        self.pages = PartitionedTable(
            spark, f"{path}/pages", page_schema, partitioning, self._page
        )
        self.quarantine = PartitionedTable(
            spark, f"{path}/quarantine", _QUARANTINE_SCHEMA, BY_STATE, _FILE_COLUMNS
        )

    def take_in(self, files: DataFrame) -> DataFrame:
        """Ingest any new night files of this archive's kind.

        Returns the poll keys (`statepostal`, `fetched_at`) for which the files' downloads have or previously had rows,
        even if the files were already ingested, so that downstream steps are rerun after an interruption.
        """
        files = self._format.identify(files.filter(F.col("kind") == self._format.kind))
        attempts = checkpoint_to_storage(
            files.select(
                *self._page, "file_id", "reason", downloads.n_bytes().alias("n_bytes")
            )
        )
        if attempts.isEmpty():
            return self.touched_polls(self.pages.read(before=0))
        existing_pages = self.pages.read(
            like=attempts.filter("reason IS NULL").select(*self._format.download)
        )
        existing_ids = existing_pages.select(
            *self._page, F.col("file_id").alias("held_id")
        )

        def filter_new_attempts(df: DataFrame) -> DataFrame:
            latest = last_per_key(
                df.filter("reason IS NULL"), self._page, "file_id"
            ).drop("reason")
            return (
                latest.join(existing_ids, self._page, "left")
                .filter("held_id IS NULL OR held_id < file_id")
                .drop("held_id")
            )

        page_window = Window.partitionBy(*self._page, "reason").orderBy(
            "number_in_file"
        )
        parsed = checkpoint_to_storage(
            self._format.parse(filter_new_attempts(files)).withColumn(
                "row_in_page", F.row_number().over(page_window)
            )
        )
        pages = checkpoint_to_storage(
            self._revised_pages(existing_pages, filter_new_attempts(attempts), parsed)
        )
        n_bytes, n_changed = pages.agg(
            estimated_size_agg(pages), F.expr("count_if(is_new OR is_moved)")
        ).first()

        write_tasks = [lambda: self._set_aside(files, attempts, parsed, pages)]
        if n_changed:
            write_tasks.append(lambda: self._store_rows(parsed, pages, n_bytes))
        run_concurrently(files.sparkSession, write_tasks)
        if n_changed:
            self.pages.upsert(
                pages.filter("is_new OR is_moved"), self.pages.next_batch()
            )
        return self.touched_polls(pages)

    def rows_of(self, polls: DataFrame) -> DataFrame:
        return self.rows.read(like=polls).drop("file_name", "row_in_page")

    def with_rows(self, polls: DataFrame) -> DataFrame:
        """Filter the given state polls to those with at least one archived row."""
        pages = self.pages.read(
            like=polls.select(POLL_KEY if self._is_by_state else "fetched_at")
        )
        return polls.join(
            pages.select(F.explode("states").alias("statepostal"), "fetched_at"),
            POLL_KEY,
            "left_semi",
        )

    @staticmethod
    def touched_polls(pages: DataFrame) -> DataFrame:
        return pages.select(
            F.explode("states_ever").alias("statepostal"), "fetched_at"
        ).distinct()

    def _revised_pages(
        self, existing_pages: DataFrame, new_attempts: DataFrame, parsed: DataFrame
    ) -> DataFrame:
        """Return all pages of the affected downloads, with `is_new` and `is_moved` (row offset changed) flags."""
        is_valid = F.col("reason").isNull()
        empty_states = F.array().cast("array<string>")
        page_stats = parsed.groupBy(*self._page).agg(
            F.count_if(is_valid).alias("n_rows"),
            F.count("reason").alias("n_unusable"),
            F.sort_array(F.collect_set(F.when(is_valid, F.col("statepostal")))).alias(
                "states"
            ),
        )
        metadata = F.struct("file_id", "n_bytes", "n_rows", "n_unusable", "states")
        attempt_stats = new_attempts.join(page_stats, self._page, "left").fillna(
            0, ["n_rows", "n_unusable"]
        )
        new_metadata = attempt_stats.withColumn(
            "states", F.coalesce("states", empty_states)
        ).select(*self._page, metadata.alias("new"))
        old_metadata = existing_pages.select(
            *self._page,
            metadata.alias("old"),
            F.col("rows_before").alias("was_after"),
            "states_ever",
        )
        download_window = Window.partitionBy(*self._format.download).orderBy(
            "file_name"
        )
        return (
            new_metadata.join(old_metadata, self._page, "full")
            .select("*", F.inline(F.array(F.coalesce("new", "old"))))
            .withColumn(
                "rows_before", F.sum("n_rows").over(download_window) - F.col("n_rows")
            )
            .withColumns(
                {
                    "is_new": F.col("new").isNotNull(),
                    "is_moved": F.expr("new IS NULL AND rows_before != was_after"),
                    "former_id": F.col("old.file_id"),
                    "states_ever": F.array_union(
                        F.coalesce("states_ever", empty_states), "states"
                    ),
                }
            )
            .drop("new", "old", "was_after")
        )

    def _store_rows(self, parsed: DataFrame, pages: DataFrame, n_bytes: int) -> None:
        changed_pages = pages.filter("is_new OR is_moved")
        number_column = self._format.number
        moved_rows = self.rows.read(
            like=pages.filter("is_moved").select(*self._page)
        ).drop(number_column)
        rows = (
            parsed.filter("reason IS NULL")
            .select(*moved_rows.columns)
            .unionByName(moved_rows)
        )
        rows_with_offsets = rows.join(
            broadcast_if_small(
                changed_pages.select(*self._page, "rows_before"), n_bytes
            ),
            self._page,
        )
        self.rows.revise(
            rows_with_offsets.withColumn(
                number_column, F.expr("rows_before + row_in_page")
            ),
            changed_pages.select(*self._page),
        )

    def _set_aside(
        self, files: DataFrame, attempts: DataFrame, parsed: DataFrame, pages: DataFrame
    ) -> None:
        """Quarantine rejected input. A superseded attempt gets one marker row in place of its invalid lines."""

        def to_quarantine_rows(
            df: DataFrame, *detail_columns: Column | str
        ) -> DataFrame:
            state = (
                F.col("statepostal")
                if self._is_by_state
                else F.lit(NATION).alias("statepostal")
            )
            return df.select(state, *_FILE_COLUMNS[1:], *detail_columns)

        previous_attempts = pages.select(
            *self._page, F.col("former_id").alias("file_id")
        )
        all_attempts = (
            attempts.filter("reason IS NULL")
            .select(*previous_attempts.columns)
            .union(previous_attempts)
            .distinct()
        )
        latest_ids = pages.select(*self._page, F.col("file_id").alias("held_id"))
        earlier_attempts = all_attempts.join(latest_ids, self._page).filter(
            "file_id < held_id"
        )
        superseded_files = to_quarantine_rows(
            earlier_attempts, F.lit(REPLACED_REASON).alias("reason")
        )
        unmatched_files = to_quarantine_rows(
            files.filter("reason IS NOT NULL"),
            "reason",
            downloads.utf8_text().alias("content"),
        )
        rejected = to_quarantine_rows(
            parsed.filter("reason IS NOT NULL"), "reason", "number_in_file", "content"
        )
        for rejected_files in (superseded_files, unmatched_files):
            rejected = rejected.unionByName(rejected_files, allowMissingColumns=True)
        if not self.quarantine.is_empty():
            rejected = checkpoint_to_storage(rejected)
            rejected = rejected.join(
                self.quarantine.read(like=rejected.select(*_FILE_COLUMNS)),
                [*_FILE_COLUMNS, "reason"],
                "left_anti",
            )
        if not (rejected := checkpoint_to_storage(rejected)).isEmpty():
            self.quarantine.upsert(rejected, self.quarantine.next_batch())
