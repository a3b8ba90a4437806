"""Publishing steps shared by all products: validate, detect changes, write and verify.

A product's directory contains the served `latest/` and `versions/` (see `serving`), and `log/`, a table with the
outcome of every poll. The log is written last, so an interrupted run can simply be retried.

Polls are evaluated in one batch rather than sequentially. An unchanged poll equals the version before it, so
"differs from the last published version" is the same as "differs from the previous accepted poll". Evaluation
shuffles only line numbers and hashes, and only for polls whose input has changed since it was logged.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydesk.functions.codes import row_hash
from tallydesk.functions.numbers import false_if_null
from tallydesk.functions.times import format_file_timestamp
from tallydesk.operators.materialize import (
    broadcast_if_small,
    create_empty_df,
    checkpoint_to_storage,
    estimated_size_agg,
)
from tallydesk.operators.ordering import OrderedGroups, sequence_slice_key
from tallydesk.plans.publishing.serving import ServingStore
from tallydesk.session import ROWS_PER_SLICE, resolve_output_dir
from tallydesk.sinks.documents import FileFormat, document_name, part_number
from tallydesk.sinks.tables import POLLS_BY_AREA, PartitionedTable

logger = logging.getLogger(__name__)

PUBLISHED = "published"
UNCHANGED = "unchanged"
REJECTED = "rejected"
SKIPPED = "skipped"
RETRACTED = "retracted"
NOT_DUE, GONE = "not due", "all rows retracted"

VERSION_KEY = ["area", "version_at"]

# `n_named` counts rows with a name from a lookup, and `n_called` counts rows marked as winners. `watched_digest`
# hashes the watched values in order, and `rows_digest` hashes the full output. The input stats cover the raw rows,
# including duplicates. `slices` holds the start position of each range of line numbers.
LOG_SCHEMA = """
    area string, version_at timestamp_ntz, outcome string, reason string, n_rows bigint,
    n_named bigint, n_called bigint, votes bigint,
    serving_version timestamp_ntz, is_latest boolean, is_verified boolean, opens_right boolean,
    watched_digest bigint, rows_digest bigint, n_input bigint, input_digest decimal(38,0),
    slices array<struct<slice: bigint, position: bigint>>"""
COUNT_COLUMNS = ["n_rows", "n_named", "n_called", "votes"]
_INPUT_STATS_COLUMNS = ["n_input", "input_digest"]
_POLL_STATS_COLUMNS = [
    *VERSION_KEY,
    *COUNT_COLUMNS,
    "opens_right",
    "watched_digest",
    "rows_digest",
    *_INPUT_STATS_COLUMNS,
    "slices",
]
_OUTCOME_COLUMNS = ["reason", "outcome", "serving_version", "is_latest", "is_verified"]


@dataclass(frozen=True)
class Draft:
    """A product's proposed output for a set of polls, before validation and change detection.

    `polls` has one row per `area` and `version_at`, with a `reason` if the poll is excluded at the feed level.
    `rows` has those keys, the `columns` to publish, and any columns the other fields use. It may contain duplicates.
    """

    product: str
    file_format: FileFormat
    polls: DataFrame
    rows: DataFrame
    columns: Sequence[str]
    order: Sequence[str]  # sort columns within a version
    sequence: str  # the sort column that holds the line or record number
    watched: Sequence[
        str
    ]  # change detection columns: a change in their values or order triggers a new version
    opening: Column | None = (
        None  # predicate that the first row of a valid poll must satisfy
    )

    def skipping(self, polls: DataFrame) -> Self:
        """Return a copy with the given polls (`area`, `version_at`) added and marked as not due."""
        return replace(
            self,
            polls=self.polls.unionByName(polls.withColumn("reason", F.lit(NOT_DUE))),
        )

    def covering(self, polls: DataFrame) -> Self:
        """Return a copy that includes the given polls, marking those missing from the draft as retracted."""
        retracted_df = polls.join(self.polls, VERSION_KEY, "left_anti").withColumn(
            "reason", F.lit(GONE)
        )
        return replace(self, polls=self.polls.unionByName(retracted_df))

    @cached_property
    def slice(self) -> Column:
        return F.xxhash64(
            sequence_slice_key(self.rows.sparkSession, self.order, self.sequence)
        ).alias("slice")

    @cached_property
    def schema(self) -> StructType:
        """The schema of the published files."""
        return self.rows.selectExpr(*self.columns).schema


@dataclass(frozen=True)
class Publication:
    draft: Draft
    versions: DataFrame  # published polls for the draft's areas
    missing: (
        DataFrame | None
    )  # polls outside the draft that still need to be written, if any
    shelf: ServingStore
    filed: Sequence[
        Row
    ]  # the draft's published versions, as metadata rows for the serving store
    is_sound: bool  # whether all latest copies passed read-back verification

    def select(self, *columns: str) -> DataFrame:
        """Select the same rows as `rows` from the draft, for callers that need columns the files don't include."""
        published_df = self.draft.rows.join(self.versions, VERSION_KEY, "left_semi")
        deduplicated_df = published_df.selectExpr(
            *dict.fromkeys([*VERSION_KEY, *self.draft.order, *columns])
        ).distinct()
        return deduplicated_df.selectExpr(*columns)

    @property
    def rows(self) -> DataFrame:
        """The rows of the draft's published versions, read from the served files unless verification failed."""
        return (
            self.shelf.rows(self.filed, self.draft.schema)
            if self.is_sound
            else self.select(*self.draft.columns)
        )


def get_publication_log(spark: SparkSession, folder: str) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{folder}/log", LOG_SCHEMA, POLLS_BY_AREA, VERSION_KEY
    )


def dry_run_publish(draft: Draft) -> DataFrame:
    """Return the log that publishing the draft to an empty directory would produce, without writing anything."""
    empty_log_df = create_empty_df(
        draft.rows.sparkSession, StructType.fromDDL(LOG_SCHEMA)
    )
    return _evaluate_polls(
        draft, _compute_poll_stats(draft, _hash_rows(draft)), empty_log_df
    )


def publish(draft: Draft, out_dir: str | None) -> Publication:
    """Sync the published files with the draft. Only the draft's areas are read or written.

    A previously logged poll is re-evaluated if its rows have changed, which handles late-arriving rows and
    retries. Polls outside the draft keep their logged stats.
    """
    spark = draft.rows.sparkSession
    folder = resolve_output_dir(spark, out_dir, draft.product)
    log_table = get_publication_log(spark, folder)
    batch = log_table.next_batch()
    if batch:
        draft = replace(draft, polls=checkpoint_to_storage(draft.polls))
        previous_log_df = checkpoint_to_storage(
            log_table.read(like=draft.polls.select("area"))
        )
        stats_df = _refresh_poll_stats(draft, previous_log_df)
    else:
        previous_log_df = log_table.read()
        stats_df = _compute_poll_stats(draft, _hash_rows(draft))
    log_df = checkpoint_to_storage(_evaluate_polls(draft, stats_df, previous_log_df))

    is_published = f"outcome = '{PUBLISHED}'"
    version_struct = _struct_expr(
        "version_at",
        "area_document",
        "document",
        "n_rows",
        "rows_digest",
        "in_draft",
        "was_faulty",
    )
    summary = log_df.agg(
        estimated_size_agg(log_df).alias("n_bytes"),
        F.expr(f"count_if(in_draft AND outcome = '{REJECTED}') AS n_rejected"),
        F.expr("zeroifnull(max(n_input - n_rows)) AS most_repeats"),
        F.expr("collect_set(area_document) AS areas"),
        F.expr(
            f"sort_array(collect_list({version_struct}) FILTER (WHERE {is_published})) AS versions"
        ),
    ).first()
    if summary.n_rejected:
        logger.warning(
            "%s: %d polls rejected; see %s/log",
            draft.product,
            summary.n_rejected,
            folder,
        )

    store = ServingStore(spark, folder, draft.file_format, summary.areas)
    draft_versions = [version for version in summary.versions if version.in_draft]
    incomplete_documents = store.lacking(draft_versions)
    pending_versions = [
        version
        for version in summary.versions
        if version.was_faulty
        or version.document in incomplete_documents
        or not store.has(version)
    ]
    if documents_to_write := [
        version.document for version in pending_versions if version.in_draft
    ]:
        slices_df = _filter_by_documents(log_df, documents_to_write).selectExpr(
            *VERSION_KEY, "document", "inline(slices)"
        )
        slices_df = broadcast_if_small(slices_df, summary.n_bytes)
        positioned_df = draft.rows.select("*", draft.slice).join(
            slices_df, [*VERSION_KEY, "slice"]
        )
        output_df = positioned_df.selectExpr(
            *dict.fromkeys(["document", "position", *draft.order, *draft.columns])
        )
        # Each write task deduplicates its own part. An extra shuffle only pays off if duplicates would overload a task.
        if summary.most_repeats > ROWS_PER_SLICE.of(spark):
            output_df = output_df.distinct()
        store.file(
            output_df, part_number(spark, F.col("position")), draft.order, draft.columns
        )
    store.serve(summary.versions)

    missing_documents = [
        version.document for version in pending_versions if not version.in_draft
    ]
    failed_documents = store.faulty_latest(summary.versions, draft.schema)
    if n_corrupt := len(set(failed_documents) - set(missing_documents)):
        logger.error(
            "%s: %d latest copies don't read back right and will be rewritten",
            draft.product,
            n_corrupt,
        )
    verified_df = log_df.withColumn(
        "is_verified", F.col("is_latest") & ~F.col("document").isin(failed_documents)
    )
    log_table.upsert(
        verified_df.filter(
            f"{_struct_expr(*_POLL_STATS_COLUMNS, *_OUTCOME_COLUMNS)} IS DISTINCT FROM logged"
        ),
        batch,
    )

    versions_df = broadcast_if_small(
        log_df.filter(is_published).select(*VERSION_KEY), summary.n_bytes
    )
    missing_df = (
        _filter_by_documents(log_df, missing_documents).select(*VERSION_KEY)
        if missing_documents
        else None
    )
    return Publication(
        draft,
        versions_df,
        missing_df,
        store,
        draft_versions,
        is_sound=not failed_documents,
    )


def _filter_by_documents(log_df: DataFrame, documents: Sequence[str]) -> DataFrame:
    return log_df.join(
        log_df.sparkSession.createDataFrame(pa.table({"document": documents})),
        "document",
        "left_semi",
    )


def _struct_expr(*names: str) -> str:
    return f"struct({', '.join(names)})"


def _hash_rows(draft: Draft) -> DataFrame:
    """Project the draft's rows to their sort keys, hashes and the values aggregated in the log."""

    def filter_output_columns(*names: str) -> list[str]:
        return [name for name in names if name in draft.columns]

    return draft.rows.select(
        *VERSION_KEY,
        *draft.order,
        draft.slice,
        (F.lit(True) if draft.opening is None else false_if_null(draft.opening)).alias(
            "may_open"
        ),
        row_hash(draft.watched).alias("watched"),
        row_hash(dict.fromkeys([*draft.order, *draft.columns])).alias("line"),
        F.coalesce(
            *filter_output_columns("location_name", "precinct_name"), F.lit(None)
        )
        .isNotNull()
        .alias("is_named"),
        F.expr(
            " OR ".join([*filter_output_columns("winner", "manual_winner"), "false"])
        ).alias("is_called"),
        F.coalesce(*filter_output_columns("votecount"), F.lit(0)).alias("votes"),
    )


def _input_stats_aggs(count_expr: str) -> list[Column]:
    digest = (
        f"sum({count_expr} * CAST(xxhash64(slice, watched, line) AS decimal(20,0)))"
    )
    return [
        F.expr(f"sum({count_expr}) AS n_input"),
        F.expr(f"CAST({digest} AS decimal(38,0)) AS input_digest"),
    ]


def _compute_poll_stats(draft: Draft, hashes_df: DataFrame) -> DataFrame:
    """Compute one row of stats per poll. Hashing each row with its position gives an order-sensitive digest."""
    deduplicated_df = hashes_df.groupBy(*hashes_df.columns).count()
    ordered_groups = OrderedGroups.by_sequence(
        deduplicated_df, VERSION_KEY, draft.order, draft.sequence
    )
    # Row numbering reads the input twice. Both reads must use `count` for Spark to reuse a single scan.
    numbered_groups = ordered_groups.with_running_total(
        "position", F.expr("least(count, 1)")
    )
    slice_stats_df = numbered_groups.per_slice("slice").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(is_named) AS n_named"),
        F.expr("count_if(is_called) AS n_called"),
        F.expr("try_sum(votes) AS votes"),
        F.expr("bool_or(position = 1 AND may_open) AS opens_right"),
        F.expr("bit_xor(xxhash64(position, watched)) AS watched_digest"),
        F.expr("bit_xor(xxhash64(line, watched)) AS rows_digest"),
        *_input_stats_aggs("count"),
        F.expr("min(position) AS position"),
    )
    return slice_stats_df.groupBy(*VERSION_KEY).agg(
        *[
            F.expr(f"try_sum({name}) AS {name}")
            for name in (*COUNT_COLUMNS, *_INPUT_STATS_COLUMNS)
        ],
        *[
            F.expr(f"bit_xor({name}) AS {name}")
            for name in ("watched_digest", "rows_digest")
        ],
        F.expr("bool_or(opens_right) AS opens_right"),
        F.expr("sort_array(collect_list(struct(slice, position))) AS slices"),
    )


def _refresh_poll_stats(draft: Draft, previous_log_df: DataFrame) -> DataFrame:
    """Run `_compute_poll_stats` on changed polls and reuse logged stats otherwise. Change detection shuffles no rows."""
    hashes_df = _hash_rows(draft)
    input_stats_df = checkpoint_to_storage(
        hashes_df.groupBy(*VERSION_KEY).agg(*_input_stats_aggs("1"))
    )
    changed_df = broadcast_if_small(
        input_stats_df.join(previous_log_df, input_stats_df.columns, "left_anti")
    )
    unchanged_df = previous_log_df.join(
        input_stats_df, input_stats_df.columns, "left_semi"
    ).selectExpr(*_POLL_STATS_COLUMNS)
    if changed_df.isEmpty():
        return unchanged_df
    return unchanged_df.unionByName(
        _compute_poll_stats(draft, hashes_df.join(changed_df, VERSION_KEY, "left_semi"))
    )


def _evaluate_polls(
    draft: Draft, stats_df: DataFrame, previous_log_df: DataFrame
) -> DataFrame:
    """Determine each poll's outcome, using current stats for polls in the draft and logged stats for the rest."""
    rejection_reason = "CASE WHEN n_rows IS NULL THEN 'no rows' WHEN NOT opens_right THEN 'unexpected first row' END"
    stats_struct = _struct_expr(*_POLL_STATS_COLUMNS, "reason")
    current_df = (
        draft.polls.join(stats_df, VERSION_KEY, "left")
        .withColumns(
            {
                "reason": F.expr(f"coalesce(reason, {rejection_reason})"),
                "n_rows": F.expr("zeroifnull(n_rows)"),
            }
        )
        .selectExpr(*VERSION_KEY, f"{stats_struct} AS fresh")
    )
    logged_df = previous_log_df.selectExpr(
        *VERSION_KEY,
        f"{stats_struct} AS former",
        f"{_struct_expr(*_POLL_STATS_COLUMNS, *_OUTCOME_COLUMNS)} AS logged",
    )
    polls = (
        current_df.join(logged_df, VERSION_KEY, "full")
        .selectExpr(
            "coalesce(fresh, former) AS figures",
            "fresh IS NOT NULL AS in_draft",
            "logged",
        )
        .selectExpr(
            "figures.*",
            "in_draft",
            "logged",
            "logged.is_latest AND NOT logged.is_verified AS was_faulty",
        )
    )

    area_window = "PARTITION BY area ORDER BY version_at"
    fingerprint = "if(reason IS NULL, struct(n_rows, watched_digest), NULL)"
    previous_fingerprint = f"last({fingerprint}, true) OVER ({area_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    outcome = f"""CASE
        WHEN reason = '{NOT_DUE}' THEN '{SKIPPED}'
        WHEN reason = '{GONE}' THEN '{RETRACTED}'
        WHEN reason IS NOT NULL THEN '{REJECTED}'
        WHEN {fingerprint} = {previous_fingerprint} THEN '{UNCHANGED}'
        ELSE '{PUBLISHED}' END"""
    latest_published = f"max(if(outcome = '{PUBLISHED}', version_at, NULL))"
    return polls.withColumn("outcome", F.expr(outcome)).withColumns(
        {
            "serving_version": F.expr(f"{latest_published} OVER ({area_window})"),
            "is_latest": F.expr(
                f"version_at <=> {latest_published} OVER (PARTITION BY area)"
            ),
            "area_document": document_name(draft.product, F.col("area")),
            "document": document_name(
                draft.product, F.col("area"), format_file_timestamp(F.col("version_at"))
            ),
        }
    )
