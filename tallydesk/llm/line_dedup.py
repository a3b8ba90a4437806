"""Deduplicate lines across documents using only DataFrame operations.

Text is split on `\\n`; a null or empty text counts as one empty line. Lines are compared by a 128-bit hash after
trimming ASCII whitespace and lowercasing A-Z. Short lines are never removed.

Each input row produces one output row, with its other columns unchanged. If `counts` is set, `n_lines` (before
deduplication) and `n_dropped` are added, replacing any columns with those names. Rows with the same id count as
one document, and a null id is treated as the smallest. Empty input produces empty output.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.frames import nest_columns, union_all, stored, unnest_columns
from tallydesk.llm.line_index import HASH_COLUMNS, LineIndex
from tallydesk.llm.text import WHITESPACE_CHARS, whole_text
from tallydesk.operators.materialize import broadcast_if_small, checkpoint_to_storage
from tallydesk.session import new_scratch_dir, get_shuffle_partitions

_SMALLEST_ID, _LARGEST_ID = -(2**63), 2**63 - 1
_LINES_PER_BUCKET = 8_000_000


def drop_common_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    min_chars: int = 40,
    min_docs: int = 5,
    n_batches: int = 4,
    counts: bool = True,
) -> DataFrame:
    """Drop lines of at least `min_chars` found in `min_docs` or more documents, keeping them only in the largest id.

    Documents are added to a new index in batches of descending ids, so each line is indexed under its largest id.
    Occurrences in other documents are duplicates, and only those need counting. `n_batches` doesn't affect the result.
    """
    spark = docs.sparkSession
    lines = stored(_hash_lines(docs, id_column, text_column, min_chars))
    index = LineIndex(spark, new_scratch_dir(spark), _n_buckets(lines))
    batches = [
        lines.filter(F.col("doc").between(*id_range))
        for id_range in _descending_id_ranges(lines, n_batches)
    ]
    first_occurrences = union_all(
        index.add(batch, batch_id) for batch_id, batch in enumerate(batches)
    )

    duplicates = checkpoint_to_storage(
        lines.join(first_occurrences, [*HASH_COLUMNS, "doc"], "left_anti")
    )
    common = (
        duplicates.select(*HASH_COLUMNS, "doc")
        .distinct()
        .groupBy(*HASH_COLUMNS)
        .count()
        .filter(F.col("count") + 1 >= min_docs)
    )
    to_drop = duplicates.join(
        broadcast_if_small(common.select(*HASH_COLUMNS)), HASH_COLUMNS, "left_semi"
    )
    return _remove_lines(docs, id_column, text_column, to_drop, counts)


def drop_seen_lines(
    docs: DataFrame,
    index: LineIndex,
    batch_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    min_chars: int = 40,
    counts: bool = True,
) -> DataFrame:
    """Deduplicate incrementally, keeping each line only in the largest-id document of the first batch containing it.

    Replaying a batch with the same `batch_id` is idempotent, so this is safe to use in `foreachBatch`.
    """
    lines = stored(_hash_lines(docs, id_column, text_column, min_chars))
    duplicates = lines.join(
        index.add(lines, batch_id), [*HASH_COLUMNS, "doc"], "left_anti"
    )
    return _remove_lines(docs, id_column, text_column, duplicates, counts)


def _doc_key_columns(id_column: str, text_column: str) -> dict[str, Column]:
    """Return the document join keys. `version` disambiguates line numbers when different texts share an id."""
    return {
        "doc": F.coalesce(F.col(id_column).cast("bigint"), F.lit(_SMALLEST_ID)),
        "version": F.xxhash64(text_column),
    }


def _hash_lines(
    docs: DataFrame, id_column: str, text_column: str, min_chars: int
) -> DataFrame:
    line = F.col("line")
    # `lower` is much faster, but also lowercases non-ASCII letters, so use it only for ASCII lines.
    normalized = F.when(
        F.length(line) == F.octet_length(line), F.lower(line)
    ).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    lines = F.split(whole_text(F.col("row")[text_column]), "\n")
    return (
        nest_columns(
            docs.select(id_column, text_column),
            **_doc_key_columns(id_column, text_column),
        )
        .select("doc", "version", F.posexplode(lines).alias("line_no", "line"))
        .withColumn("line", F.btrim(line, F.lit(WHITESPACE_CHARS)))
        .filter(F.length(line) >= min_chars)
        .withColumn("key", normalized)
        .select(
            F.xxhash64("key").alias("high"),
            F.xxhash64(F.lit(1), "key").alias("low"),
            "doc",
            "version",
            "line_no",
        )
    )


def _n_buckets(lines: DataFrame) -> int:
    """Choose enough buckets to use every core and keep each bucket small enough for one task to merge."""
    spark = lines.sparkSession
    target_buckets = max(
        get_shuffle_partitions(spark), math.ceil(lines.count() / _LINES_PER_BUCKET)
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def _descending_id_ranges(lines: DataFrame, n_batches: int) -> list[tuple[int, int]]:
    """Return inclusive id ranges with roughly equal line counts, in descending order."""
    fractions = [(i + 1) / n_batches for i in range(n_batches)]
    quantiles = (
        lines.agg(F.percentile_approx("doc", fractions, 100 * n_batches)).first()[0]
        or []
    )
    upper_bounds = sorted({*quantiles[:-1], _LARGEST_ID})
    return list(
        zip([_SMALLEST_ID, *(bound + 1 for bound in upper_bounds)], upper_bounds)
    )[::-1]


def _remove_lines(
    docs: DataFrame, id_column: str, text_column: str, to_drop: DataFrame, counts: bool
) -> DataFrame:
    dropped_by_doc = to_drop.groupBy("doc", "version").agg(
        F.collect_set("line_no").alias("dropped")
    )
    text = whole_text(F.col("row")[text_column])
    lines = F.col("lines")
    joined = (
        nest_columns(docs, **_doc_key_columns(id_column, text_column))
        .join(broadcast_if_small(dropped_by_doc), ["doc", "version"], "left")
        .withColumn("lines", F.split(text, "\n"))
    )
    retained = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped"),
        lambda i: F.get(lines, i),
    )
    cleaned = joined.select(
        "row",
        F.when(F.col("dropped").isNull(), text)
        .otherwise(F.array_join(retained, "\n"))
        .alias("kept"),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("bigint").alias("n_dropped"),
    )
    count_columns = {name: F.col(name) for name in ("n_lines", "n_dropped") if counts}
    return unnest_columns(cleaned, **{text_column: F.col("kept")}, **count_columns)
