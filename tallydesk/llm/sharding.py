"""Partition rows into size-bounded shards with extendible hashing, using only DataFrame operations.

A bucket holds the rows whose hash starts with its prefix. All rows start in the root bucket (empty prefix), and
a bucket splits on the next bit only while it exceeds the size limit. Shard assignment is therefore content-based,
and when a corpus grows, only the shards that overflow are split.

The directory maps a hash prefix to its bucket's depth. It is paged so that a few deep buckets don't inflate its
size: the first page covers all hashes, and each later page covers only the slots that were still oversized. The
directory stays distributed and is never collected to the driver.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.llm.frames import nest_columns, unnest_columns
from tallydesk.operators.materialize import (
    broadcast_if_small,
    checkpoint_to_storage,
    estimated_size_agg,
)
from tallydesk.operators.ordering import OrderedGroups

_HASH_BITS = 62
# The first page extends _SPARE_BITS past the depth that uniform buckets would need. Each later page adds _PAGE_BITS.
_SPARE_BITS, _PAGE_BITS = 3, 12


class _DirectoryPage(NamedTuple):
    depth: int
    slots: DataFrame  # maps each `slot` (a hash prefix of `depth` bits) to its bucket's local depth, `found`


def with_shard(
    docs: DataFrame,
    max_bytes: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    seed: int = 0,
) -> DataFrame:
    """Add or overwrite the `shard` column with `b` followed by the bits of the row's bucket prefix.

    Each shard holds at most `max_bytes` of UTF-8 text, counting null as zero bytes. The only exception is a single
    oversized text, which gets its own shard. The hash covers the id and text, including nulls. Duplicate rows
    share a hash and cannot be split, so if they overflow a bucket they go to numbered shards such as `b0110-2`.
    Empty input returns no rows.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    derived_columns = {
        "hash": F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), id_column, text_column), 64 - _HASH_BITS
        ),
        "n_bytes": F.zeroifnull(F.octet_length(text_column)).cast("bigint"),
    }
    sizes = checkpoint_to_storage(
        docs.select(*[column.alias(name) for name, column in derived_columns.items()])
    )
    pages, overflow_hashes = _build_directory(sizes, max_bytes)

    df = nest_columns(docs, **derived_columns).withColumn(
        "depth", F.lit(None).cast("int")
    )
    for page in pages:
        df = (
            df.withColumn("slot", _hash_prefix("hash", page.depth))
            .join(page.slots, "slot", "left")
            .withColumn("depth", F.coalesce("depth", "found"))
            .drop("slot", "found")
        )
    df = df.withColumn(
        "shard", F.expr(f"concat('b', left(lpad(bin(hash), {_HASH_BITS}, '0'), depth))")
    )
    if overflow_hashes is not None:
        df = _with_overflow_shards(df, broadcast_if_small(overflow_hashes), max_bytes)
    return unnest_columns(df, shard=F.col("shard"))


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    seed: int = 0,
) -> DataFrame:
    """Write one Parquet file per `shard=<name>` partition under a new path, and read the result back."""
    sharded = with_shard(docs, max_bytes, id_column, text_column, seed=seed)
    sharded.repartition("shard").write.option("maxRecordsPerFile", 0).parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _hash_prefix(hash_column: str, depth: int | str) -> Column:
    return F.expr(f"shiftright({hash_column}, {_HASH_BITS} - {depth})")


def _build_directory(
    sizes: DataFrame, max_bytes: int
) -> tuple[list[_DirectoryPage], DataFrame | None]:
    """Return the directory pages and the hashes whose duplicate rows overflow a bucket (None if there are none)."""
    n_shards = (sizes.agg(F.sum("n_bytes")).first()[0] or 0) // max_bytes
    min_depth = 0
    max_depth = n_shards.bit_length() + _SPARE_BITS
    pages, overflow_hashes = [], None
    while True:
        buckets = checkpoint_to_storage(
            _split_buckets(sizes, min_depth, max_depth, max_bytes)
        )
        is_overflow = F.col("is_final") & (
            F.col("n_bytes") > F.greatest(F.lit(max_bytes), "largest")
        )
        depth, n_pending, n_overflowing, n_bytes = buckets.agg(
            F.max(F.when(F.col("is_final"), F.col("depth"))),
            F.count_if(~F.col("is_final")),
            F.count_if(is_overflow),
            estimated_size_agg(buckets),
        ).first()
        if depth is not None:
            start, end = (
                f"shiftleft({prefix}, {depth} - depth)"
                for prefix in ("prefix", "prefix + 1")
            )
            slots = buckets.filter("is_final").selectExpr(
                f"explode(sequence({start}, {end} - 1))", "depth"
            )
            pages.append(
                _DirectoryPage(depth, broadcast_if_small(slots.toDF("slot", "found")))
            )
        if n_overflowing:
            new_hashes = buckets.filter(is_overflow).selectExpr(
                "first_hash AS hash", "largest"
            )
            overflow_hashes = (
                new_hashes
                if overflow_hashes is None
                else overflow_hashes.union(new_hashes)
            )
        if not n_pending:
            return pages, overflow_hashes
        pending = broadcast_if_small(
            buckets.filter("NOT is_final").select("prefix"), n_bytes
        )
        sizes = checkpoint_to_storage(
            sizes.join(
                pending, _hash_prefix("hash", max_depth) == F.col("prefix"), "left_semi"
            )
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _PAGE_BITS, _HASH_BITS)


def _split_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Split buckets across several depths in one pass, assuming all buckets shallower than `min_depth` had to split.

    Return the buckets that need no further splitting (`is_final`) and those at `max_depth` that still do.
    """
    aggregations = [
        F.sum("n_bytes").alias("n_bytes"),
        F.max("largest").alias("largest"),
        F.min("first_hash").alias("first_hash"),
        F.max("last_hash").alias("last_hash"),
    ]
    leaf_stats = (
        sizes.selectExpr(
            "n_bytes", "n_bytes AS largest", "hash AS first_hash", "hash AS last_hash"
        )
        .groupBy(_hash_prefix("first_hash", max_depth))
        .agg(*aggregations)
    )
    stats_by_depth = (
        leaf_stats.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy("depth", _hash_prefix("first_hash", "depth").alias("prefix"))
        .agg(*aggregations)
    )

    def must_split(n_bytes: Column, first_hash: Column, last_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (first_hash < last_hash)

    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_stats = (
        F.sum("n_bytes").over(sibling_window),
        F.min("first_hash").over(sibling_window),
        F.max("last_hash").over(sibling_window),
    )
    return (
        stats_by_depth.withColumn(
            "exists", (F.col("depth") == min_depth) | must_split(*parent_stats)
        )
        .withColumn(
            "is_final",
            ~must_split(F.col("n_bytes"), F.col("first_hash"), F.col("last_hash")),
        )
        .filter(F.col("exists") & (F.col("is_final") | (F.col("depth") == max_depth)))
    )


def _with_overflow_shards(
    df: DataFrame, overflow_hashes: DataFrame, max_bytes: int
) -> DataFrame:
    """Distribute the duplicate rows of each overflowing hash across as many numbered shards as needed."""
    duplicates = df.join(overflow_hashes, "hash").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    numbered = (
        OrderedGroups.by_range(duplicates, ["hash"], ["copy"])
        .with_row_number("number")
        .rows
    )
    shard_suffix = F.expr(f"(number - 1) div greatest({max_bytes} div largest, 1)")
    reassigned = numbered.select(
        "row", F.concat_ws("-", "shard", shard_suffix).alias("shard")
    )
    return (
        df.join(overflow_hashes, "hash", "left_anti")
        .select("row", "shard")
        .union(reassigned)
    )
