"""Helpers for checkpointing, broadcasting, repartitioning and building DataFrames from literals."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallydesk.session import ROWS_PER_SLICE, get_shared_dir, get_shuffle_partitions

# Rows sampled per `ROWS_PER_SLICE` input rows to estimate table and group sizes.
SAMPLES_PER_SLICE = 100
# Inputs of at most `ROW_OVERHEAD_BYTES * ROWS_PER_SLICE` stored bytes are too small to be worth sampling.
ROW_OVERHEAD_BYTES = 32


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def estimated_size_agg(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the DataFrame's in-memory size in bytes."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        ):
            size_exprs.append(
                f"coalesce(octet_length(CAST(`{field.name}` AS string)), 0)"
            )
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(estimated_size_agg(df)).first()[0]


def broadcast_if_small(df: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Mark a summary for broadcast if its measured size is within `spark.sql.autoBroadcastJoinThreshold`.

    Summaries are often joined on keys that are hot by nature, and Spark can't tell from the input's size
    that they are small. Beyond the limit the join is left to shuffle, with adaptive execution splitting the
    hot partitions. Pass `n_bytes` for rows that are already pinned and measured.
    """
    if n_bytes is None:
        df = checkpoint_to_storage(df)
        n_bytes = estimate_size_bytes(df)
    return (
        F.broadcast(df)
        if n_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
        else df
    )


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate for a join on that key when the other side may be skewed.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which an aggregate already
    partitioned by the join key would not. The rebalance hint discards that partitioning.
    """
    return agg_df.hint("rebalance")


def repartition_for_window(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ahead of window functions whose partition columns include `keys`.

    By default, Spark sorts each entire file split to prune rows before the shuffle, and a split of repeated
    snapshots decompresses to many millions of rows. Repartitioning first lets scans stream their rows, so only
    the shuffled partitions are sorted. The strategy is chosen from a sample and never affects the result.
    """
    spark = df.sparkSession
    rows_per_partition = ROWS_PER_SLICE.of(spark)
    if (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= ROW_OVERHEAD_BYTES * rows_per_partition
    ):
        return df
    samples_per_partition = min(SAMPLES_PER_SLICE, rows_per_partition)
    key_counts = (
        df.select(*keys)
        .sample(samples_per_partition / rows_per_partition, seed=0)
        .groupBy(*keys)
        .count()
    )
    n_sampled, max_key_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    if not n_sampled or n_sampled <= samples_per_partition:
        return df
    if max_key_count > samples_per_partition:
        # AQE splits a hot key's partition, and each split is pruned before the window's own shuffle.
        return (
            df.withColumn("_share", F.xxhash64(*keys))
            .hint("rebalance", F.col("_share"))
            .drop("_share")
        )
    # Above this partition count, scan tasks would buffer their shuffle output instead of streaming it.
    max_partitions = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    n_partitions = min(math.ceil(n_sampled / samples_per_partition), max_partitions)
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions > get_shuffle_partitions(spark)
        else df.repartition(*keys)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[str | int]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan. Unlike `createDataFrame`, this starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    if not rows:
        return create_empty_df(spark, struct_type)
    literals = F.array(*[F.struct(*map(F.lit, row)).cast(struct_type) for row in rows])
    return spark.range(1, numPartitions=1).select(F.inline(literals))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
