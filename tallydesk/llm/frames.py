"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.session import ROWS_PER_SLICE, new_scratch_dir, get_shuffle_partitions


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the rows as Parquet in shared storage, where they survive executor loss, and read them back."""
    path = new_scratch_dir(rows.sparkSession)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def nest_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so that their names can't collide with intermediate columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()],
    )


def unnest_columns(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Restore the input columns from the `row` struct and add `columns`, replacing any with the same name."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(f"`{name}`", value)
    return rows.select(row.alias("row")).select("row.*")


def nulls_last_key(value: Column | str, *tiebreakers: Column) -> Column:
    """Build a non-null struct key for null-safe joins. Null values sort last."""
    value = F.col(value) if isinstance(value, str) else value
    tiebreaker_fields = [
        column.alias(f"tie_{i}") for i, column in enumerate(tiebreakers)
    ]
    return F.struct(
        value.isNull().alias("is_null"), value.alias("value"), *tiebreaker_fields
    )


def rows_per_range(spark: SparkSession, n_rows: int) -> int:
    """Return a range size for `with_prefix_sum` that fits in one task and gives each task a few ranges."""
    return max(
        1,
        min(
            ROWS_PER_SLICE.of(spark),
            math.ceil(n_rows / (2 * get_shuffle_partitions(spark))),
        ),
    )


def with_prefix_sum(
    rows: DataFrame, name: str, value: Column, group: str, key: str, n_ranges: Column
) -> DataFrame:
    """Add the exclusive prefix sum of `value` within each group, ordered by the 64-bit hash column `key`.

    Hashes are uniformly distributed, so each group is split into `n_ranges` equal-width key ranges, and a retried
    task gets the same rows. Each range is sorted and summed independently, then offset by the earlier ranges' totals.
    """
    rows_with_range = rows.withColumn(
        "_range", F.floor((F.col(key) / 2.0**64 + 0.5) * n_ranges)
    )
    range_totals = rows_with_range.groupBy(group, "_range").agg(
        F.sum(value).alias("_carry")
    )
    range_offset = F.sum("_carry").over(
        Window.partitionBy(group).orderBy("_range")
    ) - F.col("_carry")
    range_window = (
        Window.partitionBy(group, "_range")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows_with_range.withColumn(name, F.sum(value).over(range_window) - value)
        .join(range_totals.withColumn("_carry", range_offset), [group, "_range"])
        .withColumn(name, F.col(name) + F.col("_carry"))
        .drop("_range", "_carry")
    )
