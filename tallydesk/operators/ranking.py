"""Top-N selection per key and candidate standings per ballot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[Column | str],
    order_by: SortOrder,
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, with their row number in `rank_col`.

    Spark applies the limit in every task before the shuffle, so a hot key costs `n` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_n_per_key(df, key_cols, order_by, 1, "_place").drop("_place")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], *sequence_cols: str
) -> DataFrame:
    """Return the last row per key, ordered by `sequence_cols`."""
    return first_per_key(df, key_cols, [F.desc(name) for name in sequence_cols])


def compute_standings(
    entries: DataFrame,
    ballot_key: Sequence[str],
    order_by: SortOrder,
    fields: Sequence[str],
    kinds: Sequence[Column | str] = (),
    **agg_exprs: Column,
) -> DataFrame:
    """Return one row per ballot with the `fields` of its `first` and `second` entry; `second` is null if unopposed.

    Only the top two entries of each subgroup defined by `kinds` are shuffled, regardless of ballot size.
    `agg_exprs` aggregate over those rows only, which is enough to tell if a subgroup has zero, one or many entries.
    """
    top_entries = top_n_per_key(entries, [*ballot_key, *kinds], order_by, 2, "_place")
    if kinds:
        top_entries = top_entries.withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*ballot_key).orderBy(*order_by)),
        )
    entry = F.struct(*fields)
    return top_entries.groupBy(*ballot_key).agg(
        F.first(F.when(F.col("_place") == 1, entry), ignorenulls=True).alias("first"),
        F.first(F.when(F.col("_place") == 2, entry), ignorenulls=True).alias("second"),
        *[expr.alias(name) for name, expr in agg_exprs.items()],
    )


def top_two_margin(field: str) -> Column:
    """Return `first` minus `second` for `field` in `compute_standings` output, treating nulls as 0."""
    return F.zeroifnull(F.col("first")[field]) - F.zeroifnull(F.col("second")[field])


def has_leader() -> Column:
    """Check that `first` has votes and strictly more than `second`, in `compute_standings` output ranked by votes."""
    return F.col("first.votes") > F.greatest("second.votes", F.lit(0))
