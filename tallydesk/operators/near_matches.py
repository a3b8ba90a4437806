"""Fuzzy joins on Levenshtein edit distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    blocking_keys: Sequence[str],
    text_columns: tuple[str, str],
    max_edits: int,
) -> DataFrame:
    """Join rows with equal `blocking_keys` whose `text_columns` are within `max_edits` edits, and add `n_edits`.

    To avoid comparing all pairs in a block, each right string is split into `max_edits + 1` segments. In any
    match, at least one segment is unedited and appears in the left string near its original position, so an
    equi-join on the segments has no false negatives (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    left_column, right_column = text_columns
    n_segments = max_edits + 1
    length = F.col("_length")
    segment_index = F.col("_piece_no")
    shift = F.col("_shift")
    start = F.floor(segment_index * length / n_segments).cast("int")
    segment_length = (
        F.floor((segment_index + 1) * length / n_segments).cast("int") - start
    )
    exploded_indices = F.explode(F.lit(list(range(n_segments))))

    segments = (
        right.withColumn("_length", F.length(right_column))
        .withColumn("_piece_no", exploded_indices)
        .withColumn("_piece", F.col(right_column).substr(start + 1, segment_length))
    )
    # At least one unedited segment has no more edits before it than there are segments before it, and likewise
    # after it. This bounds its shift relative to both ends of the string.
    left_length = F.length(left_column)
    probes = (
        left.withColumn(
            "_length",
            F.explode(F.sequence(left_length - max_edits, left_length + max_edits)),
        )
        .withColumn("_piece_no", exploded_indices)
        .withColumn("_shift", F.explode(F.sequence(-segment_index, segment_index)))
        .filter(
            (length >= 0)
            & (start + shift >= 0)
            & (F.abs(left_length - length - shift) <= max_edits - segment_index)
        )
        .withColumn(
            "_piece", F.col(left_column).substr(start + shift + 1, segment_length)
        )
    )
    return (
        probes.join(segments, [*blocking_keys, "_length", "_piece_no", "_piece"])
        .drop("_length", "_piece_no", "_piece", "_shift")
        .withColumn("n_edits", F.levenshtein(left_column, right_column))
        .filter(F.col("n_edits") <= max_edits)
        .distinct()
    )
