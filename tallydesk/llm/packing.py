"""Pack document pieces into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then replaced by two
unpacked pieces if they leave less unused space.

Pieces of equal length are interchangeable, so planning only needs a length histogram, whose size is bounded by
the sequence capacity regardless of corpus size. This allows global packing, with no wasted space at partition
boundaries. Spark ranks the pieces within each length and assigns each piece to the slot for its rank.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.frames import (
    nest_columns,
    rows_per_range,
    stored,
    unnest_columns,
    with_prefix_sum,
)
from tallydesk.operators.materialize import (
    broadcast_if_small,
    estimate_size_bytes,
    checkpoint_to_storage,
)

# Rows include their token ids during ranking, so ranges of long pieces must hold fewer rows.
_TOKENS_PER_RANGE = 1 << 24
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_ranks",
    "first_sequence",
    "n_sequences",
    "first_offset",
)


class PackingPattern(NamedTuple):
    pieces: Counter[int]  # piece length -> number of pieces per sequence
    n_sequences: int


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    *,
    length_column: str = "length",
    key_columns: Sequence[str] = ("doc_id", "piece"),
    seed: int = 0,
) -> DataFrame:
    """Add each piece's zero-based `sequence_id` and `offset` in that sequence, overwriting those columns if present.

    Pieces of equal length are assigned to slots in order of a hash of `key_columns`, with nulls treated as
    ordinary values. Rows with duplicate keys each get a slot, in unspecified order, and hot keys are salted
    across tasks. Empty input returns no rows. Raises ValueError if a length is null or not between 1 and
    `capacity`.
    """
    spark = pieces.sparkSession
    keyed = _with_hash_keys(stored(pieces), length_column, key_columns, seed)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(keyed.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    range_size = rows_per_range(spark, sum(counts.values()))
    max_rows = {
        length: max(1, min(range_size, _TOKENS_PER_RANGE // length))
        for length in counts
    }
    range_counts_sql = "".join(
        f", {length}L, {-(-n // max_rows[length])}L"
        for length, n in counts.items()
        if n > max_rows[length]
    )
    n_ranges = F.expr(
        f"coalesce(try_element_at(map(0L, 1L{range_counts_sql}), length), 1)"
    )
    if range_counts_sql:
        keyed = _salt_hot_keys(keyed, min(max_rows.values()))
    ranked = with_prefix_sum(keyed, "rank", F.lit(1), "length", "key", n_ranges)

    # Each pattern nearly exhausts some length, so the slot table is bounded by capacity rather than corpus size.
    slots = pa.Table.from_pylist(
        list(_generate_slots(counts, capacity)),
        pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64())),
    )
    assigned = (
        ranked.join(F.broadcast(spark.createDataFrame(slots)), "length")
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .filter("0 <= place AND place < n_ranks")
    )
    return unnest_columns(
        assigned,
        sequence_id=F.expr("first_sequence + place % n_sequences"),
        offset=F.expr("first_offset + (place div n_sequences) * length"),
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence, with concatenated token `ids` and its pieces' `doc_ids` and `lengths` in order."""
    piece = F.struct("offset", F.col(id_column).alias("doc_id"), "length", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def best_two_fit(counts: Mapping[int, int], capacity: int) -> Iterator[PackingPattern]:
    """Yield packing patterns for a length histogram, grouping consecutive identical sequences into one pattern."""
    unpacked = +Counter(counts)
    lengths = sorted(unpacked)
    while lengths:
        greedy, free_space = _fill_greedily(lengths, unpacked, capacity)
        selected = greedy
        if free_space and greedy.total() > 1:
            shortest = min(greedy)
            retained = greedy - Counter([shortest])
            if pair := _find_best_fit_pair(
                lengths, unpacked, retained, shortest, shortest + free_space
            ):
                selected = retained + Counter(pair)
        # The pattern repeats as long as every piece involved in selecting it is still available.
        n_sequences = 1 + min(
            (unpacked[length] - max(n, greedy[length])) // n
            for length, n in selected.items()
        )
        yield PackingPattern(selected, n_sequences)
        for length, n in selected.items():
            unpacked[length] -= n * n_sequences
            if not unpacked[length]:
                del lengths[bisect_right(lengths, length) - 1]


def _with_hash_keys(
    pieces: DataFrame, length_column: str, key_columns: Sequence[str], seed: int
) -> DataFrame:
    """Nest file-backed pieces and add `length`, `key` (hash of `key_columns`) and `address` (hash of file position)."""
    file_metadata = pieces.metadataColumn("_metadata")
    return nest_columns(
        pieces,
        length=F.col(length_column).cast("bigint"),
        key=F.xxhash64(F.lit(seed), *key_columns),
        address=F.xxhash64(file_metadata["file_name"], file_metadata["row_index"]),
    )


def _salt_hot_keys(df: DataFrame, max_rows: int) -> DataFrame:
    """Replace keys shared by more than `max_rows` rows with each row's `address`, which is stable across retries."""
    hot_keys = checkpoint_to_storage(
        df.groupBy("key").count().filter(F.col("count") > max_rows)
    )
    if not (n_bytes := estimate_size_bytes(hot_keys)):
        return df
    joined = df.join(broadcast_if_small(hot_keys, n_bytes), "key", "left")
    return joined.withColumn("key", F.nvl2("count", "address", "key")).drop("count")


def _fill_greedily(
    lengths: list[int], unpacked: Counter[int], free_space: int
) -> tuple[Counter[int], int]:
    """Select pieces longest first until no more fit. Return their counts by length and the remaining space."""
    selected: Counter[int] = Counter()
    index = len(lengths)
    while index := bisect_right(lengths, free_space, hi=index):
        index -= 1
        length = lengths[index]
        selected[length] = min(unpacked[length], free_space // length)
        free_space -= selected[length] * length
    return selected, free_space


def _find_best_fit_pair(
    lengths: list[int],
    unpacked: Counter[int],
    selected: Counter[int],
    best_total: int,
    free_space: int,
) -> tuple[int, int] | None:
    """Return the available pair with the largest total length above `best_total` that fits in `free_space`, if any.

    Ties go to the most balanced pair, which saves the shortest pieces for later gaps.
    """
    best_pair = None
    for i in reversed(range(bisect_right(lengths, free_space // 2))):
        shorter = lengths[i]
        if unpacked[shorter] == selected[shorter]:
            continue
        for j in reversed(range(i, bisect_right(lengths, free_space - shorter))):
            longer = lengths[j]
            if unpacked[longer] - selected[longer] > (longer == shorter):
                if shorter + longer > best_total:
                    best_pair = (shorter, longer)
                    best_total = shorter + longer
                break
        if best_total == free_space:
            break
    return best_pair


def _generate_slots(
    counts: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield one row per pattern and piece length, with its rank range and its starting sequence and offset."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pieces, n_sequences in best_two_fit(counts, capacity):
        offset = 0
        for length, n in sorted(pieces.items(), reverse=True):
            yield dict(
                zip(
                    _SLOT_COLUMNS,
                    (
                        length,
                        next_rank[length],
                        n * n_sequences,
                        first_sequence,
                        n_sequences,
                        offset,
                    ),
                )
            )
            next_rank[length] += n * n_sequences
            offset += n * length
        first_sequence += n_sequences
