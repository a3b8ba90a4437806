"""Near-duplicate detection with SimHash, using the pigeonring principle to generate candidate pairs.

The 64 bits form a ring of m segments. If two fingerprints differ in at most d bits, the ring has a starting
point from which every chain of l consecutive segments differs in at most l * d / m bits (Qin and Xiao,
"Pigeonring", 2018). Chains that must match exactly form the bucket key, and longer chains prune a bucket's
candidates before the full Hamming distance check. There are no false negatives.

Null texts and texts without words have a fingerprint of zero. Long texts are never truncated.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.frames import nest_columns, nulls_last_key, union_all, unnest_columns
from tallydesk.llm.streams import use_small_batches
from tallydesk.llm.text import whole_text
from tallydesk.operators.components import label_components, with_component_totals
from tallydesk.operators.materialize import (
    broadcast_if_small,
    checkpoint_to_storage,
    estimated_size_agg,
)
from tallydesk.operators.ranking import first_per_key

SHINGLE_SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


class SegmentChain(NamedTuple):
    mask: int  # Bitmask of consecutive segments, as a signed 64-bit integer
    budget: int  # Maximum number of masked bits that may differ


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint from the bits set in more than half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased and shingles are weighted by frequency. A text with fewer than `shingle_words`
    words is treated as a single shingle.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_buffer().to_pybytes(), shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return F.arrow_udf(fingerprints, "bigint")(whole_text(text))


def simhash_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Duplicate rows are preserved.
    `component_id` is null only if every id in the component is null. Other columns are ignored, and empty input
    returns no rows.
    """
    components_df = _assign_components(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return components_df.select(
        F.col("key.value").alias(id_column),
        "fingerprint",
        F.col("head.value").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Deduplicate by `simhash_components`, keeping the row with the smallest id (nulls last) in each component.

    Rows are returned unchanged. Ties are broken by row content, and only one copy of an exact duplicate is kept.
    """
    representative_keys_df = (
        _assign_components(docs, id_column, text_column, shingle_words, max_distance)
        .filter("key = head")
        .select("key")
    )
    tiebreaker = F.to_json(F.col("row").dropFields(f"`{text_column}`"))
    deduplicated_df = first_per_key(
        nest_columns(docs, key=_row_key(id_column, text_column)), ["key"], [tiebreaker]
    )
    return unnest_columns(
        deduplicated_df.join(representative_keys_df, "key", "left_semi")
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct `fingerprint`s as all pairs within `max_distance` would.

    Fingerprints in a bucket share its key bits, so the remaining bits form a ring with the same distance threshold.
    Buckets larger than `bucket_limit` are split recursively on that ring and are never truncated.
    Each bucket emits a spanning forest rather than every matching pair.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    # Any bucket above this limit has enough free bits for every segment to be non-empty.
    bucket_limit = max(bucket_limit, 2 ** min(2 * max_distance + 1, 62))
    unbucketed_df = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "0L AS fixed", "CAST(NULL AS int) AS start"
    )
    bucketed_df = _split_buckets(unbucketed_df, [0], max_distance)
    finalized_dfs = []
    while True:
        oversized_df = checkpoint_to_storage(
            bucketed_df.groupBy("bucket", "fixed")
            .count()
            .filter(F.col("count") > bucket_limit)
        )
        masks, n_bytes = oversized_df.agg(
            F.collect_set("fixed"), estimated_size_agg(oversized_df)
        ).first()
        if not masks:
            break
        oversized_df = broadcast_if_small(oversized_df, n_bytes)
        finalized_dfs.append(
            bucketed_df.join(oversized_df, ["bucket", "fixed"], "left_anti")
        )
        bucketed_df = checkpoint_to_storage(
            _split_buckets(
                bucketed_df.join(oversized_df, ["bucket", "fixed"], "left_semi"),
                masks,
                max_distance,
            )
        )
    return (
        union_all([*finalized_dfs, bucketed_df])
        .select("bucket", "start", "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_bucket_edges, chains=build_ring_chains(0, max_distance)),
            "a bigint, b bigint",
        )
    )


def build_ring_chains(fixed_mask: int, max_distance: int) -> list[list[SegmentChain]]:
    """Return the longest chain per budget for each starting segment in the ring of bits outside `fixed_mask`.

    In each list, the first chain has a budget of zero and the last covers the whole ring.
    """
    n_segments = 2 * max_distance + 1
    free_bits = [
        bit
        for bit in [*(1 << i for i in range(63)), -(1 << 63)]
        if not fixed_mask & bit
    ]
    offsets = [i * len(free_bits) // n_segments for i in range(n_segments + 1)]
    segments = [sum(free_bits[low:high]) for low, high in zip(offsets, offsets[1:])]
    chains = []
    for start in range(n_segments):
        masks = accumulate(segments[start:] + segments[:start])
        longest_by_budget = {
            length * max_distance // n_segments: mask
            for length, mask in enumerate(masks, 1)
        }
        chains.append(
            [SegmentChain(mask, budget) for budget, mask in longest_by_budget.items()]
        )
    return chains


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*[islice(words, i, None) for i in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bin_indices = hashes.view(np.uint8).reshape(-1, 8) + np.arange(
        0, 2048, 256, dtype=np.uint16
    )
    bit_counts = (
        np.bincount(bin_indices.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_TO_BITS
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def _row_key(id_column: str, text_column: str) -> Column:
    return nulls_last_key(id_column, F.xxhash64(text_column))


def _assign_components(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `head` (the smallest key in its connected component)."""
    use_small_batches(docs.sparkSession)
    key = _row_key(id_column, text_column)
    fingerprints_df = checkpoint_to_storage(
        docs.select(
            key.alias("key"), simhash(text_column, shingle_words).alias("fingerprint")
        )
    )
    distinct_df = checkpoint_to_storage(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    edges_df = find_hamming_edges(distinct_df, max_distance)
    components_df = with_component_totals(
        distinct_df, "fingerprint", edges_df, head=F.min("key")
    )
    return fingerprints_df.join(
        components_df.select("fingerprint", "head"), "fingerprint"
    )


def _split_buckets(
    bucketed_df: DataFrame, masks: Sequence[int], max_distance: int
) -> DataFrame:
    """Explode each row into one sub-bucket per starting segment in the ring of its free bits."""
    key_masks = {
        fixed_mask: [
            f"{fixed_mask | start_chains[0].mask}L"
            for start_chains in build_ring_chains(fixed_mask, max_distance)
        ]
        for fixed_mask in masks
    }
    map_entries = ", ".join(
        f"{fixed_mask}L, array({', '.join(child_masks)})"
        for fixed_mask, child_masks in key_masks.items()
    )
    return bucketed_df.selectExpr(
        "*", f"posexplode(map({map_entries})[fixed]) AS (segment, finer)"
    ).selectExpr(
        "fingerprint",
        "xxhash64(bucket, segment, fingerprint & finer) AS bucket",
        "finer AS fixed",
        "coalesce(start, segment) AS start",
    )


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], chains: list[list[SegmentChain]]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each bucket. Input must be sorted by bucket.

    A bucket can span batches, so each batch's last bucket is carried over to the next.
    """
    masks_by_budget = np.array(
        [[chain.mask for chain in start_chains] for start_chains in chains]
    ).T
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        buckets, starts, fingerprints = rows
        carryover = rows[:, buckets == buckets[-1]]
        left_indices, right_indices = [], []
        candidates = np.arange(len(fingerprints))
        offset = 0
        while len(candidates):
            offset += 1
            candidates = candidates[candidates + offset < len(fingerprints)]
            matches = candidates = candidates[
                buckets[candidates] == buckets[candidates + offset]
            ]
            for budget, masks in islice(
                enumerate(masks_by_budget), len(masks_by_budget) > 1, None
            ):
                differing_bits = (
                    fingerprints[matches] ^ fingerprints[matches + offset]
                ) & masks[starts[matches]]
                matches = matches[
                    np.bitwise_count(differing_bits.view(np.uint64)) <= budget
                ]
            left_indices.append(matches)
            right_indices.append(matches + offset)
        roots = fingerprints[
            label_components(
                len(fingerprints),
                np.concatenate(left_indices),
                np.concatenate(right_indices),
            )
        ]
        yield pa.record_batch(
            {
                "a": roots[roots != fingerprints],
                "b": fingerprints[roots != fingerprints],
            }
        )
