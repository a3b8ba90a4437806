"""Spill, merge and aggregate sorted, compressed runs of pair-document records.

Each record holds the link count for one pair in one document. A block of documents spills one run per radix
digit of the B id, so all pairs with the same B id land in the same partition. A run has two zstd frames:
`tallies` (the sorted distinct pairs and their link counts in the run) and `postings` (each pair's records).
Counting only reads the tallies.
"""

import heapq
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import zstandard

# Records identify a document by its index within the block.
DOCUMENT_BITS = 16
MAX_DOCUMENTS = 1 << DOCUMENT_BITS

_ENTRIES_PER_CHUNK = 1024


class SpillRun(NamedTuple):
    digit: int
    tallies: bytes
    postings: bytes


class PairCounts(NamedTuple):
    """A partition's sorted pairs, their corpus-wide link counts, and whether each count is the maximum for its B id."""

    pairs: np.ndarray
    counts: np.ndarray
    is_best: np.ndarray

    @classmethod
    def from_tallies(cls, tallies: bytes, n_a_ids: int) -> Self:
        """Decode tallies and flag the most frequent pairs per B id. Relies on each B id's pairs being contiguous."""
        pairs, counts = _decode_tallies(tallies)
        starts, lengths = _find_equal_runs(pairs // n_a_ids)
        return cls(
            pairs,
            counts,
            counts == np.repeat(np.maximum.reduceat(counts, starts), lengths),
        )

    def contribution(self, tallies: bytes, postings: bytes) -> bytes:
        """Return a run's compressed partial sums per document: best-pair links, and its links' corpus-wide counts."""
        pair_indices = np.searchsorted(self.pairs, _decode_tallies(tallies)[0])
        n_records, doc_deltas, n_links = decompress_columns(postings)
        doc_indices = np.cumsum(doc_deltas) % MAX_DOCUMENTS
        sums = np.zeros((2, doc_indices.max() + 1), np.int64)
        for metric_sums, weights in zip(sums, (self.is_best, self.counts)):
            np.add.at(
                metric_sums,
                doc_indices,
                np.repeat(weights[pair_indices], n_records) * n_links,
            )
        return compress_columns(*sums)


def spill_runs(
    pairs: np.ndarray, n_links: np.ndarray, n_a_ids: int, radix_bits: int
) -> Iterator[SpillRun]:
    """Yield a block's sorted runs, given each link's pair in document order and the link count per document."""
    links = (pairs << DOCUMENT_BITS) | np.repeat(
        np.arange(len(n_links), dtype=np.uint16), n_links
    )
    links.sort()
    record_starts, link_counts = _find_equal_runs(links)
    records = links[record_starts]
    digits = ((records >> DOCUMENT_BITS) // n_a_ids % (1 << radix_bits)).astype(
        np.uint16
    )
    digit_order = np.argsort(digits, kind="stable")
    for start, length in zip(*_find_equal_runs(digits[digit_order])):
        indices = digit_order[start : start + length]
        run_records = records[indices]
        run_counts = link_counts[indices]
        pair_starts, n_records = _find_equal_runs(run_records >> DOCUMENT_BITS)
        tallies = _tallies(
            run_records[pair_starts] >> DOCUMENT_BITS,
            np.add.reduceat(run_counts, pair_starts),
        )
        doc_deltas = np.diff(run_records, prepend=0) % MAX_DOCUMENTS
        yield SpillRun(
            int(digits[indices[0]]),
            tallies,
            compress_columns(n_records, doc_deltas, run_counts),
        )


def merge_tallies(runs: Iterable[bytes], fan_in: int) -> bytes:
    """Merge the tallies of all runs into one frame, heap-merging at most `fan_in` at a time."""
    pending = []
    for tallies in runs:
        if len(pending) == fan_in:
            pending = [_heap_merge(pending)]
        pending.append(tallies)
    return _heap_merge(pending) if len(pending) > 1 else pending[0]


def sum_contributions(contributions: Iterable[bytes]) -> np.ndarray:
    """Sum a block's contributions into two rows, with one column per document up to the last one with links."""
    total = np.zeros((2, 0), np.int64)
    for contribution in contributions:
        smaller, total = sorted(
            [np.array(decompress_columns(contribution)), total], key=np.size
        )
        total[:, : smaller.shape[1]] += smaller
    return total


def compress_columns(*columns: np.ndarray) -> bytes:
    """Compress count columns into one zstd frame, downcasting each to its smallest dtype and byte-shuffling it."""
    downcast = [
        column.astype(np.min_scalar_type(column.max(initial=0)).newbyteorder("<"))
        for column in columns
    ]
    header = np.array(
        [
            len(downcast),
            *[size for column in downcast for size in (column.itemsize, len(column))],
        ],
        "<i8",
    )
    planes = [
        column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes()
        for column in downcast
    ]
    return zstandard.compress(b"".join([header.tobytes(), *planes]), 1)


def decompress_columns(frame: bytes) -> list[np.ndarray]:
    payload = zstandard.decompress(frame)
    shapes = np.frombuffer(
        payload, "<i8", 2 * int.from_bytes(payload[:8], "little"), 8
    ).reshape(-1, 2)
    columns, offset = [], 8 + shapes.nbytes
    for width, length in shapes:
        planes = np.frombuffer(payload, np.uint8, width * length, offset).reshape(
            width, length
        )
        columns.append(planes.T.ravel().view(f"<u{width}").astype(np.int64))
        offset += planes.size
    return columns


def _heap_merge(runs: list[bytes]) -> bytes:
    pairs, counts = array("q", [-1]), array("q", [0])
    for pair, count in heapq.merge(*map(_entries, runs)):
        if pair == pairs[-1]:
            counts[-1] += count
        else:
            pairs.append(pair)
            counts.append(count)
    return _tallies(np.asarray(pairs)[1:], np.asarray(counts)[1:])


def _entries(tallies: bytes) -> Iterator[tuple[int, int]]:
    pairs, counts = _decode_tallies(tallies)
    for start in range(0, len(pairs), _ENTRIES_PER_CHUNK):
        yield from zip(
            *[
                column[start : start + _ENTRIES_PER_CHUNK].tolist()
                for column in (pairs, counts)
            ]
        )


def _tallies(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    return compress_columns(np.diff(pairs, prepend=0), counts)


def _decode_tallies(tallies: bytes) -> tuple[np.ndarray, np.ndarray]:
    pair_deltas, counts = decompress_columns(tallies)
    return np.cumsum(pair_deltas), counts


def _find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))
