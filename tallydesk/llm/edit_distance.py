"""Exact edit distance computation, optimized for similar texts."""

from collections.abc import Sequence
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

OVER_LIMIT = -1

_NGRAM_SIZE = 8
_NGRAM_HASH_FACTORS = np.uint64(0x9E3779B97F4A7C15) ** np.arange(
    1, _NGRAM_SIZE + 1, dtype=np.uint64
)
# Minimum signature bits per character, to keep n-gram hash collisions rare.
_BITS_PER_CHAR = 16
# Limits for a single array operation: elements processed, and characters compared along one diagonal.
_MAX_CELLS = 1 << 17
_MAX_STRIDE = 2048


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def bounded_levenshtein(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds `limit`."""
    if left == right:
        return 0
    if abs(len(left) - len(right)) > limit:
        return None
    (distance,) = (
        TextBuffer([left, right])
        .distances(np.array([0]), np.array([1]), np.array([limit]))
        .tolist()
    )
    return None if distance == OVER_LIMIT else distance


class TextBuffer:
    """Texts concatenated into one buffer, so many pairs can be compared with one array operation per edit."""

    def __init__(self, texts: Sequence[str]):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        ends = np.cumsum(self.lengths + 1) - 1
        self._starts = ends - self.lengths
        self._symbols = to_code_points("\0".join([*texts, "\0" * _MAX_STRIDE])).copy()
        # Terminate each text with a unique sentinel so that comparisons stop at its end.
        self._symbols[ends] = -1 - np.arange(len(texts))

    def distances(
        self, left_idx: np.ndarray, right_idx: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the Levenshtein distance for each pair of text indices, or `OVER_LIMIT` above the pair's limit."""
        result = np.where(left_idx == right_idx, 0, OVER_LIMIT)
        short_idx, long_idx = np.where(
            self.lengths[left_idx] <= self.lengths[right_idx],
            (left_idx, right_idx),
            (right_idx, left_idx),
        )
        pairs = np.flatnonzero(
            (left_idx != right_idx)
            & (self.lengths[long_idx] - self.lengths[short_idx] <= limits)
        )
        pairs = pairs[
            self._lost_grams(short_idx[pairs], long_idx[pairs])
            <= _NGRAM_SIZE * limits[pairs]
        ]
        if len(pairs):
            pairs = pairs[np.argsort(limits[pairs], kind="stable")]
            for batch in split_by_total_size(pairs, limits[pairs] + 1, _MAX_CELLS):
                result[batch] = self._search(
                    short_idx[batch], long_idx[batch], limits[batch]
                )
        return result

    def _lost_grams(self, short_idx: np.ndarray, long_idx: np.ndarray) -> np.ndarray:
        """Return a lower bound on the number of n-grams in one text of each pair that are missing from the other.

        A single edit changes at most `_NGRAM_SIZE` n-grams.
        """
        n_missing = np.zeros(len(short_idx), np.int64)
        hash_sizes = np.ceil(
            np.log2(_BITS_PER_CHAR * (self.lengths[long_idx] + _NGRAM_SIZE))
        ).astype(int)
        for hash_size in set(hash_sizes.tolist()):
            pairs = np.flatnonzero(hash_sizes == hash_size)
            unique_idx, inverse = np.unique(
                np.concatenate([short_idx[pairs], long_idx[pairs]]), return_inverse=True
            )
            signatures = np.array(
                [self._signature(text_idx, hash_size) for text_idx in unique_idx]
            )
            n_set = np.bitwise_count(signatures).sum(axis=1)
            batch_size = max(1, _MAX_CELLS // signatures.shape[1])
            for start in range(0, len(pairs), batch_size):
                a, b = inverse.reshape(2, -1)[:, start : start + batch_size]
                n_shared = np.bitwise_count(signatures[a] & signatures[b]).sum(axis=1)
                n_missing[pairs[start : start + batch_size]] = (
                    np.maximum(n_set[a], n_set[b]) - n_shared
                )
        return n_missing

    def _signature(self, text_idx: int, hash_size: int) -> np.ndarray:
        """Build a bitset of the text's n-gram hashes, each truncated to `hash_size` bits."""
        bits = np.zeros(1 << hash_size, bool)
        if self.lengths[text_idx] >= _NGRAM_SIZE:
            symbols = self._symbols[self._starts[text_idx] :][
                : self.lengths[text_idx]
            ].astype(np.uint64)
            bits[
                (
                    np.convolve(symbols, _NGRAM_HASH_FACTORS, "valid")
                    >> np.uint64(64 - hash_size)
                ).view(np.int64)
            ] = True
        return np.packbits(bits).view(np.uint64)

    def _search(
        self, short_idx: np.ndarray, long_idx: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute bounded edit distances with the diagonal algorithm of Landau and Vishkin (1989).

        Each edit extends the furthest point reached on every diagonal. `frontier` has one row per unresolved pair
        and one column per diagonal from which some pair can still reach its end. The cost for near-duplicates is
        therefore roughly their length plus the square of their distance.
        """
        result = np.full(len(short_idx), OVER_LIMIT)
        fields = [
            self._starts[short_idx],
            self.lengths[short_idx],
            self._starts[long_idx],
            self.lengths[long_idx],
            limits,
        ]
        pair_params = np.array(fields)[:, :, None]
        pairs = np.arange(len(short_idx))
        frontier = np.zeros((len(pairs), 1), np.int64)
        min_diagonal = 0
        windows = sliding_window_view(self._symbols, _MAX_STRIDE)
        for n_edits in count():
            a_start, a_length, b_start, b_length, limit = pair_params
            diagonals = np.arange(min_diagonal, min_diagonal + frontier.shape[1])
            diagonal_gap = np.abs(b_length - a_length - diagonals)
            frontier = np.minimum(frontier, np.minimum(a_length, b_length - diagonals))
            is_feasible = (frontier >= np.maximum(0, -diagonals)) & (
                diagonal_gap <= limit - n_edits
            )
            a_pos = (a_start + frontier)[is_feasible]
            b_pos = (b_start + frontier + diagonals)[is_feasible]
            frontier[is_feasible] += _common_prefix_lengths(windows, a_pos, b_pos)

            is_done = ((diagonal_gap == 0) & (frontier == a_length)).any(axis=1)
            result[pairs[is_done]] = n_edits
            is_active = ~is_done & (limit[:, 0] > n_edits)
            if not is_active.any():
                return result
            if not is_active.all():
                pair_params = pair_params[:, is_active]
                pairs = pairs[is_active]
                frontier = frontier[is_active]
            first, last = np.flatnonzero(is_feasible.any(axis=0))[[0, -1]]
            previous = np.full((len(pairs), last - first + 5), -len(self._symbols))
            previous[:, 2:-2] = frontier[:, first : last + 1]
            frontier = np.maximum(
                previous[:, :-2], np.maximum(previous[:, 1:-1], previous[:, 2:]) + 1
            )
            min_diagonal += first - 1


def split_by_total_size(
    items: np.ndarray, sizes: np.ndarray, target_size: int
) -> list[np.ndarray]:
    """Split the items into consecutive batches, each with a total size of roughly `target_size`."""
    return np.split(items, np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1)


def _common_prefix_lengths(
    windows: np.ndarray, left_pos: np.ndarray, right_pos: np.ndarray
) -> np.ndarray:
    """Return the length of the longest common prefix starting at each pair of buffer positions."""
    symbols = windows[:, 0]
    lengths = (symbols[left_pos] == symbols[right_pos]).astype(np.int64)
    active, stride = np.flatnonzero(lengths), 8
    while len(active):
        lookahead = windows[:, :stride]
        n_matched = lengths[active]
        mismatches = (
            lookahead[left_pos[active] + n_matched]
            != lookahead[right_pos[active] + n_matched]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lengths[active] = n_matched + np.where(has_mismatch, first_mismatch, stride)
        active = active[~has_mismatch]
        stride = max(
            8, min(8 * stride, _MAX_STRIDE, 4 * _MAX_CELLS // max(1, len(active)))
        )
    return lengths
