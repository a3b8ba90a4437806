"""A random-walk (CGK) embedding of edit distance into Hamming distance.

At each step a walk emits the current character, and a random bit that depends only on the step and that character
decides whether it advances. All texts share the same random bits, so two walks agree wherever their texts do;
after an edit they diverge until they resynchronize (Chakraborty, Goldenberg and Koucky, 2016).

Each walk samples its own random step from each interval. Intervals grow geometrically, so a fingerprint of these
samples has logarithmic size. It also records the step at which each walk finishes, which depends on the entire
text. LSH bands of the samples generate candidate pairs (Zhang and Zhang, "EmbedJoin", 2017).

After hundreds of edits, or one long insertion, two walks are out of sync most of the time. Additional bands
therefore use MinHash over character n-grams (Broder, 1997), whose match rate depends only on the fraction of edits.
"""

import hashlib
import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np

from tallydesk.llm.edit_distance import (
    OVER_LIMIT,
    TextBuffer,
    bounded_levenshtein,
    to_code_points,
)

_N_SYMBOLS = 256
_END_SYMBOL = 0
_MAX_STEPS = 1 << 34
# A finished walk advances over at most this many padding symbols, so its position shows when it finished.
_TAIL_STEPS = 128
# Texts are banded within length buckets, each spanning this ratio of lengths.
_LENGTH_BUCKET_RATIO = 1.25
# The n-gram size is chosen so that a near-duplicate changes at most this fraction of n-grams. A MinHash value then
# matches with probability at least 0.7 / 1.3, and at least one of 48 bands of 4 with probability about 0.98.
_MAX_CORRUPTED_FRACTION = 0.3
_MAX_NGRAM_SIZE = 10


class Fingerprint(NamedTuple):
    n_chars: int
    samples: np.ndarray  # one row per interval, one column per walk
    n_steps: np.ndarray  # steps each walk takes to reach the end of the text
    gram_keys: (
        np.ndarray
    )  # one key per MinHash band; omitted from the serialized string

    def __str__(self) -> str:
        return "-".join(
            [
                f"{self.n_chars:x}",
                self.samples.tobytes().hex(),
                *(f"{n:x}" for n in self.n_steps.tolist()),
            ]
        )


class EditEmbedding:
    """Shared random state and thresholds. Fingerprints are only comparable across identically configured embeddings.

    Two texts are near-duplicates if they share a band and their edit distance is at most `max_edit_share` of the
    longer text's length. More walks and more bands improve recall; larger bands reduce false-positive candidates.
    Each interval spans 1/`density` of the steps before it. `n_gram_bands` MinHash bands supplement the walk bands.
    """

    def __init__(
        self,
        n_walks: int = 4,
        density: int = 12,
        bands_per_walk: int = 8,
        band_size: int = 12,
        max_edit_share: float = 0.03,
        seed: int = 0,
        n_gram_bands: int = 48,
        gram_band_size: int = 4,
    ):
        if not 0 <= max_edit_share < 1:
            raise ValueError("max_edit_share must be at least 0 and below 1")
        self.n_walks = n_walks
        self.bands_per_walk = bands_per_walk
        self.band_size = band_size
        self.max_edit_share = max_edit_share
        self.seed = seed
        edges = [0]
        while edges[-1] < _MAX_STEPS:
            edges.append(edges[-1] + max(1, edges[-1] // density))
        self._edges = np.array(edges[:-1])[:, None]
        self._widths = np.diff(edges)
        offsets = (
            self._random("steps", "<u4", len(self._widths), n_walks)
            % self._widths[:, None]
        )
        self._sampled_steps = self._edges + offsets
        self._alphabet = (
            self._random("alphabet", "u1", 1 << 16, n_walks) % (_N_SYMBOLS - 1) + 1
        )
        ngram_size = (
            int(_MAX_CORRUPTED_FRACTION / max_edit_share)
            if max_edit_share
            else _MAX_NGRAM_SIZE
        )
        self._gram_factors = (
            self._random("grams", "<u4", min(max(ngram_size, 1), _MAX_NGRAM_SIZE)) | 1
        )
        self._gram_origins = self._random(
            "gram origins", "<u4", n_gram_bands, gram_band_size
        )
        self._gram_key_factors = self._random(
            "gram keys", "<i8", n_gram_bands, gram_band_size
        )
        self._bands_by_class: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def fingerprints(self, texts: Sequence[str]) -> list[Fingerprint]:
        """Fingerprint a batch of texts, advancing all walks with one array operation per step."""
        starts = np.cumsum([0, *(len(text) + _TAIL_STEPS for text in texts)])
        buffer = np.full((starts[-1], self.n_walks), _END_SYMBOL, np.uint8)
        for start, text in zip(starts, texts):
            self._alphabet.take(
                to_code_points(text),
                axis=0,
                mode="wrap",
                out=buffer[start : start + len(text)],
            )
        read_symbols = buffer.ravel().take
        positions = (starts[:-1, None] * self.n_walks + np.arange(self.n_walks)).ravel()
        ends = np.repeat(starts[1:] - _TAIL_STEPS, self.n_walks)
        walks = np.arange(len(positions))
        samples = np.full((len(self._widths), len(walks)), _END_SYMBOL, np.uint8)
        n_steps = np.zeros(len(walks), np.int64)
        moves = self._moves()
        for prev_step, step in pairwise(
            heapq.merge(np.unique(self._sampled_steps).tolist(), count(0, _TAIL_STEPS))
        ):
            for move in islice(moves, step - prev_step):
                positions += move.take(
                    read_symbols(positions, mode="wrap"), mode="wrap"
                )
            symbols = read_symbols(positions)
            interval = self._edges[:, 0].searchsorted(step, "right") - 1
            if (is_sampled := self._sampled_steps[interval] == step).any():
                sample_mask = is_sampled[walks % self.n_walks]
                samples[interval, walks[sample_mask]] = symbols[sample_mask]
            if (done := symbols == _END_SYMBOL).any():
                n_steps[walks[done]] = step - (
                    positions[done] // self.n_walks - ends[walks[done]]
                )
                walks, positions = walks[~done], positions[~done]
            if not len(walks):
                break
        samples_by_text = samples.reshape(
            len(samples), len(texts), self.n_walks
        ).swapaxes(0, 1)
        n_intervals = np.count_nonzero(samples_by_text, axis=1).max(axis=1)
        return [
            Fingerprint(
                len(text), text_samples[:n].copy(), text_steps, self._gram_keys(text)
            )
            for text, text_samples, n, text_steps in zip(
                texts, samples_by_text, n_intervals, n_steps.reshape(-1, self.n_walks)
            )
        ]

    def parse(self, fingerprint: str) -> Fingerprint:
        """Deserialize a fingerprint for use with `likeness`.

        MinHash keys are not serialized, so a near-duplicate search must start from the original texts.
        """
        n_chars, symbols, *n_steps = fingerprint.split("-")
        samples = np.frombuffer(bytes.fromhex(symbols), np.uint8).reshape(
            -1, self.n_walks
        )
        return Fingerprint(
            int(n_chars, 16),
            samples,
            np.array([int(n, 16) for n in n_steps]),
            np.empty(0, np.int64),
        )

    def likeness(self, left: Fingerprint, right: Fingerprint) -> float:
        """Estimate similarity as the fraction of steps at which the two texts' walks agree.

        Steps after a walk's last sample count as matches if it finishes at the same step in both texts.
        """
        short, long = sorted([left.samples, right.samples], key=len)
        if not len(long):
            return 1.0
        padded = np.full_like(long, _END_SYMBOL)
        padded[: len(short)] = short
        is_active = (padded != _END_SYMBOL) | (long != _END_SYMBOL)
        n_sampled = (self._sampled_steps[: len(long)] * is_active).max(axis=0) + 1
        widths = np.minimum(
            self._widths[: len(long), None], n_sampled - self._edges[: len(long)]
        )
        n_steps = np.maximum(left.n_steps, right.n_steps)
        n_tail_matches = (n_steps - n_sampled) @ (left.n_steps == right.n_steps)
        return float(
            (widths[is_active & (padded == long)].sum() + n_tail_matches)
            / n_steps.sum()
        )

    def bands(self, fingerprint: Fingerprint) -> list[int]:
        """Return LSH keys for the text's length bucket and any that a longer near-duplicate could fall into."""
        lengths = (fingerprint.n_chars, fingerprint.n_chars / (1 - self.max_edit_share))
        min_bucket, max_bucket = (
            int(math.log(n + 1, _LENGTH_BUCKET_RATIO)) for n in lengths
        )
        symbols = np.append(fingerprint.samples, _END_SYMBOL).astype(np.int64) + 1
        layouts = map(self._band_layout, range(min_bucket, max_bucket + 1))
        keys = [
            (symbols.take(positions, mode="clip") * factors).sum(axis=1)
            for positions, factors in layouts
        ]
        keys += [
            fingerprint.gram_keys + length_bucket
            for length_bucket in range(min_bucket, max_bucket + 1)
        ]
        return np.concatenate(keys).tolist()

    def verified_distance(self, left: str, right: str) -> int | None:
        """Return the exact edit distance, or None if it exceeds the near-duplicate threshold."""
        return bounded_levenshtein(
            left, right, int(self.max_edit_share * max(len(left), len(right)))
        )

    def are_near(
        self, buffer: TextBuffer, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the text pairs whose exact edit distance is within the near-duplicate threshold."""
        limits = (
            self.max_edit_share
            * np.maximum(buffer.lengths[left_idx], buffer.lengths[right_idx])
        ).astype(np.int64)
        return buffer.distances(left_idx, right_idx, limits) != OVER_LIMIT

    def _gram_keys(self, text: str) -> np.ndarray:
        """Compute one key per MinHash band. Each MinHash value is the first n-gram hash at or after a random origin.

        Repeated n-grams are numbered by occurrence, so that a few edits can't dominate a repetitive text.
        """
        hashes = np.sort(
            np.convolve(to_code_points(text + "\n").view("<u4"), self._gram_factors)
        )
        positions = np.arange(len(hashes), dtype=np.uint32)
        hashes[1:] += positions[1:] - np.maximum.accumulate(
            positions[1:] * (hashes[1:] != hashes[:-1])
        )
        for factor in (0x85EBCA6B, 0xC2B2AE35):
            hashes ^= hashes >> 15
            hashes *= factor
        hashes.sort()
        min_hashes = hashes.take(hashes.searchsorted(self._gram_origins), mode="wrap")
        return (min_hashes * self._gram_key_factors).sum(axis=1)

    def _band_layout(self, length_bucket: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each band's sample positions, drawn uniformly over the whole walk, and their hash factors."""
        if length_bucket not in self._bands_by_class:
            n_bands = self.n_walks * self.bands_per_walk
            n_intervals = np.searchsorted(
                self._sampled_steps.max(axis=1),
                2 * _LENGTH_BUCKET_RATIO ** (length_bucket + 1),
            )
            uniform_draws = (
                self._random(f"bands {length_bucket}", "<u4", n_bands, n_intervals)
                + 1.0
            ) / 2**32
            intervals = np.argsort(-np.log(uniform_draws) / self._widths[:n_intervals])[
                :, : self.band_size
            ]
            positions = (
                intervals * self.n_walks + np.arange(n_bands)[:, None] % self.n_walks
            )
            self._bands_by_class[length_bucket] = positions, self._random(
                f"keys {length_bucket}", "<i8", *positions.shape
            )
        return self._bands_by_class[length_bucket]

    def _moves(self) -> Iterator[np.ndarray]:
        """Yield each step's lookup table from symbol to position increment. Past a text's end, walks always advance."""
        for block in count():
            random_bits = np.unpackbits(
                self._random(f"coins {block}", "u1", 128, _N_SYMBOLS // 8), axis=1
            )
            random_bits[:, _END_SYMBOL] = 1
            yield from np.multiply(random_bits, self.n_walks, dtype=np.intp)

    def _random(self, salt: str, dtype: str, *shape: int) -> np.ndarray:
        """Generate pseudorandom integers that are reproducible across machines and NumPy versions."""
        stream = hashlib.shake_128(f"{self.seed} {salt}".encode())
        return np.frombuffer(
            stream.digest(math.prod(shape) * np.dtype(dtype).itemsize), dtype
        ).reshape(shape)
