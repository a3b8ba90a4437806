"""Text quality filters based on word counts, repetition and compression ratios.

The compression ratio of prose lies in a narrow band that depends on its length. Boilerplate, tables and repetitive
text fall below the band, and encoded or random data above it. A document-level ratio can mask such sections, so
chunks are checked too. The default bands accept any kind of prose; `calibrate_rules` tightens them for a corpus.

UTF-8 uses two or three bytes per letter for most alphabets, and the extra bytes compress away. Such text is
therefore transcoded to one byte per letter, like Latin text. Scripts with thousands of characters need `fit_bands`.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.frames import nest_columns, unnest_columns
from tallydesk.llm.streams import use_small_batches
from tallydesk.llm.text import whole_text

SYMBOLS = b"#*$%&|<>"

_BYTES_PER_SLICE = 256 << 10
_HASHES_PER_BLOCK = 8 << 10
# A length bucket with this many distinct texts moves its lower limit halfway to the empirical estimate.
_HALF_WEIGHT_SAMPLE_SIZE = 10
# A text counts as alphabetic if 128 code points cover this fraction of its non-ASCII characters.
_ALPHABET_COVERAGE = 0.99
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_chunks",
    "n_odd_chunks",
)
_RATIO_COLUMNS = ("ratio", "lowest_ratio", "highest_ratio")


class CompressionBand(NamedTuple):
    """The accepted range of compression ratios (compressed / original size) for a text of `n_bytes`."""

    n_bytes: int
    lowest: float
    highest: float


# Limits for prose in alphabetic scripts at Zstandard level 3. For other scripts or levels, see `fit_bands`.
PROSE_BANDS = (
    CompressionBand(64, 0.55, 1.25),
    CompressionBand(256, 0.48, 0.85),
    CompressionBand(512, 0.44, 0.74),
    CompressionBand(1024, 0.40, 0.655),
    CompressionBand(2048, 0.37, 0.595),
    CompressionBand(4096, 0.34, 0.56),
    CompressionBand(16384, 0.29, 0.52),
    CompressionBand(65536, 0.26, 0.505),
    CompressionBand(1048576, 0.22, 0.50),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratio limits are interpolated by log length between `bands` and clamped outside them."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.25
    level: int = 3

    def limits(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        lengths, lower, upper = np.array(sorted(self.bands)).T
        log_length = np.log(np.maximum(n_bytes, 1))
        return np.interp(log_length, np.log(lengths), lower), np.interp(
            log_length, np.log(lengths), upper
        )


def with_quality(
    docs: DataFrame, text_column: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and filter results to each row, overwriting any columns with the same names.

    - `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate
      an earlier line) and `n_repeat_words` (words in trigrams that occur more than once);
    - `ratio`, its limits `lowest_ratio` and `highest_ratio`, `n_chunks` and `n_odd_chunks` (chunks outside their band);
    - `base_failed` (too few words or too much repetition), the first rejection `reason`, and `kept`.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and no shuffle is
    needed. Limits are inclusive. Null text is treated as empty: no words, ratio 1, rejected. Empty input
    returns no rows.
    """
    evaluated = _apply_rules(docs, text_column, rules)
    metrics = {
        name: F.col("figures")[name] for name in (*_COUNT_COLUMNS, *_RATIO_COLUMNS)
    }
    results = {
        "base_failed": F.col("base_failed"),
        "reason": F.col("reason"),
        "kept": F.col("reason").isNull(),
    }
    return unnest_columns(evaluated, **metrics, **results)


def drop_low_quality(
    docs: DataFrame, text_column: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the `with_quality` checks, with their columns unchanged."""
    return unnest_columns(
        _apply_rules(docs, text_column, rules).filter("reason IS NULL")
    )


def calibrate_rules(
    docs: DataFrame,
    text_column: str = "text",
    rules: QualityRules = QualityRules(),
    *,
    iqr_multiplier: float = 1.5,
    margin: float = 0.07,
) -> QualityRules:
    """Return `rules` with the lower ratio limits raised toward this corpus's outlier thresholds. Needs no labels.

    Uses all rows to compute Tukey's lower fence per power-of-two length bucket: `iqr_multiplier` interquartile
    ranges below the first quartile, and at least the fraction `margin` below the median. To keep overrepresented
    content from skewing the limits, duplicates and most near-duplicates count once, and no limit is raised above
    that of shorter texts. Null and empty texts are ignored; if no others exist, the limits are unchanged.
    """
    ratios = _compute_compression_ratios(docs, text_column, rules.level)
    # An exact percentile only stores distinct values, so rounding to three decimals keeps its state small.
    deduplicated = ratios.groupBy("octave", "kin").agg(
        F.round(F.min("ratio"), 3).alias("ratio")
    )
    bucket_stats = (
        deduplicated.groupBy("octave")
        .agg(F.count("*"), F.percentile("ratio", [0.25, 0.5, 0.75]))
        .collect()
    )

    bands = {band.n_bytes: band for band in rules.bands}
    lower_cap = float("inf")
    for log2_length, n_texts, (q1, median, q3) in sorted(bucket_stats):
        lower, upper = map(float, rules.limits(2**log2_length))
        fence = min(q1 - iqr_multiplier * (q3 - q1), (1 - margin) * median)
        adjusted_lower = lower + max(fence - lower, 0) * n_texts / (
            n_texts + _HALF_WEIGHT_SAMPLE_SIZE
        )
        # Skip buckets of mostly incompressible texts, which are not representative of prose.
        if median <= upper:
            lower_cap = min(lower_cap, adjusted_lower)
            bands[2**log2_length] = CompressionBand(
                2**log2_length, max(lower, lower_cap), upper
            )
    return replace(rules, bands=tuple(sorted(bands.values())))


def fit_bands(
    reference_docs: DataFrame,
    text_column: str = "text",
    *,
    tail: float = 0.005,
    margin: float = 0.03,
    level: int = 3,
) -> tuple[CompressionBand, ...]:
    """Fit one compression band per power-of-two length bucket, using all rows of a trusted reference corpus.

    Each band spans the `tail` to `1 - tail` quantiles of the ratios, widened by the fraction `margin`.
    """
    ratios = _compute_compression_ratios(reference_docs, text_column, level)
    bucket_stats = (
        ratios.groupBy("octave")
        .agg(F.percentile_approx("ratio", [tail, 1 - tail]))
        .collect()
    )
    if not bucket_stats:
        raise ValueError("there is no text to fit bands to")
    return tuple(
        sorted(
            CompressionBand(2**log2_length, low * (1 - margin), high * (1 + margin))
            for log2_length, (low, high) in bucket_stats
        )
    )


def _apply_rules(docs: DataFrame, text_column: str, rules: QualityRules) -> DataFrame:
    use_small_batches(docs.sparkSession)
    metrics = F.col("figures")
    is_short = metrics["n_words"] < rules.min_words
    exceeds_repeat_limit = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    reason = (
        F.when(is_short, "too few words")
        .when(exceeds_repeat_limit, "repeated words")
        .when(metrics["ratio"] < metrics["lowest_ratio"], "repetitive")
        .when(metrics["ratio"] > metrics["highest_ratio"], "incompressible")
        .when(
            metrics["n_odd_chunks"] > rules.max_odd_chunk_share * metrics["n_chunks"],
            "odd chunks",
        )
    )
    with_metrics = nest_columns(docs, figures=_compute_metrics(text_column, rules))
    return with_metrics.withColumns(
        {"base_failed": is_short | exceeds_repeat_limit, "reason": reason}
    )


def _compute_metrics(text_column: str, rules: QualityRules) -> Column:
    def measure(texts: pa.Array) -> pa.Array:
        parts = [
            _compute_word_metrics(batch) | _compute_byte_metrics(batch, rules)
            for batch in _iter_slices(texts)
        ]
        names = [*_COUNT_COLUMNS, *_RATIO_COLUMNS]
        return pa.StructArray.from_arrays(
            [np.concatenate([part[name] for part in parts]) for name in names], names
        )

    schema = ", ".join(
        [
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in _RATIO_COLUMNS),
        ]
    )
    # Marked non-deterministic only to stop Spark from evaluating the UDF twice when its result is filtered.
    return F.arrow_udf(measure, schema).asNondeterministic()(whole_text(text_column))


def _compute_compression_ratios(
    docs: DataFrame, text_column: str, level: int
) -> DataFrame:
    """Return each non-empty text's log2 length bucket (`octave`), compression `ratio` and MinHash (`kin`).

    Most near-duplicates share the same MinHash.
    """
    use_small_batches(docs.sparkSession)

    def measure(texts: pa.Array) -> pa.Array:
        compress = _make_compressor(level)
        rows = [
            (
                len(text),
                len(compress(text)) / max(len(text), 1),
                _min_shingle_hash(text),
            )
            for text in _narrow(texts)
        ]
        return pa.array(
            rows,
            pa.struct(
                [("n_bytes", pa.int64()), ("ratio", pa.float64()), ("kin", pa.int64())]
            ),
        )

    metrics_udf = F.arrow_udf(
        measure, "n_bytes bigint, ratio double, kin bigint"
    ).asNondeterministic()
    metrics = docs.filter(F.octet_length(text_column) > 0).select(
        metrics_udf(whole_text(text_column)).alias("figures")
    )
    return metrics.select(
        F.round(F.log2("figures.n_bytes")).cast("int").alias("octave"), "figures.*"
    )


def _narrow(texts: pa.Array) -> list[bytes]:
    """Encode texts for compression, as UTF-8 by default.

    Alphabetic text is transcoded to one byte per letter if over 20% of its bytes are continuation bytes.
    """
    encoded = texts.cast(pa.binary()).to_pylist()
    for i in np.flatnonzero(
        pc.binary_length(texts).to_numpy() > 1.25 * pc.utf8_length(texts).to_numpy()
    ):
        text = encoded[i].decode()
        code_points, counts = np.unique(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), return_counts=True
        )
        code_points, counts = (
            code_points[code_points >= 0x80],
            counts[code_points >= 0x80],
        )
        top_indices = np.sort(np.argsort(-counts, kind="stable")[:0x80])
        if counts[top_indices].sum() >= _ALPHABET_COVERAGE * counts.sum():
            char_map = {
                point: chr(point).encode().decode("latin-1")
                for point in code_points.tolist()
            }
            char_map |= {
                point: chr(byte)
                for byte, point in enumerate(code_points[top_indices].tolist(), 0x80)
            }
            encoded[i] = text.translate(char_map).encode("latin-1")
    return encoded


def _min_shingle_hash(text: bytes) -> int:
    """Return the minimum hash over all 24-byte shingles, hashing in blocks to bound memory use."""
    text = text.ljust(24)
    windows = np.ndarray(len(text) - 7, "<i8", text, strides=1)
    factor = 0x2545F4914F6CDD1D
    blocks = (
        windows[start : start + _HASHES_PER_BLOCK + 16]
        for start in range(0, len(windows) - 16, _HASHES_PER_BLOCK)
    )
    return int(
        min(
            (
                ((block[:-16] * factor + block[8:-8]) * factor + block[16:]) * factor
            ).min()
            for block in blocks
        )
    )


def _make_compressor(level: int) -> Callable[[bytes], bytes]:
    return zstandard.ZstdCompressor(level=level, write_content_size=False).compress


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each small enough for its words to fit in the CPU cache."""
    start = 0
    for _, group in groupby(
        (pc.binary_length(texts).to_numpy().cumsum() // _BYTES_PER_SLICE).tolist()
    ):
        n_texts = len(list(group))
        yield texts.slice(start, n_texts)
        start += n_texts


def _compute_word_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    lengths = pc.utf8_length(tokens.flatten()).to_numpy()
    text_indices = pc.list_parent_indices(tokens).to_numpy()[lengths > 0]
    word_ids = _dictionary_encode(tokens.flatten())[lengths > 0]

    ngram_ids = text_indices[:-2]
    for next_word_ids in (word_ids[:-2], word_ids[1:-1], word_ids[2:]):
        ngram_ids = _dictionary_encode(
            pa.array(ngram_ids * len(lengths) + next_word_ids)
        )
    in_same_text = text_indices[:-2] == text_indices[2:]
    starts = np.flatnonzero(
        in_same_text & (np.bincount(ngram_ids, in_same_text)[ngram_ids] > 1)
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[:, None] + np.arange(3)] = True

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    return {
        "n_words": sum_per_text(None),
        "word_chars": sum_per_text(lengths[lengths > 0]),
        "n_repeat_words": sum_per_text(is_repeated),
    }


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer ids, with equal values sharing an id."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _compute_byte_metrics(
    texts: pa.Array, rules: QualityRules
) -> dict[str, np.ndarray]:
    compress = _make_compressor(rules.level)
    chunk_size = rules.chunk_bytes
    min_bytes, max_bytes = (
        float(limit) * chunk_size for limit in rules.limits(chunk_size)
    )
    rows, encoded = [], _narrow(texts)
    for original, text in zip(texts.cast(pa.binary()).to_pylist(), encoded):
        lines = [line for line in original.split(b"\n") if line.strip()]
        # The last chunk overlaps the previous one so that all chunks have the same length.
        starts = (
            [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
            if len(text) > chunk_size
            else []
        )
        n_outliers = sum(
            not min_bytes
            <= len(compress(text[start : start + chunk_size]))
            <= max_bytes
            for start in starts
        )
        ratio = len(compress(text)) / len(text) if text else 1.0
        n_symbols = len(text) - len(text.translate(None, SYMBOLS))
        rows.append(
            (n_symbols, len(lines) - len(set(lines)), len(starts), n_outliers, ratio)
        )
    columns = [
        *map(np.array, zip(*rows)),
        *rules.limits(np.array([len(text) for text in encoded])),
    ]
    return dict(
        zip(
            ["n_symbols", "n_dup_lines", "n_chunks", "n_odd_chunks", *_RATIO_COLUMNS],
            columns,
        )
    )
