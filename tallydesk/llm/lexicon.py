"""Word-level tokenization with caching, so that each worker encodes each distinct word only once."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

T = TypeVar("T")

_WORDS_PER_CALL = 4096


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at `path`, or `default_name` in `$TOKENIZER_DIR` if no path is given."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


def load_tokenizer(definition: bytes) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def plain_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def encode_words(
    words: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.LargeListArray:
    """Encode the words in batches and return the token ids of each word."""
    ids, counts = [np.empty(0, np.uint32)], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        encoded = encode(words.slice(start, _WORDS_PER_CALL).to_pylist())
        ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        counts.extend(map(len, encoded))
    return pa.LargeListArray.from_arrays(counts_to_offsets(counts), np.concatenate(ids))


class WorkerResource(Generic[T]):
    """A resource that each Python worker lazily builds from files and reuses across its tasks in a stage.

    The file contents are broadcast, so the files only need to exist on the driver.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *files: bytes):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"files": files})

    def get(self) -> T:
        # A worker caches a broadcast's value for as long as its tasks use that broadcast.
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["files"])
        return cache["built"]


class WordCache:
    """Cache the row that `loader` returns for each word. Above `max_bytes`, evict words not in the latest lookup."""

    def __init__(
        self,
        loader: Callable[[pa.Array], dict[str, pa.Array | np.ndarray]],
        max_bytes: int = 32 << 20,
    ):
        self._describe = loader
        self._max_bytes = max_bytes
        self._known = self._entries(pa.array([], pa.large_string()))

    def look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return one row per word, in input order."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        positions = pc.index_in(self._known["word"], distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            self._known = pa.concat_batches(
                [self._known, self._entries(distinct.take(misses))]
            )
        entries = self._known.take(cache_indices)
        if self._known.nbytes > self._max_bytes:
            self._known = entries
        return entries.drop_columns("word").take(encoded.indices)

    def _entries(self, words: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"word": words, **self._describe(words)})


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], n_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, flushing at `n_bytes` of `text` or `max_rows`. A batch's last row may overshoot `n_bytes`."""
    pending, size, n_rows = [], 0, 0
    for batch in batches:
        offsets = counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            stop_by_size = int(
                np.searchsorted(offsets, offsets[start] + n_bytes - size)
            )
            stop = min(stop_by_size, len(batch), start + max_rows - n_rows)
            pending.append(batch.slice(start, stop - start))
            size = size + offsets[stop] - offsets[start]
            n_rows = n_rows + stop - start
            start = stop
            if size >= n_bytes or n_rows == max_rows:
                yield pa.concat_batches(pending)
                pending, size, n_rows = [], 0, 0
    if pending:
        yield pa.concat_batches(pending)


def split_into_words(
    texts: pa.Array, is_word_start: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split before each byte flagged by `is_word_start`. Return the words (zero-copy) and each text's word offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.append(is_word_start(data), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    return words, np.searchsorted(bounds, offsets)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))
