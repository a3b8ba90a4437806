"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import ctypes
import os
import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tallydesk.llm.streams import coalesce_batches, use_small_batches
from tallydesk.llm.text import whole_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ID_DTYPE = np.dtype("<u4")
# Words are deduplicated before tokenization within batches of this many bytes.
_BYTES_PER_VOCABULARY = 32 << 20
_TEXTS_PER_BATCH = 256
_WORDS_PER_CALL = 128
# UTF-8 leading bytes that cannot start a whitespace character.
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def tokenize_into_pieces(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    max_length: int = 1024,
    end_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into chunks of `max_length` tokens.

    Only a document's first chunk may be shorter. Each output row has the document id, the zero-based chunk
    index `piece`, the token offset `start`, the `length`, and the token `ids` as little-endian 32-bit integers.
    Null or empty text produces only `end_id`. Null and duplicate document ids are passed through, other columns
    are ignored, and empty input produces no rows.

    `tokenizer_path` points to a `tokenizers` JSON file and defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.
    The file only needs to exist on the driver.
    """
    use_small_batches(docs.sparkSession)
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    text_df = docs.select(
        F.col(id_column).alias("id"), whole_text(text_column).alias("text")
    )
    tokenize_partition = partial(
        _pieces, definition=definition, max_length=max_length, end_id=end_id
    )
    schema = (
        f"id {text_df.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    )
    return text_df.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "id", id_column
    )


class CachingEncoder:
    """Tokenizer wrapper that produces identical ids but encodes each distinct word only once where possible."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._works_by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                re.fullmatch(r"[\w<|>/\[\]]+", token.content, re.ASCII)
                for token in added_tokens
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        self._opens_word = _IS_WORD_START & ~np.isin(
            np.arange(256), [ord(token.content[0]) for token in added_tokens]
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, *texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text token counts for each batch of consecutive texts."""
        batches = [
            chunk.slice(start, _TEXTS_PER_BATCH)
            for chunk in texts
            for start in range(0, len(chunk), _TEXTS_PER_BATCH)
        ]
        if not self._works_by_word:
            for ids in map(self._ids, map(pa.Array.to_pylist, batches)):
                yield np.fromiter(chain.from_iterable(ids), _ID_DTYPE), np.array(
                    [len(text_ids) for text_ids in ids]
                )
            return
        words, first_word_indices = zip(*map(self._words, batches))
        dict_batches = pa.chunked_array(words).dictionary_encode().chunks
        ids, token_offsets = self._encode_words(dict_batches[-1].dictionary)
        for batch, text_starts in zip(dict_batches, first_word_indices):
            word_indices = batch.indices.to_numpy()
            starts = token_offsets[word_indices]
            counts = token_offsets[word_indices + 1] - starts
            offsets = np.append(0, counts.cumsum())
            yield ids[
                np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
            ], np.diff(offsets[text_starts])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts into words, and return the words with the index of each text's first word.

        Splits occur only at guaranteed byte-level pre-tokenizer boundaries: before a space that starts a word,
        between a letter and a period or comma, and after a line that ends in a period.
        """
        data, offsets = _get_bytes_and_offsets(texts)
        prev_byte = data[:-2]
        curr_byte = data[1:-1]
        next_byte = data[2:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        next_starts_word = self._opens_word.take(next_byte) & ~is_boundary[2:-1]
        is_boundary[1:-2] = (curr_byte == ord(" ")) & next_starts_word
        is_boundary[2:-1] |= (
            (prev_byte == ord(".")) & (curr_byte == ord("\n")) & next_starts_word
        )
        punct_indices = np.flatnonzero(
            (curr_byte == ord(".")) | (curr_byte == ord(","))
        )
        is_boundary[punct_indices[_IS_LETTER[prev_byte[punct_indices]]] + 1] = True
        boundaries = np.flatnonzero(is_boundary[:-1])
        insert_at = np.searchsorted(boundaries, offsets)
        return _build_string_array(
            data, np.insert(boundaries, insert_at, offsets)
        ), insert_at + np.arange(len(offsets))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each word's offset into them.

        Adjacent words whose tokens cannot merge are concatenated into a single tokenizer input.
        """
        data, offsets = _get_bytes_and_offsets(words)
        padded = np.append(data, np.zeros(2, np.uint8))
        can_concat = (
            (padded[offsets] == ord(" "))
            & self._opens_word[padded[offsets + 1]]
            & (np.diff(offsets, append=0) > 1)
        )
        can_concat[::_WORDS_PER_CALL] = False
        inputs = _build_string_array(data, offsets[~can_concat])
        batches = (
            inputs.slice(start, _TEXTS_PER_BATCH).to_pylist()
            for start in range(0, len(inputs), _TEXTS_PER_BATCH)
        )
        ids = np.concatenate(
            [
                np.fromiter(chain.from_iterable(self._ids(batch)), _ID_DTYPE)
                for batch in batches
            ]
        )
        return ids, np.searchsorted(
            self._token_bytes[ids].cumsum(dtype=np.int32), offsets, side="right"
        ).astype(np.int32)


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an Arrow string array."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_string_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _pieces(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    max_length: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threads by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for table in coalesce_batches(batches, _BYTES_PER_VOCABULARY):
        encoder = encoder or CachingEncoder(definition.value)
        doc_ids = table["id"].combine_chunks()
        row_offset = 0
        for ids, counts in encoder.encode(*table["text"].chunks):
            ids_with_eos = np.insert(ids, counts.cumsum(), end_id)
            n_chunks = counts // max_length + 1
            first_length = counts % max_length + 1
            row_index = np.repeat(np.arange(len(counts)), n_chunks)
            chunk_index = (
                np.arange(len(row_index)) - (n_chunks.cumsum() - n_chunks)[row_index]
            )
            length = np.where(chunk_index == 0, first_length[row_index], max_length)
            yield pa.record_batch(
                {
                    "id": doc_ids.take(row_offset + row_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": first_length[row_index]
                    + chunk_index * max_length
                    - length,
                    "length": length,
                    "ids": _build_string_array(
                        ids_with_eos,
                        np.append(0, length.cumsum()) * _ID_DTYPE.itemsize,
                        pa.binary(),
                    ),
                }
            )
            row_offset += len(counts)
    encoder = table = None
    _release_memory()


def _release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused and would otherwise hold it through later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
