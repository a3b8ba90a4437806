"""Encode full documents as token ids, using the narrowest integer type (16 or 32 bits) that fits the vocabulary."""

import json
import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tallydesk.llm import lexicon
from tallydesk.llm.text import WHITESPACE_CHARS

DEFAULT_TOKENIZER = "word_bpe_49k.json"

EncodeFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_BYTES_PER_BLOCK = 4 << 20
_TEXTS_PER_BLOCK = 1 << 16
_IS_SPACE = np.isin(np.arange(256), list(WHITESPACE_CHARS.encode()))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Tokenizer pipeline steps that never use context across whitespace. The pre-tokenizers also discard whitespace.
_LOCAL_NORMALIZERS = (
    *(
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_LETTER_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "BertPreTokenizer"},
    _LETTER_PRE_TOKENIZER,
)


class TokenIdEncoder:
    """Encodes full texts as token ids without adding special tokens, then appends `end_id` to each.

    `tokenizer_path` points to a `tokenizers` library file. The default is loaded from `$TOKENIZER_DIR`.
    """

    def __init__(self, tokenizer_path: str | None = None, end_id: int = 2):
        self._definition = lexicon.read_tokenizer_file(
            tokenizer_path, DEFAULT_TOKENIZER
        )
        self._end_id = end_id
        max_id = max(
            end_id, *lexicon.load_tokenizer(self._definition).get_vocab().values()
        )
        self.id_bytes = 2 if max_id < 1 << 16 else 4

    def in_tasks(self, spark: SparkSession) -> EncodeFn:
        """Return a `mapInArrow` function that replaces a non-null `text` column with `ids`.

        The ids are packed as little-endian integers of `id_bytes` bytes each.
        """
        encoder = lexicon.WorkerResource(spark, WordEncoder, self._definition)
        return partial(
            _encode_batches,
            encoder=encoder,
            end_id=self._end_id,
            id_bytes=self.id_bytes,
        )


class WordEncoder:
    """Produces the same ids as the underlying tokenizer, caching them per word.

    If per-word encoding isn't guaranteed to be equivalent, each text is treated as a single word.
    """

    def __init__(self, definition: bytes):
        encode = partial(lexicon.plain_ids, lexicon.load_tokenizer(definition))
        self._lexicon = lexicon.WordCache(
            lambda words: {"ids": lexicon.encode_words(words, encode)}
        )
        config = json.loads(definition)
        self._opens_word = _IS_SPACE & works_by_word(config)
        self._works_by_letters = (
            works_by_word(config)
            and _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")[0]
            == _LETTER_PRE_TOKENIZER
            and {"type": "Lowercase"}
            in _get_pipeline_steps(config["normalizer"], "normalizers")
            and not any(token["normalized"] for token in config["added_tokens"])
        )
        self._added = (
            "|".join(re.escape(token["content"]) for token in config["added_tokens"])
            or "^$"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        words, word_offsets = lexicon.split_into_words(
            texts, lambda text_bytes: self._opens_word[text_bytes]
        )
        dict_encoded = words.dictionary_encode()
        parts, part_offsets = self._parts(dict_encoded.dictionary)
        ids_by_part = self._lexicon.look_up(parts)["ids"]
        ids = pa.LargeListArray.from_arrays(
            ids_by_part.offsets.take(part_offsets), ids_by_part.values
        ).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _parts(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Lowercase and split words to improve the cache hit rate, e.g. `Word,` becomes `word` and `,`.

        Applies only if the tokenizer is case-insensitive and ends a token after each run of letters.
        """
        if not self._works_by_letters:
            return words, np.arange(len(words) + 1)
        words = pc.ascii_ltrim(words, WHITESPACE_CHARS)
        has_no_added_token = pc.invert(
            pc.match_substring_regex(words, self._added, ignore_case=True)
        )
        can_split = np.repeat(
            has_no_added_token.to_numpy(zero_copy_only=False),
            pc.binary_length(words).to_numpy(),
        )
        return lexicon.split_into_words(
            pc.if_else(
                pc.and_(has_no_added_token, pc.string_is_ascii(words)),
                pc.ascii_lower(words),
                words,
            ),
            lambda text_bytes: can_split
            & np.roll(_IS_LETTER[text_bytes], 1)
            & ~_IS_LETTER[text_bytes]
            & (text_bytes < 0x80),
        )


def works_by_word(definition: dict) -> bool:
    """Return whether encoding each whitespace-delimited word is guaranteed to match encoding the full text."""
    normalizers = _get_pipeline_steps(definition["normalizer"], "normalizers")
    first_step, *remaining_steps = _get_pipeline_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [None]
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and first_step in _WORD_PRE_TOKENIZERS
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation", "Split")
            for step in remaining_steps
        )
        and not any(
            char.isspace()
            for token in definition["added_tokens"]
            for char in token["content"]
        )
        and not definition["model"].get("dropout")
    )


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap `ids` in a zero-copy binary array with one value per pair of consecutive offsets."""
    byte_offsets = pa.array(offsets * ids.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(ids)]
    )


def _get_pipeline_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: lexicon.WorkerResource[WordEncoder],
    end_id: int,
    id_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for batch in lexicon.rebatch_by_text_size(
        batches, _BYTES_PER_BLOCK, _TEXTS_PER_BLOCK
    ):
        ids, offsets = encoder.get().encode(batch["text"])
        terminated_ids = np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
        yield batch.drop_columns("text").append_column(
            "ids", ids_to_binary(terminated_ids, offsets + np.arange(len(offsets)))
        )
