"""Token alignment between a byte-level tokenizer (A) and a SentencePiece model (B).

Both token sequences are assumed to decode to the text with a leading space. A *group* ends wherever an A token and
a B token end at the same byte offset. A *link* is an A token and a B token whose byte spans overlap. Its *pair*
packs the two ids into one integer, `b * n_a_ids + a`, so that pairs sort by B id first.
"""

import re
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import pre_tokenizers

from tallydesk.llm import lexicon

_SENTENCEPIECE_SPACE = "▁"

# A byte-level vocabulary maps these bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_UNPRINTABLE_BYTE = {
    0x100 + index: byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}

# The second-to-last UTF-8 byte of U+2581 and of every non-ASCII whitespace character.
_MAY_END_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x96, 0x9A, 0xA0, 0xC2])


class TokenLinks(NamedTuple):
    """Alignment results for a batch: per-text counts and serialized groups, plus all link pairs in text order."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: pa.Array
    pairs: np.ndarray


class TokenLinker:
    """Computes groups and links, caching them per word if both tokenizers always encode words independently."""

    def __init__(self, byte_level_definition: bytes, sentencepiece_model: bytes):
        self._a = lexicon.load_tokenizer(byte_level_definition)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=sentencepiece_model)
        id_to_token = {
            token_id: token for token, token_id in self._a.get_vocab().items()
        }
        self.n_a_ids, self.n_b_ids = max(id_to_token) + 1, self._b.get_piece_size()
        pieces = self._b.id_to_piece(list(range(self.n_b_ids)))
        a_bytes = [
            id_to_token.get(token_id, "")
            .translate(_CODE_POINT_TO_UNPRINTABLE_BYTE)
            .encode("latin-1", "ignore")
            for token_id in range(self.n_a_ids)
        ]
        b_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(token_id)
                else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        self._spellings = pa.array(a_bytes, pa.large_binary()), pa.array(
            b_bytes, pa.large_binary()
        )
        self.works_by_word = self._a_works_by_word() and self._b_works_by_word(pieces)
        self._lexicon = lexicon.WordCache(self._describe)

    def link(self, texts: pa.Array) -> TokenLinks:
        """Align each text's tokens. Texts that are empty or don't round-trip through both tokenizers get no tokens."""
        texts = texts.cast(pa.large_string())
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        words, offsets = lexicon.split_into_words(prefixed_texts, self._opens_word)
        alignments = self._lexicon.look_up(words)
        if alignments["is_misspelt"].true_count:
            is_valid = _sum_segments(alignments["is_misspelt"], offsets) == 0
            n_words = np.diff(offsets)
            alignments, offsets = alignments.filter(
                np.repeat(is_valid, n_words)
            ), lexicon.counts_to_offsets(n_words * is_valid)
        return TokenLinks(
            *[
                _sum_segments(alignments[name], offsets)
                for name in ("n_a", "n_b", "n_groups")
            ],
            _sum_segments(alignments["pairs"].value_lengths(), offsets),
            _join_segments(alignments["groups"], offsets, ";"),
            alignments["pairs"].flatten().to_numpy(),
        )

    def _a_works_by_word(self) -> bool:
        pre_tokenizer = self._a.pre_tokenizer
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._a.normalizer is None
            and all(
                token.special for token in self._a.get_added_tokens_decoder().values()
            )
        )

    def _b_works_by_word(self, pieces: list[str]) -> bool:
        multiword_pattern = re.compile(
            f"[^{_SENTENCEPIECE_SPACE}]{_SENTENCEPIECE_SPACE}|\n"
        )
        preserves_whitespace = self._b.encode("\n ", out_type=str) == [
            _SENTENCEPIECE_SPACE,
            "<0x0A>",
            _SENTENCEPIECE_SPACE,
        ]
        return preserves_whitespace and not any(map(multiword_pattern.search, pieces))

    def _opens_word(self, text_bytes: np.ndarray) -> np.ndarray:
        """Return a mask of word starts: spaces or line feeds that follow a character known not to be whitespace."""
        is_word_start = np.zeros(len(text_bytes), bool)
        if self.works_by_word:
            separator_indices = (
                np.flatnonzero(
                    (text_bytes[2:] == ord(" ")) | (text_bytes[2:] == ord("\n"))
                )
                + 2
            )
            is_word_start[separator_indices] = (
                text_bytes[separator_indices - 1] > ord(" ")
            ) & ~_MAY_END_SPACE[text_bytes[separator_indices - 2]]
        return is_word_start

    def _encode_b(self, words: list[str]) -> list[list[int]]:
        """Encode words with SentencePiece, compensating for the space it prepends to non-empty input.

        Either the word's leading space is stripped before encoding, or the added space token is dropped afterwards.
        """
        encoded = self._b.encode(
            [word.removeprefix(" ") for word in words], num_threads=1
        )
        space_ids = [self._b.piece_to_id(_SENTENCEPIECE_SPACE)]
        return [
            ids[1:] if word[0] == "\n" else ids or space_ids
            for word, ids in zip(words, encoded)
        ]

    def _describe(self, words: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        encoded = [
            lexicon.encode_words(words, encode)
            for encode in (partial(lexicon.plain_ids, self._a), self._encode_b)
        ]
        is_valid = np.ones(len(words), bool)
        for ids, token_bytes in zip(encoded, self._spellings):
            decoded = _join_segments(token_bytes.take(ids.flatten()), ids.offsets, b"")
            is_valid &= pc.equal(decoded, words.cast(pa.large_binary())).to_numpy(
                zero_copy_only=False
            )

        # After dropping words that don't round-trip, both sides decode to the same bytes and can be aligned in one pass.
        a_ids, b_ids = (ids.filter(is_valid).flatten() for ids in encoded)
        a_ends, b_ends = (
            _token_end_offsets(token_bytes.take(ids))
            for token_bytes, ids in zip(self._spellings, (a_ids, b_ids))
        )
        ends = np.sort(np.concatenate([a_ends, b_ends]))
        is_shared = np.diff(ends, prepend=0) == 0
        link_ends = ends[~is_shared]
        group_ends = ends[is_shared]
        a_link_ids = a_ids.to_numpy()[np.searchsorted(a_ends, link_ends)]
        b_link_ids = b_ids.to_numpy()[np.searchsorted(b_ends, link_ends)].astype(
            np.int64
        )
        serialized_ids = [
            _join_segments(
                ids.cast(pa.large_string()),
                _nested_span_offsets(token_ends, group_ends),
                ",",
            )
            for ids, token_ends in ((a_ids, a_ends), (b_ids, b_ends))
        ]
        groups = pc.binary_join_element_wise(
            *serialized_ids, pa.scalar("|", pa.large_string())
        )

        word_ends = np.cumsum(pc.binary_length(words).to_numpy() * is_valid)
        ends_by_column = {"n_a": a_ends, "n_b": b_ends, "n_groups": group_ends}
        return {
            "is_misspelt": ~is_valid,
            **{
                name: np.diff(_nested_span_offsets(span_ends, word_ends)).astype(
                    np.int32
                )
                for name, span_ends in ends_by_column.items()
            },
            "pairs": pa.LargeListArray.from_arrays(
                _nested_span_offsets(link_ends, word_ends),
                b_link_ids * self.n_a_ids + a_link_ids,
            ),
            "groups": _join_segments(
                groups, _nested_span_offsets(group_ends, word_ends), ";"
            ),
        }


def _token_end_offsets(tokens: pa.Array) -> np.ndarray:
    return np.cumsum(pc.binary_length(tokens).to_numpy())


def _nested_span_offsets(inner_ends: np.ndarray, outer_ends: np.ndarray) -> np.ndarray:
    """Return list offsets that group the inner spans by the outer span containing them."""
    return np.append(0, np.searchsorted(inner_ends, outer_ends, side="right"))


def _sum_segments(values: pa.Array, offsets: np.ndarray) -> np.ndarray:
    return np.diff(
        lexicon.counts_to_offsets(values.to_numpy(zero_copy_only=False))[offsets]
    )


def _join_segments(
    parts: pa.Array, offsets: np.ndarray | pa.Array, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, parts), pa.scalar(separator, parts.type)
    )
