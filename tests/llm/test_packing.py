import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallydesk.llm import jobs
from tallydesk.llm.packing import best_two_fit, pack_pieces, assemble_sequences
from tallydesk.llm.tokens import DEFAULT_TOKENIZER, CachingEncoder, tokenize_into_pieces
from tests.llm.samples import (
    to_multiset,
    preserves_colliding_columns,
    prose,
    read_sample_rows,
    table,
    with_colliding_columns,
)

FRAGMENTS = [
    *" \n\t\x85\xa0 　\x1c\0aZé1.'😀語£…",
    "  ",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
        "".join
    ),
    min_size=1,
)


def read_tokenizer_file(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_pieces(rows):
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        end_offsets = range(len(token_ids), 0, -1024)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def reference_packing(lengths, capacity):
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        if len(current_bin) > 1:
            candidates = sorted([*unpacked, current_bin[-1]])
            pairs = [
                pair
                for pair in combinations(candidates, 2)
                if current_bin[-1] < sum(pair) <= capacity - sum(current_bin[:-1])
            ]
            if pairs:
                current_bin[-1:] = best_pair = max(
                    pairs, key=lambda pair: (sum(pair), pair)
                )
                unpacked = sorted(
                    (Counter(candidates) - Counter(best_pair)).elements(), reverse=True
                )
        yield sorted(current_bin)


def validate_and_get_lengths(rows):
    """Assert that each sequence's pieces are contiguous from offset 0 and return the sequence lengths."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    return [end_offsets[sequence_id] for sequence_id in range(len(end_offsets))]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer_ids(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    encoder = CachingEncoder(read_tokenizer_file(name))

    @settings(deadline=None, database=None, max_examples=200)
    @given(TEXTS)
    def assert_ids_match(texts):
        actual = [
            text_ids
            for ids, counts in encoder.encode(pa.array(texts))
            for text_ids in np.split(ids, counts.cumsum()[:-1])
        ]
        assert list(map(list, actual)) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def test_replaces_shortest_piece_with_better_fitting_pair():
    assert [
        sorted(pattern.pieces.elements())
        for pattern in best_two_fit({6: 1, 3: 1, 2: 2}, 10)
    ] == [[2, 2, 6], [3]]


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9)))
def test_histogram_packing_matches_per_piece_reference(length_counts):
    actual = [
        sorted(pieces.elements())
        for pieces, n in best_two_fit(length_counts, 24)
        for _ in range(n)
    ]
    assert actual == list(reference_packing(Counter(length_counts).elements(), 24))


def test_edge_case_documents_round_trip_through_packed_sequences(strained):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 1023),
        (4, " a" * 1024),
        (5, " a" * 2047),
        (6, prose(20_000)),
    ]
    rows += (
        [(None, prose(30))] * 3
        + [(7, prose(200))] * 2
        + [(10 + i, prose(i, i)) for i in range(300)]
    )
    packed_df = pack_pieces(
        with_colliding_columns(
            tokenize_into_pieces(with_colliding_columns(table(strained, rows)))
        )
    )
    actual = packed_df.collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(reference_pieces(rows))
    assert all(
        0 < length <= 1024 for length in validate_and_get_lengths(actual)
    ) and preserves_colliding_columns(actual)

    ids_by_sequence = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_pieces_with_skewed_key_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(None, 0, 5, "mine")] * 1900 + [(i, 0, 5, "mine") for i in range(100)]
    packed_df = pack_pieces(
        table(session, rows, "doc_id bigint, piece int, length int, _metadata string"),
        10,
    )
    actual = packed_df.withColumn("task", F.spark_partition_id()).collect()
    assert (
        to_multiset(row[:4] for row in actual) == to_multiset(rows)
        and validate_and_get_lengths(actual) == [10] * 1000
    )
    assert max(Counter(row.task for row in actual).values()) < 700


@pytest.mark.parametrize("length", [None, 11])
def test_raises_on_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(
            table(spark, [(1, 0, length)], "doc_id bigint, piece int, length int"), 10
        )


def test_job_packs_sample_with_high_efficiency(spark, data_root):
    actual = jobs.pack_documents(spark, str(data_root / "sf0.001")).collect()
    expected = reference_pieces(
        read_sample_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    )
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    lengths = validate_and_get_lengths(actual)
    assert max(lengths) == 1024 and sum(lengths) > 0.96 * 1024 * len(lengths)
