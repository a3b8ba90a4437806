import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallydesk.llm import lexicon, pair_runs
from tallydesk.llm.alignment import (
    DEFAULT_BYTE_TOKENIZER,
    DEFAULT_PIECE_MODEL,
    Alignment,
    SpillConfig,
)
from tallydesk.llm.jobs import align_tokenizers
from tallydesk.llm.token_links import TokenLinker
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    prose,
    read_sample_rows,
    table,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def files():
    return [
        lexicon.read_tokenizer_file(None, name)
        for name in (DEFAULT_BYTE_TOKENIZER, DEFAULT_PIECE_MODEL)
    ]


@pytest.fixture(scope="module")
def align(files):
    """Return a reference aligner that computes a full text's token counts, groups and links byte by byte."""
    a = lexicon.load_tokenizer(files[0])
    b = SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True

    def get_piece_bytes(token_id):
        piece = b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        b_ids = b.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return 0, 0, [], []
        a_ids = a.encode(f" {text}", add_special_tokens=False).ids
        a_index_by_byte = [
            index
            for index, token_id in enumerate(a_ids)
            for _ in a.id_to_token(token_id)
        ]
        b_index_by_byte = [
            index
            for index, token_id in enumerate(b_ids)
            for _ in get_piece_bytes(token_id)
        ]
        links = sorted(set(zip(a_index_by_byte, b_index_by_byte, strict=True)))
        groups = []
        for i, j in links:
            if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
                groups.append(({}, {}))
            groups[-1][0][i], groups[-1][1][j] = str(a_ids[i]), str(b_ids[j])
        serialized_groups = [
            "|".join(",".join(side.values()) for side in group) for group in groups
        ]
        return (
            len(a_ids),
            len(b_ids),
            serialized_groups,
            [(a_ids[i], b_ids[j]) for i, j in links],
        )

    return align_text


def reference_alignment(align, rows):
    aligned = [(doc_id, *align(text)) for doc_id, text in rows]
    counts = Counter(link for *_, links in aligned for link in links)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    best = {pair for pair, count in counts.items() if count == max_counts[pair[1]]}
    documents = [
        (
            *fields,
            len(groups),
            len(links),
            sum(x in best for x in links),
            sum(map(counts.get, links)),
            ";".join(groups),
        )
        for *fields, groups, links in aligned
    ]
    return documents, [(*pair, count, pair in best) for pair, count in counts.items()]


@pytest.mark.parametrize("by_word", [True, False])
def test_linker_matches_full_text_reference(files, align, by_word):
    linker = TokenLinker(*files)
    assert linker.works_by_word
    linker.works_by_word = by_word

    @settings(max_examples=400, deadline=None)
    @given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5))
    def check(texts):
        actual = linker.link(pa.array(["left out", *texts]).slice(1))
        expected = list(map(align, texts))
        summaries = [
            (n_a, n_b, len(groups), len(links), ";".join(groups))
            for n_a, n_b, groups, links in expected
        ]
        assert list(zip(*actual[:4], actual.groups.to_pylist())) == summaries
        assert actual.pairs.tolist() == [
            b * linker.n_a_ids + a for *_, links in expected for a, b in links
        ]

    check()


@given(
    st.lists(
        st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300), max_size=9),
        max_size=3,
    )
)
def test_column_compression_round_trips(columns):
    compressed = pair_runs.compress_columns(
        *[np.array(column, np.int64) for column in columns]
    )
    assert [
        column.tolist() for column in pair_runs.decompress_columns(compressed)
    ] == columns


@given(
    st.lists(st.lists(st.integers(0, 39), min_size=1), min_size=1, max_size=12),
    st.integers(2, 5),
)
def test_runs_partition_by_b_id_and_merge_to_same_counts_at_any_fan_in(blocks, fan_in):
    runs = [
        run
        for pairs in blocks
        for run in pair_runs.spill_runs(np.array(pairs), np.array([len(pairs)]), 5, 2)
    ]
    actual = {}
    for digit in {run.digit for run in runs}:
        merged = pair_runs.merge_tallies(
            [run.tallies for run in runs if run.digit == digit], fan_in
        )
        pairs, counts, _ = pair_runs.PairCounts.from_tallies(merged, 5)
        assert set(pairs // 5 % 4) == {digit} and (np.diff(pairs) > 0).all()
        actual |= dict(zip(pairs.tolist(), counts.tolist()))
    assert actual == Counter(sum(blocks, []))


def test_align_tokenizers_matches_reference_on_sample_documents(
    spark, sample_dir, align
):
    documents, _ = reference_alignment(
        align, read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (*fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *fields, groups in documents
    ]
    assert to_multiset(align_tokenizers(spark, str(sample_dir))) == Counter(expected)


@pytest.mark.parametrize(
    "spilling",
    [
        SpillConfig(),
        SpillConfig(block_bytes=200, radix_bits=1, lane_bytes=1500, fan_in=3),
    ],
)
def test_edge_cases_and_token_skew_match_reference_with_multilevel_partitioning(
    strained, align, spilling
):
    rows = [
        (1, None),
        (2, ""),
        (3, "a ▁ b"),
        (None, "<s> <|endoftext|> 雲 🙂"),
        (5, " "),
        (6, "ab" * 20_000),
    ]
    rows += [
        (7, prose(5_000)),
        *[(8, "the same " * 20)] * 30,
        *[(n, prose(30, n)) for n in range(9, 40)],
    ]
    alignment = Alignment(
        with_colliding_columns(table(strained, rows)), spilling=spilling
    )
    documents, pairs = reference_alignment(align, rows)
    assert to_multiset(alignment.documents()) == Counter(documents) and to_multiset(
        alignment.pairs()
    ) == Counter(pairs)
    assert max(Counter(b_id for _, b_id, _, is_best in pairs if is_best).values()) > 1
    assert (
        len(alignment._spans) == 1
        if spilling == SpillConfig()
        else len(alignment._spans) >= 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_tokens_has_no_pairs(spark, rows):
    alignment = Alignment(table(spark, rows))
    assert to_multiset(alignment.documents()) == Counter(
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    )
    assert alignment.pairs().isEmpty()
