import json
import pickle
import zlib
from collections import Counter
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm import lexicon
from tallydesk.llm.jobs import export_token_ids
from tallydesk.llm.token_files import read_token_files, write_token_files
from tallydesk.llm.token_format import TokenDataset
from tallydesk.llm.token_ids import (
    DEFAULT_TOKENIZER,
    TokenIdEncoder,
    WordEncoder,
    works_by_word,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    prose,
    read_sample_rows,
    table,
    with_colliding_columns,
)

SMALL_SIZE_OPTIONS = {
    "sequence_length": 8,
    "sequences_per_batch": 3,
    "text_bytes_per_file": 100,
}


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = lexicon.load_tokenizer(
        lexicon.read_tokenizer_file(None, DEFAULT_TOKENIZER)
    )
    return lambda text, end_id=2: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def read_token_ids(spark, path):
    rows = sorted(
        read_token_files(spark, str(path)).collect(), key=lambda row: row.start
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@pytest.mark.parametrize(
    ("name", "by_word"), [(DEFAULT_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_word_encoder_matches_tokenizer_ids(name, by_word):
    tokenizer_json = lexicon.read_tokenizer_file(None, name)
    tokenizer = lexicon.load_tokenizer(tokenizer_json)
    encoder = WordEncoder(tokenizer_json)
    assert works_by_word(json.loads(tokenizer_json)) == by_word

    @settings(max_examples=300, deadline=None)
    @given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5))
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(["left out", *texts]).slice(1))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == lexicon.plain_ids(tokenizer, texts)

    assert_ids_match()


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_features(words):
        cache_misses.extend(words.to_pylist())
        return {"length": pa.array(map(len, words.to_pylist()), pa.int64())}

    cache = lexicon.WordCache(compute_features, max_bytes=100)
    for words in (["a", "bb", "a"], ["bb", "ccc"], ["d" * 99, "a"], ["a", "bb"]):
        assert cache.look_up(pa.array(words, pa.large_string()))[
            "length"
        ].to_pylist() == list(map(len, words))
    assert cache_misses == ["a", "bb", "ccc", "d" * 99, "bb"]


def test_rebatch_applies_byte_and_row_limits_across_input_batches():
    text_batches = ["aa"], [], ["bbb", *[""] * 4, "c" * 9, "d"]
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in text_batches
    ]
    rebatched = [
        batch["text"].to_pylist()
        for batch in lexicon.rebatch_by_text_size(batches, 4, 3)
    ]
    assert rebatched == [["aa", "bbb"], ["", "", ""], ["", "c" * 9], ["d"]]


def test_export_returns_offsets_and_checksums_for_sample_documents(
    spark, sample_dir, ids_of
):
    docs = sorted(
        (doc_id, ids_of(text))
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    starts = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (i, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (i, ids), start in zip(docs, starts)
    ]
    assert to_multiset(export_token_ids(spark, str(sample_dir))) == Counter(expected)


def test_edge_case_rows_round_trip_in_order_as_standard_arrow_files(
    strained, tmp_path, ids_of
):
    rows = [
        (7, None),
        (-(2**63), ""),
        (2**63 - 1, "a#! b"),
        (None, "no id"),
        (3, prose(3000)),
        (-1, "x " * 95),
    ]
    rows += [(5, "b"), (5, "a"), *[(4, "the same row")] * 60]
    assert 2 in ids_of("a#! b")[:-1]
    layout = write_token_files(
        with_colliding_columns(table(strained, rows)),
        str(tmp_path),
        **SMALL_SIZE_OPTIONS,
    )
    documents = read_token_ids(strained, tmp_path)
    assert [doc_id for doc_id, _ in documents] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
    ]
    assert sorted(documents, key=repr) == sorted(
        ((i, ids_of(text)) for i, text in rows), key=repr
    )

    token_stream = iter([token for _, ids in documents for token in ids])
    files = [
        pa.ipc.open_file(path).read_all() for path in sorted(tmp_path.glob("*.arrow"))
    ]
    assert (
        sum(
            4 in file["documents"].combine_chunks().values.field("doc_id").to_pylist()
            for file in files
        )
        > 5
    )
    for file, n_tokens in zip(files, layout.tokens_by_file, strict=True):
        padding = -n_tokens % 8
        assert file.schema.field("input_ids").type == pa.list_(pa.uint16(), 8)
        assert sum(file["input_ids"].to_pylist(), []) == [
            *islice(token_stream, n_tokens),
            *[0] * padding,
        ]
        assert (
            sum(file["attention_mask"].to_pylist(), [])
            == [True] * n_tokens + [False] * padding
        )


def test_output_is_independent_of_partitioning_and_respects_max_files(
    strained, tmp_path
):
    rows = [(n // 2, prose(n, n)) for n in range(50)]
    for name, docs_df in {
        "one": table(strained, rows),
        "other": table(strained, rows[::-1]).repartition(5),
    }.items():
        assert (
            len(
                write_token_files(
                    docs_df, str(tmp_path / name), **SMALL_SIZE_OPTIONS, max_files=7
                ).tokens_by_file
            )
            == 7
        )
    first, second = (
        {path.name: path.read_bytes() for path in out_dir.iterdir()}
        for out_dir in tmp_path.iterdir()
    )
    assert first == second


def test_random_access_to_sequences_is_zero_copy(spark, tmp_path, ids_of):
    texts = [prose(200, seed) for seed in range(3)]
    write_token_files(
        table(spark, list(enumerate(texts))), str(tmp_path), **SMALL_SIZE_OPTIONS
    )
    expected = [
        ids[start : start + 8]
        for ids in map(ids_of, texts)
        for start in range(0, len(ids), 8)
    ]
    dataset = TokenDataset(str(tmp_path))
    allocated_before = pa.total_allocated_bytes()
    sequences = {
        index: dataset[index]
        for index in np.random.default_rng(0).permutation(len(dataset))
    }
    assert pa.total_allocated_bytes() <= allocated_before
    for index, (ids, mask, _) in sequences.items():
        assert not ids.flags.owndata and ids[np.array(mask)].tolist() == expected[index]
    assert [seq.documents for seq in dataset if seq.documents] == [
        [{"doc_id": n, "offset": 0}] for n in range(3)
    ]
    assert len(dataset) == len(expected)


def test_round_trips_batch_aligned_documents_and_ids_over_16_bits(
    spark, tmp_path, ids_of
):
    docs_df = table(spark, [(n, "x " * 23) for n in range(6)])
    write_token_files(
        docs_df,
        str(tmp_path),
        token_ids=TokenIdEncoder(end_id=70_000),
        **SMALL_SIZE_OPTIONS,
    )
    assert read_token_ids(spark, tmp_path) == [
        (n, ids_of("x " * 23, 70_000)) for n in range(6)
    ]


def test_empty_input_writes_valid_dataset_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path))
    assert (
        read_token_ids(spark, tmp_path) == [] and len(TokenDataset(str(tmp_path))) == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), str(tmp_path))


def test_open_dataset_is_picklable_for_data_loader_workers(spark, tmp_path):
    docs_df = spark.range(9).selectExpr(
        "id AS doc_id", "repeat('one more word ', id) AS text"
    )
    write_token_files(docs_df, str(tmp_path), **SMALL_SIZE_OPTIONS)
    dataset = TokenDataset(str(tmp_path))
    sequences = [(seq.input_ids.tolist(), seq.documents) for seq in dataset]
    unpickled = pickle.loads(pickle.dumps(dataset))
    assert len(dataset.layout.tokens_by_file) > 1
    assert [(seq.input_ids.tolist(), seq.documents) for seq in unpickled] == sequences
