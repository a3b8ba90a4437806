from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallydesk.llm import jobs
from tallydesk.llm.chat import format_conversations, audit_conversations
from tallydesk.llm.frames import stored
from tests.llm.samples import (
    preserves_colliding_columns,
    prose,
    table,
    with_colliding_columns,
    words,
)
from tests.llm.test_packing import read_tokenizer_file

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def format_no_conversations(spark, data_dir):
    return audit_conversations(
        format_conversations(
            table(spark, [], "conv_id bigint, turn bigint, role string, text string")
        )
    )


def test_each_stage_applies_its_transformation(spark):
    footer = prose(15, "footer")
    texts = {i: f"{prose(120, i)}\n{footer}" for i in range(12)}
    texts |= {
        20: None,
        21: "too short",
        22: "again and again " * 40,
        30: prose(900, "copied"),
        None: prose(70, "x"),
    }
    texts |= {31: texts[30].replace(" the ", "  THE "), 40: prose(6000, "long")}
    rows = [
        (i, text, None, ("a", "b", None)[(i or 0) % 3], text and len(text))
        for i, text in texts.items()
    ]
    docs_df = with_colliding_columns(table(spark, [*rows, rows[0]], DOCUMENT_SCHEMA))

    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = stored(stage(spark, docs_df, ""))
        results.append(docs_df.collect())
        if len(results) < len(corpus_pipeline.STAGES):
            assert docs_df.dtypes == input_dtypes and preserves_colliding_columns(
                results[-1]
            )
            assert all(row.n_chars == len(row.text) for row in results[-1])
    filtered, line_deduped, doc_deduped, mixed, packed = results

    assert set(texts) - {row.doc_id for row in filtered} == {20, 21, 22}
    assert len(line_deduped) == len(filtered) and [
        row.doc_id for row in line_deduped if footer in row.text
    ] == [11]
    assert Counter(row.doc_id for row in line_deduped) - Counter(
        row.doc_id for row in doc_deduped
    ) == Counter([0, 31])
    n_words_before, n_words_after = (
        sum(len(words(row.text)) for row in result) for result in (doc_deduped, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, abs=2)
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    assert Counter(
        (row.doc_id, token_id)
        for row in packed
        for token_id in np.frombuffer(row.ids, "<u4").tolist()
    ) == Counter(
        (row.doc_id, token_id)
        for row in mixed
        for token_id in [*tokenizer.encode(row.text).ids, 2]
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    page_schema = "page_id bigint, url string, html string"
    embedding_schema = "vec_id bigint, embedding array<float>"
    for name, schema in (
        ("documents", DOCUMENT_SCHEMA),
        ("pages", page_schema),
        ("embeddings", embedding_schema),
    ):
        table(spark, [], schema).write.parquet(str(data_dir / f"{name}.parquet"))
    return data_dir


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        format_no_conversations,
        *(getattr(jobs, name) for name in jobs.__all__),
    ],
)
def test_jobs_return_empty_results_for_empty_tables(
    spark, empty_dir, concurrently, request, job
):
    def assert_empty_result(job):
        assert job(spark, str(empty_dir)).collect() == []

    concurrently(request, assert_empty_result)
