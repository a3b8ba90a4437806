import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallydesk.llm.jobs import build_training_mix
from tallydesk.llm.mixing import SourceMix
from tallydesk.llm.text import first_words
from tests.llm.samples import (
    to_multiset,
    preserves_colliding_columns,
    prose,
    table,
    with_colliding_columns,
    words,
)

SOURCE_DOC_SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def reference_mix_targets(sizes, weights, total, max_epochs):
    """Compute per-source targets by repeatedly capping at max_epochs and redistributing the excess."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (total - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def test_mix_samples_each_source_in_hash_order_up_to_its_budget(strained):
    rng = random.Random(3)
    sources = ["", "Z", "a", "hot", "wordless", "￿", "😀", None]
    doc_sources = rng.choices(sources, [1, 3, 2, 12, 0, 1, 2, 2], k=300)
    rows = [
        (i, prose(rng.randint(0, 40), i).replace(" of ", "\n\tof "), source)
        for i, source in enumerate(doc_sources)
    ]
    rows += [
        (400, None, "wordless"),
        (401, " ", "a"),
        (None, prose(9), "a"),
        (402, prose(2500), "Z"),
    ]
    docs_df = table(strained, rows, SOURCE_DOC_SCHEMA)

    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words(text))
    targets = reference_mix_targets(
        source_sizes, dict(zip(sources, [3, 1, 2] * 3)), 1.5 * source_sizes.total(), 2
    )
    remaining_budget = {source: int(target + 0.5) for source, target in targets.items()}
    sampled_word_counts = Counter()
    for doc_id, text, source in (
        docs_df.orderBy(F.xxhash64(F.lit(0), "doc_id", "text")).collect() * 2
    ):
        n_words = min(len(words(text)), remaining_budget[source])
        sampled_word_counts[doc_id] += n_words
        remaining_budget[source] -= n_words
    assert not any(remaining_budget.values())

    mix = build_training_mix(with_colliding_columns(docs_df))
    actual = mix.takings().collect()
    assert to_multiset(
        (row.doc_id, row.size, row.source_size, row.taken) for row in actual
    ) == to_multiset(
        (doc_id, len(words(text)), source_sizes[source], sampled_word_counts[doc_id])
        for doc_id, text, source in rows
    )
    assert {row.source: row.target for row in actual} == pytest.approx(targets)

    sampled_rows = mix.documents().collect()
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    assert (
        Counter(row.doc_id for row in sampled_rows for _ in words(row.text))
        == +sampled_word_counts
    )
    assert all(
        row.text and text_by_id[row.doc_id].startswith(row.text) for row in sampled_rows
    )
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(
        sampled_rows
    ) and preserves_colliding_columns(sampled_rows)


def test_duplicate_rows_split_budget_evenly_and_unweighted_sources_get_zero(spark):
    docs_df = table(
        spark,
        [(1, prose(10), "a")] * 4 + [(2, prose(30), "b"), (3, prose(30), "c")],
        SOURCE_DOC_SCHEMA,
    )
    mix = SourceMix(
        docs_df,
        table(spark, [("a", 1.0), ("b", None), ("absent", 5.0)], WEIGHT_SCHEMA),
        share=0.93,
    )
    assert to_multiset(mix.takings().select("doc_id", "taken")) == to_multiset(
        [(1, 23)] * 4 + [(2, 0), (3, 0)]
    )


def test_first_words_preserves_whitespace(spark):
    df = table(
        spark, [(n, "  a\tb \n c\xa0d ") for n in range(1, 5)], "n bigint, text string"
    )
    actual = [
        text for (text,) in df.select(first_words(F.col("text"), F.col("n"))).collect()
    ]
    assert actual == ["  a", "  a\tb", "  a\tb \n c\xa0d", "  a\tb \n c\xa0d"]
