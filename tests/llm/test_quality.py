import base64
import random
from collections import Counter
from string import ascii_lowercase

import zstandard

from tallydesk.llm import jobs
from tallydesk.llm.quality import (
    QualityRules,
    calibrate_rules,
    drop_low_quality,
    fit_bands,
    with_quality,
)
from tests.llm.samples import (
    to_multiset,
    preserves_colliding_columns,
    get_executed_plan,
    prose,
    read_sample_rows,
    table,
    with_colliding_columns,
    words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(doc_id, text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(doc_words) < 50 or 2 * n_repeated > len(doc_words)
    return (
        doc_id,
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def noise(n_words):
    """Generate synthetic text made of random base64 words."""
    rng = random.Random(n_words)
    return " ".join(base64.b64encode(rng.randbytes(6)).decode() for _ in range(n_words))


def listing(n_words):
    """Generate highly repetitive text in which every word is unique."""
    return " ".join(f"catalogue-entry-number-{i}" for i in range(n_words))


def make_spam_text(n_words, seed):
    """Generate synthetic spam by inserting symbols between the words of ordinary prose."""
    return prose(n_words, seed).replace(" ", "$$ ")


def test_base_metrics_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a b",
        "c",
        "a b c",
        "a a a a",
        "x\ny\nx\nx \n\n\n",
        "😀\xa0é\x1c<#>\v|",
    ]
    texts += [prose(49), prose(50), prose(200_000)]
    texts += [f"{prose(25)} {prose(50, 1)} {prose(25)}", f"{prose(26)} ! {prose(26)}"]
    rows = [*enumerate(texts), (None, "a b c"), (None, "a b c")]
    scored_df = with_quality(table(spark, rows).selectExpr("*", "'mine' AS n_words"))
    assert to_multiset(scored_df.select(BASE_COLUMNS)) == to_multiset(
        reference_quality_metrics(*row) for row in rows
    )


def test_compression_bands_reject_low_quality_text_that_passes_base_rules(spark):
    expected_reasons = {
        prose(80): None,
        prose(50_000): None,
        f"{prose(9000)} {noise(250)}": None,
        listing(300): "repetitive",
        noise(300): "incompressible",
        f"{prose(1500)} {noise(700)} {listing(250)}": "odd chunks",
    }
    docs_df = with_colliding_columns(table(spark, list(enumerate(expected_reasons))))
    scored_rows = with_quality(docs_df).collect()
    assert {row.text: row.reason for row in scored_rows} == expected_reasons
    assert not any(
        row.base_failed for row in scored_rows
    ) and preserves_colliding_columns(scored_rows)

    filtered_df = drop_low_quality(docs_df)
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert to_multiset(filtered_df) == to_multiset(docs_df.filter("doc_id < 3"))


def test_filter_decisions_match_reference(spark, sample_dir):
    rules = QualityRules()
    compress = zstandard.ZstdCompressor(write_content_size=False).compress

    def is_in_band(content):
        min_ratio, max_ratio = rules.limits(len(content))
        return min_ratio <= len(compress(content)) / len(content) <= max_ratio

    def passes_quality_filter(text):
        content = text.encode()
        chunks = [
            content[: start + 2048][-2048:] for start in range(0, len(content), 2048)
        ] * (len(content) > 2048)
        within_outlier_limit = 4 * sum(
            not is_in_band(chunk) for chunk in chunks
        ) <= len(chunks)
        return (
            not reference_quality_metrics(0, text)[-1]
            and is_in_band(content)
            and within_outlier_limit
        )

    texts = [text for (text,) in read_sample_rows(sample_dir, "documents", "text")]
    texts += [
        f"{prose(1500)} {make_outlier(n_words)}"
        for make_outlier in (noise, listing)
        for n_words in range(100, 2000, 150)
    ]
    scored_df = with_quality(table(spark, list(enumerate(texts))))
    assert to_multiset(scored_df.select("doc_id", "kept")) == to_multiset(
        enumerate(map(passes_quality_filter, texts))
    )


def test_multibyte_scripts_are_filtered_like_latin_text(spark, sample_dir):
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    quality_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    rules = calibrate_rules(table(spark, documents))
    rejection_counts = []
    for first_letter in "aаक":
        char_map = {
            ord(letter): ord(first_letter) + offset
            for offset, letter in enumerate(ascii_lowercase)
        }
        docs_df = table(
            spark,
            [
                (doc_id, text.translate(char_map))
                for doc_id, text in documents
                if doc_id in quality_labels
            ],
        )
        rejected_by_bands = (
            with_quality(docs_df, rules=rules)
            .filter("NOT kept AND NOT base_failed")
            .collect()
        )
        rejection_counts.append(
            Counter(quality_labels[row.doc_id] for row in rejected_by_bands)
        )
    assert all(
        counts[1] == 0 and counts[0] >= rejection_counts[0][0] - 1 > 10
        for counts in rejection_counts
    )


def test_fitted_bands_accept_only_in_distribution_text(spark):
    rules = QualityRules(
        bands=fit_bands(table(spark, [(n, noise(n)) for n in range(60, 900, 7)]))
    )
    holdout_df = table(spark, [(1, noise(333)), (2, prose(333))])
    assert [
        row.doc_id for row in drop_low_quality(holdout_df, rules=rules).collect()
    ] == [1]


def test_calibration_detects_outliers_despite_many_duplicates(spark):
    clean_texts = [prose(n, n) for n in range(200, 1400, 4)]
    spam_texts = [make_spam_text(n, n) for n in range(400, 900, 50)]
    # Without deduplication, these hard-to-compress copies would raise the threshold above most clean texts.
    original = f"{prose(520)} {noise(110)}"
    duplicates = [original] * 300 + [f"{original} {i}" for i in range(300)]
    docs_df = with_colliding_columns(
        table(
            spark,
            [
                (None, text)
                for text in [*clean_texts, *spam_texts, *duplicates, None, "", "a"]
            ],
        )
    )

    def get_retained_texts(rules):
        return {
            row.text for row in drop_low_quality(docs_df, rules=rules).collect()
        } - set(duplicates)

    assert get_retained_texts(QualityRules()) == {*clean_texts, *spam_texts}
    assert get_retained_texts(rules := calibrate_rules(docs_df)) == set(clean_texts)
    assert calibrate_rules(docs_df.repartition(5)) == rules


def test_calibration_without_prose_returns_default_rules(spark):
    rows = [(1, None), (2, ""), *[(n, noise(n)) for n in range(200, 400)]]
    assert (
        calibrate_rules(table(spark, rows))
        == calibrate_rules(table(spark, []))
        == QualityRules()
    )


def test_job_matches_reference_metrics_and_keeps_documents_labelled_good(
    spark, sample_dir
):
    scored_rows = jobs.judge_quality(spark, str(sample_dir)).collect()
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(
        [row[name] for name in BASE_COLUMNS] for row in scored_rows
    ) == to_multiset(reference_quality_metrics(*row) for row in documents)
    quality_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    assert all(
        row.kept != row.base_failed
        for row in scored_rows
        if row.base_failed or quality_labels.get(row.doc_id)
    )
    long_low_quality_rows = [
        row
        for row in scored_rows
        if quality_labels.get(row.doc_id) == 0
        and not row.base_failed
        and row.n_chunks > 1
    ]
    assert (
        sum(row.kept for row in long_low_quality_rows) < len(long_low_quality_rows) / 4
    )
