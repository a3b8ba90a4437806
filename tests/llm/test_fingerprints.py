import random
from collections import Counter
from itertools import combinations, cycle, islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.accumulators import AddingAccumulatorParam

from tallydesk.llm.edit_distance import OVER_LIMIT, TextBuffer, bounded_levenshtein
from tallydesk.llm.edit_embedding import EditEmbedding
from tallydesk.llm.fingerprints import (
    compare_fingerprints,
    fingerprint,
    likeness,
    cluster_near_duplicates,
)
from tests.llm.samples import (
    to_multiset,
    label_connected_components,
    prose,
    table,
    with_colliding_columns,
)

EMBEDDING = EditEmbedding()


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def add_typos(text, n_edits, seed):
    """Add `n_edits` synthetic typos to the text: random insertions, deletions or substitutions."""
    rng = random.Random(seed)
    for _ in range(n_edits):
        position, (inserted, n_removed) = rng.randrange(len(text)), rng.choice(
            [("#", 0), ("", 1), ("#", 1)]
        )
        text = text[:position] + inserted + text[position + n_removed :]
    return text


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abé😀", max_size=14), st.text("abé😀", max_size=14), st.integers(0, 14))
def test_bounded_levenshtein_matches_reference(a, b, limit):
    distance = levenshtein(a, b)
    assert bounded_levenshtein(a, b, limit) == (distance if distance <= limit else None)


@settings(deadline=None, database=None, max_examples=100)
@given(
    st.lists(st.text("ab\0😀", max_size=24), min_size=1, max_size=6),
    st.integers(0, 2**32),
)
def test_batched_distances_match_pairwise_reference(texts, seed):
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    limits = np.random.default_rng(seed).integers(0, 16, len(left))
    exact = np.array([levenshtein(texts[a], texts[b]) for a, b in zip(left, right)])
    assert (
        TextBuffer(texts).distances(left, right, limits).tolist()
        == np.where(exact <= limits, exact, OVER_LIMIT).tolist()
    )


def test_bounded_levenshtein_is_exact_at_limit_for_longer_texts():
    for seed in range(12):
        text = prose(50, seed)
        distance = levenshtein(text, edited := add_typos(text, 1 + seed, seed))
        assert bounded_levenshtein(text, edited, distance) == distance
        assert bounded_levenshtein(text, edited, distance - 1) is None


def test_vectorized_walks_match_sequential_reference():
    texts = ["", "a", "😀é\0", prose(3), prose(200)]
    for text, actual in zip(texts, EMBEDDING.fingerprints(texts)):
        for walk in range(EMBEDDING.n_walks):
            position, emitted = 0, []
            for move in islice(EMBEDDING._moves(), 3 * len(text) + 60):
                emitted.append(
                    EMBEDDING._alphabet[ord(text[position]) % 65536, walk]
                    if position < len(text)
                    else 0
                )
                position += bool(move[emitted[-1]])
            steps = EMBEDDING._sampled_steps[:, walk]
            expected = [
                emitted[step] for step in steps if step < len(emitted) and emitted[step]
            ]
            assert [symbol for symbol in actual.samples[:, walk] if symbol] == expected
            assert actual.n_steps[walk] == emitted.index(0)


@pytest.mark.parametrize("percent", [5, 1])
def test_replacing_suffix_changes_fingerprint_of_long_text(percent):
    text, other = prose(8000, 1), prose(8000, 2)
    lengths = range(10_000, 30_000, 500)
    originals = EMBEDDING.fingerprints([text[:n] for n in lengths])
    changed = EMBEDDING.fingerprints(
        [(text[: n - n * percent // 100] + other)[:n] for n in lengths]
    )
    for original_fp, changed_fp in zip(map(str, originals), map(str, changed)):
        assert original_fp != changed_fp
        assert (
            0.85
            < EMBEDDING.likeness(
                EMBEDDING.parse(original_fp), EMBEDDING.parse(changed_fp)
            )
            < 1
        )


def test_similarity_is_fraction_of_steps_with_matching_samples():
    def compute_reference_similarity(left, right):
        matches = []
        for walk, sampled_steps in enumerate(EMBEDDING._sampled_steps.T):
            a, b = (
                [symbol for symbol in fp.samples[:, walk] if symbol]
                for fp in (left, right)
            )
            for step in range(max(left.n_steps[walk], right.n_steps[walk])):
                segment = np.count_nonzero(EMBEDDING._edges <= step) - 1
                if step > sampled_steps[max(len(a), len(b)) - 1]:
                    matches.append(left.n_steps[walk] == right.n_steps[walk])
                else:
                    matches.append(a[segment : segment + 1] == b[segment : segment + 1])
        return np.mean(matches)

    texts = [
        "",
        "a",
        prose(60),
        add_typos(prose(60), 3, 0),
        prose(60)[:200],
        prose(70, 1),
    ]
    for left, right in combinations(EMBEDDING.fingerprints(texts), 2):
        assert EMBEDDING.likeness(left, right) == pytest.approx(
            compute_reference_similarity(left, right), abs=1e-12
        )


def test_similarity_decreases_with_edits_across_entire_long_text():
    text, other = prose(30_000, 1), prose(30_000, 2)
    offsets = [len(text) * tenths // 10 for tenths in (10, 8, 5, 2, 0)]
    fingerprints = EMBEDDING.fingerprints(
        [text[:offset] + other[offset : len(text)] for offset in offsets]
    )
    similarities = [EMBEDDING.likeness(fingerprints[0], fp) for fp in fingerprints]
    assert similarities[0] == 1 and np.allclose(
        similarities[1:], [0.8, 0.55, 0.3, 0.12], atol=0.13
    )
    assert len(str(fingerprints[0])) < 1300


def test_bands_match_most_near_duplicates_and_no_unrelated_texts():
    texts = [prose(300, seed) for seed in range(100)]
    band_sets = [set(EMBEDDING.bands(fp)) for fp in EMBEDDING.fingerprints(texts)]
    copy_fps = EMBEDDING.fingerprints(
        [add_typos(text, 4, seed) for seed, text in enumerate(texts)]
    )
    assert (
        sum(
            not bands.isdisjoint(EMBEDDING.bands(fp))
            for bands, fp in zip(band_sets, copy_fps)
        )
        >= 95
    )
    assert all(a.isdisjoint(b) for a, b in combinations(band_sets, 2))


def make_max_edit_copies(text, seed):
    """Return synthetic near-duplicates with the maximum allowed number of edits, keyed by edit pattern."""
    n_edits = int(EMBEDDING.max_edit_share * len(text))
    chars = list(text)
    for edit in range(n_edits):
        chars[(2 * edit + 1) * len(text) // (2 * n_edits)] = "#"
    return {
        "scattered": add_typos(text, n_edits, seed),
        "evenly spaced": "".join(chars),
        "new beginning": prose(n_edits, "beginning")[:n_edits] + text,
        "lost beginning": text[n_edits:],
    }


@pytest.mark.parametrize("n_chars", [34, 300, 3000, 30_000])
@pytest.mark.parametrize("n_words", [8, 8000], ids=["repetitive", "prose"])
def test_band_recall_is_at_least_90_percent_at_edit_limit(n_chars, n_words):
    texts = [
        "".join(islice(cycle(prose(min(n_words, n_chars), seed)), n_chars))
        for seed in range(40)
    ]
    band_sets = [set(EMBEDDING.bands(fp)) for fp in EMBEDDING.fingerprints(texts)]
    copies = [make_max_edit_copies(text, seed) for seed, text in enumerate(texts)]
    for pattern in copies[0]:
        copy_fps = EMBEDDING.fingerprints([variants[pattern] for variants in copies])
        assert (
            sum(
                not bands.isdisjoint(EMBEDDING.bands(fp))
                for bands, fp in zip(band_sets, copy_fps)
            )
            >= 36
        ), pattern


def test_long_copies_at_edit_limit_are_verified_and_clustered_with_originals(spark):
    texts = [prose(2000, seed) for seed in range(8)]
    pairs = [
        (text, [*make_max_edit_copies(text, i).values()][i % 4])
        for i, text in enumerate(texts)
    ]
    actual = (
        table(spark, pairs, "a string, b string")
        .select(compare_fingerprints("a", "b")[1]["distance"])
        .collect()
    )
    assert all(distance for (distance,) in actual)
    clusters_df = cluster_near_duplicates(
        table(spark, [*enumerate(text for pair in pairs for text in pair)])
    )
    assert to_multiset(clusters_df) == to_multiset((i, i - i % 2) for i in range(16))


def test_compares_identical_near_duplicate_unrelated_and_null_texts(spark):
    text = prose(200)
    rows = [
        (1, text, text),
        (2, text, text + "!!"),
        (3, text, prose(200, 9)),
        (4, None, ""),
        (5, "x", None),
    ]
    pairs_df = table(spark, rows, "id bigint, a string, b string")
    actual = pairs_df.select(
        compare_fingerprints("a", "b")[1], likeness(fingerprint("a"), fingerprint("b"))
    ).collect()
    assert [
        (comparison.shares_band, comparison.distance) for comparison, _ in actual
    ] == [
        (True, 0),
        (True, 2),
        (False, None),
        (True, 0),
        (False, None),
    ]
    assert [round(comparison.likeness) for comparison, _ in actual] == [1, 1, 0, 1, 0]
    assert all(comparison.likeness == similarity for comparison, similarity in actual)


def test_clusters_match_brute_force_verification_of_candidate_pairs(spark):
    near_duplicates = [add_typos(prose(150), 2, seed) for seed in range(40)]
    # These share bands with `near_duplicates` but fail verification, and are near-duplicates only of each other.
    false_positives = [
        prose(150)[:-45] + prose(20, i // 2)[:45] + "." * (i % 2) for i in range(4)
    ]
    texts = [
        *false_positives,
        *near_duplicates,
        *[prose(80, "copied")] * 5,
        *(prose(150, i + 1) for i in range(8)),
        None,
        "",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, near_duplicates[0])]

    distinct_texts = sorted({text or "" for text in texts})
    bands = dict(
        zip(
            distinct_texts,
            (set(EMBEDDING.bands(fp)) for fp in EMBEDDING.fingerprints(distinct_texts)),
        )
    )
    candidates = [
        (a, b) for a, b in combinations(distinct_texts, 2) if bands[a] & bands[b]
    ]
    edges = [
        pair for pair in candidates if EMBEDDING.verified_distance(*pair) is not None
    ]
    assert len(edges) < len(candidates)
    labels = label_connected_components(distinct_texts, edges)
    min_ids = {labels[text or ""]: i for i, text in reversed([*enumerate(texts)])}

    clusters_df = cluster_near_duplicates(with_colliding_columns(table(spark, rows)))
    assert to_multiset(clusters_df) == to_multiset(
        (i, min_ids[labels[text or ""]]) for i, text in rows
    )


def cluster_and_count_comparisons(spark, texts, **options):
    """Return the cluster of each document ID and the number of times each pair of texts was verified."""
    comparisons = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )

    class CountingEmbedding(EditEmbedding):
        def are_near(self, buffer, left, right):
            keys = [
                buffer._symbols[start : start + n].tobytes()
                for start, n in zip(buffer._starts, buffer.lengths)
            ]
            comparisons.add(
                Counter(frozenset([keys[a], keys[b]]) for a, b in zip(left, right))
            )
            return super().are_near(buffer, left, right)

    clusters_df = cluster_near_duplicates(
        table(spark, [*enumerate(texts)]), embedding=CountingEmbedding(), **options
    )
    return dict(clusters_df.collect()), comparisons.value


def test_tiling_with_small_blocks_preserves_clusters_and_verifies_pairs_at_most_once(
    strained,
):
    template = prose(120)
    templated_texts = [template + prose(20, f"letter {i}")[:70] for i in range(30)]
    edited_texts = [
        add_typos(text, 5, seed) for seed, text in enumerate(templated_texts[:12])
    ]
    near_duplicates = [add_typos(templated_texts[0], 2, seed) for seed in range(25)]
    # Only adjacent texts in this chain are near-duplicates.
    chain = [templated_texts[-1][: -15 * n] + "#" * 15 * n for n in range(1, 7)]
    texts = list(
        dict.fromkeys([*templated_texts, *edited_texts, *near_duplicates, *chain])
    )

    bands = [set(EMBEDDING.bands(fp)) for fp in EMBEDDING.fingerprints(texts)]
    candidates = [
        (a, b) for a, b in combinations(range(len(texts)), 2) if bands[a] & bands[b]
    ]
    is_near = EMBEDDING.are_near(TextBuffer(texts), *np.array(candidates).T)
    labels = label_connected_components(
        range(len(texts)), [pair for pair, near in zip(candidates, is_near) if near]
    )
    min_ids = {labels[i]: i for i in reversed(range(len(texts)))}

    clusters, comparisons = cluster_and_count_comparisons(
        strained, texts, block_bytes=6000
    )
    assert clusters == {i: min_ids[labels[i]] for i in range(len(texts))} and len(
        min_ids
    ) == len(templated_texts)
    assert set(comparisons.values()) == {1} and len(comparisons) <= len(candidates)


def test_large_near_duplicate_cluster_needs_about_one_comparison_per_text(spark):
    near_duplicates = [add_typos(prose(150), 3, seed) for seed in range(400)]
    clusters, comparisons = cluster_and_count_comparisons(spark, near_duplicates)
    assert set(clusters.values()) == {0} and comparisons.total() < 1.2 * len(
        near_duplicates
    )
