import random
from itertools import combinations

import pytest
import xxhash

from tallydesk.llm import jobs
from tallydesk.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    build_ring_chains,
)
from tests.llm.samples import (
    ascii_lower,
    to_multiset,
    label_connected_components,
    preserves_colliding_columns,
    prose,
    table,
    with_colliding_columns,
    words,
)

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    doc_words = words(ascii_lower(text or ""))
    shingles = (
        [doc_words[i : i + 3] for i in range(max(len(doc_words) - 2, 1))]
        if doc_words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def groups(labels):
    return {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_ring_chains_have_no_false_negatives_within_hamming_distance(distance):
    rings = build_ring_chains(0, distance)
    for bits in combinations(range(64), distance):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            all(
                (diff_mask & mask).bit_count() <= threshold
                for mask, threshold in chains
            )
            for chains in rings
        )
    assert all(chains[-1] == (-1, distance) for chains in rings)


@pytest.mark.parametrize(("distance", "bucket_limit"), [(2, 32), (3, 1024)])
def test_dense_cluster_components_match_all_pairs_reference(
    spark, distance, bucket_limit
):
    rng = random.Random(distance)
    flip_masks = [-(1 << 63), *(1 << bit for bit in rng.sample(range(63), 17))]
    fingerprints = {
        0x1234_5678_9ABC_DEF0 ^ sum(rng.sample(flip_masks, rng.randint(0, 7)))
        for _ in range(700)
    }
    fingerprints |= {rng.getrandbits(64) - 2**63 for _ in range(50)}
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")

    edges_df = find_hamming_edges(
        table(
            session,
            [(fingerprint,) for fingerprint in fingerprints],
            "fingerprint bigint",
        ),
        distance,
        bucket_limit,
    )
    expected = label_connected_components(
        fingerprints, reference_near_pairs(fingerprints, distance)
    )
    assert groups(
        label_connected_components(fingerprints, edges_df.collect())
    ) == groups(expected)


def test_job_matches_reference_on_edge_cases(strained, tmp_path):
    base = prose(400)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É",
        "é",
        "two  words",
        "a\xa0b c\x1cd",
        "a b a b a b",
        prose(20_000),
    ]
    texts += [
        base,
        base.upper().replace("É", "é").replace("Ü", "ü"),
        *(f"{base} {prose(i, i)}" for i in range(1, 25)),
    ]
    rows = [*enumerate(texts, -3), (5, texts[8])]
    table(strained, rows).write.parquet(str(tmp_path / "documents.parquet"))

    fingerprints = {text: reference_simhash(text) for text in texts}
    labels = label_connected_components(
        fingerprints.values(), reference_near_pairs(set(fingerprints.values()), 2)
    )
    assert len(set(labels.values())) < len(labels)
    min_id_by_label = {
        labels[fingerprints[text]]: doc_id
        for doc_id, text in sorted(rows, key=lambda row: -row[0])
    }
    expected = [
        (
            doc_id,
            f"{fingerprints[text]:016x}",
            min_id_by_label[labels[fingerprints[text]]],
        )
        for doc_id, text in rows
    ]
    assert to_multiset(
        jobs.simhash_near_duplicates(strained, str(tmp_path))
    ) == to_multiset(expected)


def test_keeps_exactly_one_row_per_duplicate_cluster(spark):
    a, b, c, d = (prose(60, seed) for seed in range(4))
    rows = [
        (9, a),
        (2, a),
        (2, a),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
        (None, d),
        (7, None),
        (8, ""),
    ]
    actual = drop_near_duplicates(with_colliding_columns(table(spark, rows))).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        [(2, a), (2, b), (None, c), (None, d), (7, None)]
    )
    assert preserves_colliding_columns(actual)
