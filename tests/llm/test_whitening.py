import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm.jobs import whiten_embeddings
from tallydesk.llm.qdwh import leading_eigenpairs, polar_factor
from tallydesk.llm.whitening import fit_whitening
from tests.llm.samples import (
    preserves_colliding_columns,
    get_executed_plan,
    read_sample_rows,
    table,
    with_colliding_columns,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"
INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None, 2.0]),
    (-3, [math.nan, 0.0, 0.0]),
    (-4, [0.0, 0.0, -math.inf, 5.0]),
]


def make_symmetric_matrix(eigenvalues, seed=0):
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    ).Q
    matrix = rotation * np.array(eigenvalues, float) @ rotation.T
    return (matrix + matrix.T) / 2


def assert_valid_eigendecomposition(matrix):
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, len(matrix))
    tolerance = 1e-12 * np.abs(matrix).max()
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1], rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(matrix)), atol=1e-13
    )


@pytest.mark.parametrize("least", [1, 1e-3, 1e-9])
def test_polar_factor_matches_svd(least):
    matrix = (
        make_symmetric_matrix(np.geomspace(1, least, 12))
        @ np.linalg.qr(make_symmetric_matrix(range(1, 13), 1)).Q
    )
    u, _, vh = np.linalg.svd(matrix)
    np.testing.assert_allclose(polar_factor(matrix), u @ vh, atol=1e-14 / least)


CLOSE = [1, 1 + 1e-13, 1 + 2e-13]
GRADED = np.geomspace(1e12, 1e-12, 96)


@pytest.mark.parametrize(
    "spectrum",
    [[3], [0, 0], [2, 2, 2], [5, 5, 1, 1, 1, 0], [1, *[0] * 30], CLOSE, GRADED],
)
def test_eigensolver_handles_repeated_clustered_and_near_zero_eigenvalues(spectrum):
    assert_valid_eigendecomposition(make_symmetric_matrix(spectrum))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 6).flatmap(
        lambda n: st.lists(st.integers(-2, 2), min_size=n * n, max_size=n * n)
    )
)
def test_eigensolver_handles_small_integer_matrices_where_shifts_equal_eigenvalues(
    entries,
):
    matrix = np.array(entries, float).reshape(math.isqrt(len(entries)), -1)
    assert_valid_eigendecomposition(matrix + matrix.T)


def test_eigensolver_splits_only_requested_subspaces_using_polar_factors(monkeypatch):
    sizes = []
    monkeypatch.setattr(
        "tallydesk.llm.qdwh.polar_factor",
        lambda matrix: sizes.append(len(matrix)) or polar_factor(matrix),
    )
    eigenvalues, _ = leading_eigenpairs(make_symmetric_matrix(range(64)), 2)
    np.testing.assert_allclose(eigenvalues, [63, 62])
    assert sizes[0] == 64 and 4 <= len(sizes) <= 12


def assert_whitening_matches_reference(spark, data_dir, rows):
    valid_rows = [
        (i, v)
        for i, v in rows
        if v is not None and all(c is not None and math.isfinite(c) for c in v)
    ]
    quantized = [(i, tuple(math.floor(256 * c) for c in v)) for i, v in valid_rows]
    distinct_vectors = sorted({x for _, x in quantized})
    n = len(distinct_vectors)
    sums = [sum(column) for column in zip(*distinct_vectors)]

    def subtract_mean(x):
        return np.array(
            [float(entry - Fraction(total, n)) for entry, total in zip(x, sums)]
        )

    covariance = (
        sum(np.outer(vector, vector) for vector in map(subtract_mean, distinct_vectors))
        / n
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    actual = sorted(whiten_embeddings(spark, str(data_dir)).collect())
    assert len(actual) == 4 * len(quantized)
    for component in range(1, 5):
        component_rows, eigenvalue = [
            row for row in actual if row.component == component
        ], eigenvalues[-component]
        expected_stats = [
            (i, n, sum((n * entry - total) ** 2 for entry, total in zip(x, sums)))
            for i, x in sorted(quantized)
        ]
        assert [
            (row.vec_id, row.n, row.deviation) for row in component_rows
        ] == expected_stats
        expected = np.array(
            [
                subtract_mean(x) @ eigenvectors[:, -component]
                for _, x in sorted(quantized)
            ]
        ) / math.sqrt(eigenvalue)
        whitened = np.array([row.whitened for row in component_rows])
        np.testing.assert_allclose(
            whitened * np.sign(whitened @ expected), expected, atol=1e-7
        )
        np.testing.assert_allclose(
            [row.explained for row in component_rows],
            eigenvalue / eigenvalues.sum(),
            rtol=1e-9,
        )
    (error,) = {row.identity_error for row in actual}
    assert 0 <= error < 1e-10


def test_whitening_matches_reference_on_sample_embeddings(spark, sample_dir):
    assert_whitening_matches_reference(
        spark,
        sample_dir,
        read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding"),
    )


def test_fit_deduplicates_drops_invalid_vectors_and_keeps_precision_at_large_offset(
    strained, tmp_path
):
    vectors = (
        np.random.default_rng(1).standard_normal((40, 6)) * [9, 5, 3, 2, 1, 0] + 1e8
    ).tolist()
    rows = [
        *enumerate(vectors),
        *[(100 + n, vectors[0]) for n in range(30)],
        (1, vectors[1]),
        *INVALID_VECTORS,
    ]
    table(strained, rows, "vec_id bigint, embedding array<double>").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_whitening_matches_reference(strained, tmp_path, rows)


def test_apply_preserves_rows_and_columns_without_shuffle(spark):
    rows = [
        (None, [1.0, 0.0, 7.0]),
        (2, [-1.0, 0.0, 7.0]),
        (2, [0.0, 2.0, 7.0]),
        (3, [0.0, -2.0, 7.0]),
        *INVALID_VECTORS,
    ]
    vectors_df = with_colliding_columns(table(spark, rows, VECTOR_SCHEMA)).selectExpr(
        "*", "1 AS vector", "2 AS whitened"
    )
    whitening = fit_whitening(vectors_df)
    assert whitening.n_vectors == 4 and whitening.explained == pytest.approx(
        [0.8, 0.2, 0]
    )
    whitened_df = whitening.apply(vectors_df)
    sqrt_two = pytest.approx(math.sqrt(2))
    actual = whitened_df.collect()
    assert [row.whitened for row in actual[::2]] == [
        [0, sqrt_two, None],
        [sqrt_two, 0, None],
        None,
        None,
    ]
    assert (
        len(actual) == 8
        and preserves_colliding_columns(actual)
        and "Exchange" not in get_executed_plan(whitened_df)
    )
    assert whitening.identity_error(vectors_df) < 1e-12
    assert whitening.identity_error(
        vectors_df.filter("vec_id IS NULL")
    ) == pytest.approx(1)


def test_pads_short_vectors_and_ignores_extra_dimensions(spark):
    whitening = fit_whitening(
        table(spark, [(1, []), (2, [0.0]), (3, [0.0, 3.0])], VECTOR_SCHEMA),
        n_components=1,
    )
    whitened_df = whitening.apply(
        table(spark, [(1, []), (2, [0.0, 3.0, 99.0])], VECTOR_SCHEMA)
    )
    np.testing.assert_allclose(
        [row.whitened for row in whitened_df.collect()],
        np.array([[-1], [2]]) / math.sqrt(2),
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (INVALID_VECTORS, []),
        ([(1, [])], []),
        (
            [(1, [0.5]), (2, [0.5])],
            [(1, 1, 1, 0, None, None, 0.0), (2, 1, 1, 0, None, None, 0.0)],
        ),
        (
            [(1, [2.0**40]), (2, [0.0])],
            [(1, 1, 2, None, 1.0, 1.0, 0.0), (2, 1, 2, None, -1.0, 1.0, 0.0)],
        ),
    ],
)
def test_handles_empty_input_zero_variance_and_int64_overflow(
    spark, tmp_path, rows, expected
):
    table(spark, rows, VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert (
        sorted(map(tuple, whiten_embeddings(spark, str(tmp_path)).collect()))
        == expected
    )
