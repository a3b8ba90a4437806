"""PCA whitening for embeddings: center them and scale their principal components to unit variance.

Tasks compute blockwise partial sums of the vectors, and then of their centered outer products, which Spark
aggregates element-wise. The driver collects only the covariance matrix, whose size depends on the dimension alone,
and decomposes it by spectral divide and conquer (see `qdwh`). The fitted transform is broadcast, so applying it
requires no shuffle.

A vector is valid unless it is null or contains a null, NaN or infinite element. Vectors shorter than the longest
one seen during fitting are zero-padded, and longer ones are truncated to that length.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.qdwh import leading_eigenpairs

_ENTRIES_PER_BLOCK = 1 << 20


def is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return F.forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    ).eqNullSafe(True)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted transform that projects vectors onto their whitened leading principal components."""

    n_vectors: int
    mean: np.ndarray
    components: (
        np.ndarray
    )  # Unit eigenvectors of the covariance matrix as columns, by descending eigenvalue
    variances: (
        np.ndarray
    )  # Corresponding eigenvalues, set to 0 if within rounding error
    total_variance: float

    @property
    def explained(self) -> list[float | None]:
        """Explained variance ratio of each component, with None values if the total variance is zero."""
        return [
            float(variance / self.total_variance) if self.total_variance else None
            for variance in self.variances
        ]

    def apply(
        self, df: DataFrame, column: str = "embedding", output_column: str = "whitened"
    ) -> DataFrame:
        """Add the whitened components as the array column `output_column`, replacing it if it exists.

        No rows are dropped. Invalid vectors produce null, and zero-variance components produce null elements.
        """
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            (self.mean, self._scaled, self.variances == 0)
        )

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            mean, projection, has_zero_variance = broadcast_model.value
            blocks = [
                ((block - mean) @ projection).ravel()
                for block in _iter_matrix_blocks(vectors, len(mean))
            ]
            values = pa.array(
                np.concatenate([np.empty(0), *blocks]),
                mask=np.tile(has_zero_variance, len(vectors)),
            )
            offsets = pa.array(
                np.arange(len(vectors) + 1) * len(has_zero_variance), pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, values, mask=pa.array(~_valid_vector_mask(vectors))
            )

        return df.withColumn(output_column, whiten(F.col(column)))

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        This is 0 up to rounding error on the training data, and measures drift on other data.
        Zero-variance components are excluded. Returns 0 if there are no valid vectors.
        """
        mean = self.mean
        projection = self._scaled[:, self.variances > 0]
        sums = _sum_over_vectors(
            df,
            column,
            lambda block: _gram_upper_triangle(
                _prepend_ones((block - mean) @ projection)
            ),
            len(mean),
        )
        if not len(sums):
            return 0.0
        moments = _symmetric_from_triangle(sums, projection.shape[1] + 1) / sums[0]
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    @property
    def _scaled(self) -> np.ndarray:
        return self.components / np.sqrt(
            np.where(self.variances > 0, self.variances, 1)
        )


def fit_whitening(
    df: DataFrame, column: str = "embedding", *, n_components: int | None = None
) -> WhiteningModel:
    """Fit the top `n_components` (all by default) on the valid vectors, in two passes over the input.

    Uses the population covariance. Duplicate rows are each counted, other columns are ignored, and the number
    of components is capped at the vector dimension. Empty input produces no components.
    """
    sums = _sum_over_vectors(df, column, lambda block: _prepend_ones(block).sum(axis=0))
    n_vectors = int(sums[:1].sum())
    mean = sums[1:] / n_vectors
    gram_triangle = _sum_over_vectors(
        df, column, lambda block: _gram_upper_triangle(block - mean), len(mean)
    )
    covariance = _symmetric_from_triangle(gram_triangle, len(mean)) / n_vectors
    variances, components = leading_eigenpairs(
        covariance, len(mean) if n_components is None else n_components
    )
    total_variance = float(np.trace(covariance))
    eps = np.finfo(np.float64).eps
    # The second term covers the spurious variance that rounding error in the mean gives identical vectors.
    tolerance = 16 * len(mean) * eps * total_variance + (16 * eps) ** 2 * (mean @ mean)
    return WhiteningModel(
        n_vectors,
        mean,
        components,
        np.where(variances > tolerance, variances, 0),
        total_variance,
    )


def _sum_over_vectors(
    df: DataFrame,
    column: str,
    of_block: Callable[[np.ndarray], np.ndarray],
    width: int | None = None,
) -> np.ndarray:
    """Apply `of_block` to blocks of valid vectors (matrices of `width` columns) and sum the results element-wise."""
    sum_partition = partial(_sum_blocks, of_block=of_block, width=width)
    partial_sums = df.select(F.col(column).alias("vector")).mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return sums.sort_by("cell")["value"].to_numpy()


def _sum_blocks(
    batches: Iterator[pa.RecordBatch],
    of_block: Callable[[np.ndarray], np.ndarray],
    width: int | None,
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0)
    for batch in batches:
        for block in _iter_matrix_blocks(
            batch["vector"].filter(_valid_vector_mask(batch["vector"])), width
        ):
            shorter, total = sorted([of_block(block), total], key=len)
            total[: len(shorter)] += shorter
    yield pa.record_batch({"cell": np.arange(len(total)), "value": total})


def _valid_vector_mask(vectors: pa.Array) -> np.ndarray:
    values, lengths = _entries(vectors)
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    is_valid[
        np.searchsorted(
            lengths.cumsum(), np.flatnonzero(~np.isfinite(values)), side="right"
        )
    ] = False
    return is_valid


def _iter_matrix_blocks(vectors: pa.Array, width: int | None) -> Iterator[np.ndarray]:
    """Yield the vectors as bounded-size matrices of `width` columns (default: the longest vector's length).

    Missing and non-finite values are filled with 0.
    """
    max_length = pc.max(vectors.value_lengths()).as_py() or 0
    padded_width = max(max_length, width or 0)
    n_rows = max(1, _ENTRIES_PER_BLOCK // max(padded_width, 1))
    for start in range(0, len(vectors), n_rows):
        values, lengths = _entries(vectors.slice(start, n_rows))
        block = np.zeros((len(lengths), padded_width))
        block[np.arange(padded_width) < lengths[:, None]] = np.where(
            np.isfinite(values), values, 0
        )
        yield block[:, :width]


def _entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values (with nulls as NaN) and the length of each vector."""
    return (
        vectors.flatten().to_numpy(zero_copy_only=False),
        vectors.value_lengths().fill_null(0).to_numpy(),
    )


def _prepend_ones(block: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(block), 1)), block])


def _gram_upper_triangle(block: np.ndarray) -> np.ndarray:
    """Return the flattened upper triangle of the Gram matrix (the sum of the rows' outer products)."""
    return (block.T @ block)[np.triu_indices(block.shape[1])]


def _symmetric_from_triangle(upper_triangle: np.ndarray, size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
