"""Symmetric eigendecomposition by spectral divide and conquer.

The orthogonal polar factor of `A - shift * I` acts as +1 on eigenvectors with eigenvalues above the shift and -1 on
those below, which gives the projector onto the upper subspace. This splits `A` into two smaller matrices, which are
split recursively. The polar factor is computed with the QR-based dynamically weighted Halley iteration (QDWH).

See Nakatsukasa and Higham, "Stable and efficient spectral divide and conquer algorithms for the symmetric
eigenvalue decomposition and the SVD", SIAM Journal on Scientific Computing 35 (2013).
"""

from collections.abc import Iterator

import numpy as np

_EPS = np.finfo(np.float64).eps
# Six iterations suffice for any matrix that isn't singular to working precision.
_MAX_STEPS = 12
_MAX_SHIFTS = 32


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the orthogonal factor `U` in the polar decomposition `U @ H` of a nonsingular square matrix."""
    size = len(matrix)
    current = matrix / np.linalg.norm(matrix)
    sigma_min = _EPS  # lower bound on the singular values, which all converge to 1
    for _ in range(_MAX_STEPS):
        a, b, c = _halley_weights(sigma_min)
        q = np.linalg.qr(np.vstack([np.sqrt(c) * current, np.eye(size)])).Q
        previous = current
        current = b / c * current + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        sigma_min = min(
            1.0, sigma_min * (a + b * sigma_min**2) / (1 + c * sigma_min**2)
        )
        if 1 - sigma_min <= 10 * _EPS and np.linalg.norm(current - previous) <= np.cbrt(
            _EPS
        ):
            break
    return current


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` eigenvalues of a symmetric matrix in descending order, and their unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary but deterministic
    orthonormal basis of their eigenspace. Subspaces below the top `k` eigenvalues are never split.
    """
    size = len(matrix)
    k = min(k, size)
    scale = np.abs(matrix).max(initial=0) or 1.0
    scaled = matrix / scale
    tol = 10 * _EPS * np.sqrt(size) * np.linalg.norm(scaled)
    eigenvalues, eigenvectors = [], []
    stack = [
        (scaled, np.eye(size))
    ]  # (block, basis) pairs, with the largest eigenvalues on top
    while len(eigenvalues) < k:
        block, basis = stack.pop()
        diagonal = np.diag(block)
        if np.linalg.norm(block - np.diag(diagonal)) <= tol:
            order = np.argsort(-diagonal, kind="stable")
            eigenvalues.extend(diagonal[order])
            eigenvectors.extend(basis.T[order])
        else:
            stack.extend(
                (_symmetrize(q.T @ block @ q), basis @ q)
                for q in _split_spectrum(block, tol)
            )
    sign_normalized = [
        vector * np.sign(vector[np.abs(vector).argmax()]) for vector in eigenvectors[:k]
    ]
    return (
        np.array(eigenvalues[:k]) * scale,
        np.array(sign_normalized).reshape(k, size).T,
    )


def _halley_weights(sigma_min: float) -> tuple[float, float, float]:
    """Return the optimal Halley iteration weights for singular values between `sigma_min` and 1."""
    squared = sigma_min**2
    gamma = np.cbrt(4 * (1 - squared) / squared**2)
    root = np.sqrt(1 + gamma)
    a = root + np.sqrt(8 - 4 * gamma + 8 * (2 - squared) / (squared * root)) / 2
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _split_spectrum(block: np.ndarray, tol: float) -> tuple[np.ndarray, np.ndarray]:
    """Split the spectrum at a shift and return orthonormal bases of the invariant subspaces below and above it."""
    size, rng = len(block), np.random.default_rng(0)
    for shift in _candidate_shifts(block, rng):
        projector = (
            _symmetrize(polar_factor(block - shift * np.eye(size))) + np.eye(size)
        ) / 2
        rank = round(np.trace(projector))
        initial_basis = np.linalg.qr(projector @ rng.standard_normal((size, rank))).Q
        basis = np.linalg.qr(projector @ initial_basis, "complete").Q
        upper_basis = basis[:, :rank]
        lower_basis = basis[:, rank:]
        if (
            0 < rank < size
            and np.linalg.norm(lower_basis.T @ block @ upper_basis) <= tol
        ):
            return lower_basis, upper_basis
    raise np.linalg.LinAlgError("no shift splits the matrix")


def _candidate_shifts(block: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield the median of the diagonal, then random shifts near its mean.

    The median tends to bisect the spectrum. The others are fallbacks in case it coincides with an eigenvalue.
    """
    diagonal = np.diag(block)
    yield np.median(diagonal)
    spread = np.linalg.norm(block - diagonal.mean() * np.eye(len(block))) / len(block)
    yield from diagonal.mean() + spread * rng.uniform(-1, 1, _MAX_SHIFTS)


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
