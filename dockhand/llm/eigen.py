"""Compute the leading eigenpairs of a symmetric matrix without a full eigendecomposition.

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts isolates
each requested eigenvalue, and inverse iteration computes its eigenvector. Eigenvectors of clustered
eigenvalues would be nearly parallel, so each is reorthogonalized against the previous ones in its
cluster. See Golub and Van Loan, "Matrix computations", chapter 8.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(float).eps
# Adjacent eigenvalues closer than this fraction of the matrix norm belong to the same cluster.
_CLUSTER_GAP = 1e-3
_ITERATIONS = 5


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues, descending, and their unit eigenvectors as columns.

    Each eigenvector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary
    but deterministic orthonormal basis of their eigenspace.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).sum(axis=1).max(initial=0)
    if not count or not scale:
        return np.zeros(count), np.eye(len(matrix), count)
    tridiagonal = Tridiagonal.of(matrix / scale)
    eigenvalues = tridiagonal.largest_eigenvalues(count)
    vectors = tridiagonal.to_original(tridiagonal.eigenvectors(eigenvalues))
    largest_entries = vectors[np.abs(vectors).argmax(axis=0), np.arange(count)]
    return eigenvalues * scale, vectors * np.sign(largest_entries)


@dataclass(frozen=True)
class Tridiagonal:
    """Tridiagonal form of a symmetric matrix with norm at most 1.

    `beside` is the off-diagonal and `normals` holds the unit Householder vectors. Vector k acts on
    the coordinates after k, and is zero if the column needed no elimination.
    """

    diagonal: np.ndarray
    beside: np.ndarray
    normals: list[np.ndarray]

    @classmethod
    def of(cls, matrix: np.ndarray) -> Tridiagonal:
        work, normals = matrix.astype(float), []
        for k in range(len(work) - 2):
            normal = work[k + 1 :, k].copy()
            submatrix = work[k + 1 :, k + 1 :]
            if np.linalg.norm(normal[1:]) <= _EPSILON**2:
                normals.append(np.zeros_like(normal))
                continue
            # Choose the sign that avoids catastrophic cancellation.
            work[k + 1, k] = -np.copysign(np.linalg.norm(normal), normal[0])
            normal[0] -= work[k + 1, k]
            normal /= np.linalg.norm(normal)
            product = submatrix @ normal
            update = np.outer(normal, 2 * (product - (normal @ product) * normal))
            submatrix -= update + update.T
            normals.append(normal)
        return cls(work.diagonal().copy(), work.diagonal(-1).copy(), normals)

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift by counting negative pivots (the Sturm count)."""
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        for entry, off_diagonal_sq in zip(self.diagonal, np.append(0, self.beside**2)):
            pivots = entry - shifts - off_diagonal_sq / pivots
            pivots[np.abs(pivots) < _EPSILON**4] = -(_EPSILON**4)
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, count: int) -> np.ndarray:
        """Find the `count` largest eigenvalues by bisection, to machine precision."""
        target_indices = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -2.0)
        high = np.full(count, 2.0)
        while (
            high - low > _EPSILON * np.maximum(np.abs(low) + np.abs(high), _EPSILON)
        ).any():
            mid = (low + high) / 2
            is_below = self.count_below(mid) > target_indices
            low = np.where(is_below, low, mid)
            high = np.where(is_below, mid, high)
        return (low + high) / 2

    def eigenvectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Run inverse iteration from seeded random vectors. `eigenvalues` must be descending."""
        vectors = (
            np.random.default_rng(0)
            .uniform(-1, 1, (len(eigenvalues), len(self.diagonal)))
            .T
        )
        cluster_start, shift = 0, np.inf
        for i, eigenvalue in enumerate(eigenvalues):
            if shift - eigenvalue > _CLUSTER_GAP:
                cluster_start = i
            # Perturb equal shifts, which would otherwise let a single direction dominate.
            shift = min(eigenvalue, shift - 4 * _EPSILON)
            cluster = vectors[:, cluster_start:i]
            vector = vectors[:, i]
            for _ in range(_ITERATIONS):
                vector = self._solve_shifted(shift, vector)
                for _ in range(2):
                    vector -= cluster @ (cluster.T @ vector)
                vector /= np.linalg.norm(vector)
            vectors[:, i] = vector
        return vectors

    def to_original(self, vectors: np.ndarray) -> np.ndarray:
        """Back-transform eigenvectors to the original basis by undoing the reflections."""
        vectors = vectors.copy()
        for k, normal in reversed(list(enumerate(self.normals))):
            vectors[k + 1 :] -= 2 * np.outer(normal, normal @ vectors[k + 1 :])
        return vectors

    def _solve_shifted(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted system by Gaussian elimination with partial pivoting.

        The matrix is nearly singular by design. Each row is stored as three entries starting at
        the pivot column, followed by its right-hand side.
        """
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        row = (diagonal[0], off_diagonal[0], 0.0, rhs[0])
        upper = []
        for k in range(1, len(diagonal)):
            next_row = (off_diagonal[k - 1], diagonal[k], off_diagonal[k], rhs[k])
            pivot, other = (
                (row, next_row) if abs(row[0]) >= abs(next_row[0]) else (next_row, row)
            )
            factor = other[0] / pivot[0] if pivot[0] else 0.0
            _, first, second, row_rhs = (b - factor * a for a, b in zip(pivot, other))
            row = (first, second, 0.0, row_rhs)
            upper.append(pivot)
        solution = [0.0, 0.0]
        for pivot, first, second, row_rhs in reversed([*upper, row]):
            divisor = pivot if abs(pivot) >= _EPSILON else np.copysign(_EPSILON, pivot)
            solution.append(
                (row_rhs - first * solution[-1] - second * solution[-2]) / divisor
            )
        return np.array(solution[:1:-1])
