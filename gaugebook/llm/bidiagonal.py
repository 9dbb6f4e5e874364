"""Compute the singular values and right singular vectors of a small square matrix by qd methods.

Householder reflections reduce the matrix to bidiagonal form. The dqds algorithm (Fernando and
Parlett, 1994) then finds each singular value to high relative accuracy, because the shift is its
only subtraction. Twisted factorisations (Dhillon and Parlett, 2004) give each requested vector in
linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPSILON = float(np.finfo(np.float64).eps)

# The shift must stay below the smallest eigenvalue. These fractions of its upper bound are tried in
# order; the last one always succeeds.
_SHIFT_FRACTIONS = (0.9999, 0.99, 0.7, 0.3, 0.05, 0.0)
_MAX_SWEEPS_PER_VALUE = 1_000

# Relative offset from a repeated eigenvalue, so inverse iteration amplifies its vectors equally.
_CLUSTER_OFFSET = 1e-13
_CLUSTER_STEPS = 4


@dataclass(frozen=True)
class Bidiagonal:
    """An upper bidiagonal matrix B with A = U B V^T. V is stored as `rotation`; U is discarded.

    The entries of A are squared, so their magnitude should be at most about 1.
    """

    diagonal: np.ndarray
    above: np.ndarray
    rotation: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Bidiagonal:
        """Bidiagonalise `matrix` with alternating left and right Householder reflections."""
        reduced = np.array(matrix, np.float64)
        size = len(matrix)
        rotation = np.eye(size)
        for k in range(size - 1):
            left = _householder_vector(reduced[k:, k])
            reduced[k:, k:] -= np.outer(left, left @ reduced[k:, k:])
            right = _householder_vector(reduced[k, k + 1 :])
            for submatrix in (reduced[k:, k + 1 :], rotation[:, k + 1 :]):
                submatrix -= np.outer(submatrix @ right, right)
        return cls(reduced.diagonal().copy(), reduced.diagonal(1).copy(), rotation)

    def singular_values(self) -> np.ndarray:
        """Return all singular values in descending order."""
        eigenvalues = _dqds((self.diagonal**2).tolist(), (self.above**2).tolist())
        return np.sqrt(np.sort(eigenvalues)[::-1])

    def right_vectors(self, singular_values: np.ndarray) -> np.ndarray:
        """Return A's orthonormal right singular vectors as columns, for its top positive values.

        Repeated singular values give the same twisted-factorisation vector, so the remaining
        vectors of such a cluster are found by inverse iteration.
        """
        basis = np.zeros((len(self.diagonal), 0))
        rng = np.random.default_rng(0)
        for sigma in singular_values:
            vector, residual_norm = _orthonormalise(
                _TwistedFactorisation.of(self, sigma**2).null_vector(), basis
            )
            if residual_norm < 0.5:
                perturbed = _TwistedFactorisation.of(
                    self, sigma**2 * (1 + _CLUSTER_OFFSET)
                )
                vector, _ = _orthonormalise(rng.normal(size=len(vector)), basis)
                for _ in range(_CLUSTER_STEPS):
                    vector, _ = _orthonormalise(perturbed.solve(vector), basis)
            basis = np.column_stack([basis, vector])
        return self.rotation @ basis


@dataclass(frozen=True)
class _TwistedFactorisation:
    """The twisted factorisation B^T B - shift * I = N D N^T.

    Elimination runs from both ends towards `twist`, the index with the smallest twist pivot.
    `multipliers[i]` is the entry of N between i and i + 1, and `pivots` is the diagonal of D.
    """

    twist: int
    multipliers: np.ndarray
    pivots: np.ndarray

    @classmethod
    def of(cls, matrix: Bidiagonal, shift: float) -> _TwistedFactorisation:
        q = matrix.diagonal**2
        e = matrix.above**2
        size = len(matrix.diagonal)
        tiny_pivot = shift * _EPSILON**2

        # Run the stationary qd transform top-down and the progressive qd transform bottom-up.
        s = np.full(size, -shift)
        top_pivots = np.ones(size)
        for i in range(size - 1):
            top_pivots[i] = (q[i] + s[i]) or tiny_pivot
            s[i + 1] = s[i] * (e[i] / top_pivots[i]) - shift
        p, bottom_pivots = q - shift, np.ones(size)
        for i in reversed(range(size - 1)):
            bottom_pivots[i + 1] = (e[i] + p[i + 1]) or tiny_pivot
            p[i] = p[i + 1] * (q[i] / bottom_pivots[i + 1]) - shift

        gamma = s + p + shift
        twist = int(np.argmin(np.abs(gamma)))
        pivots = np.r_[
            top_pivots[:twist], gamma[twist] or tiny_pivot, bottom_pivots[twist + 1 :]
        ]
        return cls(
            twist,
            matrix.diagonal[:-1] * matrix.above / np.delete(pivots, twist),
            pivots,
        )

    def null_vector(self) -> np.ndarray:
        """Return the eigenvector, assuming the shift is an eigenvalue. Needs only products."""
        return self._outwards(
            (np.arange(len(self.pivots)) == self.twist).astype(np.float64)
        )

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        values = rhs.copy()
        for i in range(self.twist):
            values[i + 1] -= self.multipliers[i] * values[i]
        for i in reversed(range(self.twist, len(values) - 1)):
            values[i] -= self.multipliers[i] * values[i + 1]
        return self._outwards(values / self.pivots)

    def _outwards(self, values: np.ndarray) -> np.ndarray:
        for i in reversed(range(self.twist)):
            values[i] -= self.multipliers[i] * values[i + 1]
        for i in range(self.twist, len(values) - 1):
            values[i + 1] -= self.multipliers[i] * values[i]
        return values


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return u such that I - u u^T maps `vector` onto the first coordinate axis."""
    if not vector[1:].any():
        return np.zeros_like(vector)
    direction = vector / np.abs(vector).max()
    direction[0] += np.copysign(np.linalg.norm(direction), direction[0])
    return direction * (np.sqrt(2) / np.linalg.norm(direction))


def _orthonormalise(vector: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, float]:
    """Orthonormalise `vector` against `basis`. Also return the relative norm of the residual."""
    residual = vector / np.linalg.norm(vector)
    for _ in range(2):
        residual = residual - basis @ (basis.T @ residual)
    residual_norm = float(np.linalg.norm(residual))
    return residual / (residual_norm or 1), residual_norm


def _dqds(q: list[float], e: list[float]) -> list[float]:
    """Return the eigenvalues of B^T B, given B's squared diagonal `q` and superdiagonal `e`."""
    eigenvalues = []
    blocks = [(q, e, 0.0)] if q else []
    sweeps_left = _MAX_SWEEPS_PER_VALUE * len(q)
    while blocks:
        (q, e, total_shift), bound = blocks.pop(), 0.0
        while e and min(e) > _EPSILON**2 * total_shift:
            if not (sweeps_left := sweeps_left - 1):
                raise ArithmeticError("the singular values did not converge")
            trials = (
                (frac * bound, _dqds_sweep(q, e, frac * bound))
                for frac in _SHIFT_FRACTIONS
            )
            shift, (q, e, bound) = next(trial for trial in trials if trial[1])
            total_shift += shift
        if e:
            split = e.index(min(e)) + 1
            blocks += [
                (q[:split], e[: split - 1], total_shift),
                (q[split:], e[split:], total_shift),
            ]
        else:
            eigenvalues.append(q[0] + total_shift)
    return eigenvalues


def _dqds_sweep(
    q: list[float], e: list[float], shift: float
) -> tuple[list, list, float] | None:
    """Apply one dqds transform, which lowers every eigenvalue by `shift`.

    Returns the new q and e and an upper bound on their smallest eigenvalue, or None if the shift
    is too large.
    """
    new_q, new_e = [], []
    d = d_min = q[0] - shift
    for off_diagonal, next_q in zip(e, q[1:]):
        if d < 0:
            return None
        if off_diagonal <= _EPSILON**2 * d:
            new_q.append(d)
            new_e.append(0.0)
            d = next_q - shift
        else:
            new_q.append(d + off_diagonal)
            new_e.append(next_q * (off_diagonal / new_q[-1]))
            d = next_q * (d / new_q[-1]) - shift
        d_min = min(d_min, d)
    return None if d < 0 else ([*new_q, d], new_e, d_min)
