"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

Sylvester's law: the LDLᵀ factors of ``A - shift`` have as many positive pivots as ``A`` has eigenvalues above the shift.
These counts isolate each eigenvalue; Rayleigh quotient iteration then converges cubically inside its interval, and
two last counts certify its number.
"""

from __future__ import annotations

import numpy as np

_TINY = np.finfo(np.float64).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, basis) with matrix = basis @ tridiagonal @ basisᵀ, by reflections."""
    work, basis = matrix.astype(np.float64), np.eye(len(matrix))
    for k in range(len(work) - 2):
        column = work[k + 1 :, k].copy()
        length = np.linalg.norm(column)
        if length == 0:
            continue
        column[0] += np.copysign(length, column[0])
        column /= np.linalg.norm(column)
        work[k + 1 :, :] -= 2 * np.outer(column, column @ work[k + 1 :, :])
        work[:, k + 1 :] -= 2 * np.outer(work[:, k + 1 :] @ column, column)
        basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ column, column)
    return np.diag(work).copy(), np.diag(work, -1).copy(), basis


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: positive pivots of the LDLᵀ factors of the shifted tridiagonal matrix."""
    floor = _TINY**2 * max(1.0, np.abs(diagonal).max()) + np.finfo(np.float64).tiny
    count, pivot = 0, 1.0
    for place, value in enumerate(diagonal.tolist()):
        pivot = value - shift - (off[place - 1] ** 2 / pivot if place else 0.0)
        if abs(pivot) < floor:
            pivot = -floor
        count += pivot > 0
    return count


def _refined(banded: np.ndarray, low: float, high: float, noise: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray] | None:
    """An eigenpair inside the interval and orthogonal to ``found``, by Rayleigh quotient iteration from its middle."""
    vector, shift, settled = start, (low + high) / 2, False
    for _ in range(12):
        # A shift that hits an eigenvalue exactly leaves nothing to solve.
        try:
            vector = np.linalg.solve(banded - shift * np.eye(len(banded)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(banded - (shift + noise / 8) * np.eye(len(banded)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        shift = float(vector @ banded @ vector)
        if not low - noise <= shift <= high + noise:
            return None
        # One more step after the first good one brings the vector to full precision.
        if settled:
            return shift, vector
        settled = np.linalg.norm(banded @ vector - shift * vector) <= noise
    return None


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; ``most`` at most.

    Eigenvalues that rounding can't tell from zero are left out. Equal eigenvalues get orthogonal vectors of their common space.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    if not scale:
        return np.empty(0), np.empty((size, 0))
    diagonal, off, basis = tridiagonal(matrix / scale)
    banded = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    above = lambda shift: count_above(diagonal, off, shift)
    noise, random = 32 * size * _TINY, np.random.default_rng(5)
    values, vectors = [], np.empty((size, 0))
    for number in range(1, min(most, above(noise)) + 1):
        low, high, narrow, pair = noise, 1 + noise, 0.1, None
        above_low, above_high = above(low), 0
        while pair is None:
            # Halve until the interval is narrow and holds this eigenvalue alone, or only equal ones.
            while high - low > noise and (above_low - above_high > 1 or high - low > narrow * high):
                middle = (low + high) / 2
                if (count := above(middle)) >= number:
                    low, above_low = middle, count
                else:
                    high, above_high = middle, count
            pair = _refined(banded, low, high, noise, vectors, random.standard_normal(size))
            narrow /= 8
            if pair is None and narrow < _TINY**2:
                raise ArithmeticError(f"eigenvalue {number} did not settle")
        if not above(pair[0] + 2 * noise) < number <= above(pair[0] - 2 * noise):
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        values.append(pair[0] * scale)
        vectors = np.column_stack([vectors, pair[1]])
    return np.array(values), basis @ vectors
