"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Reflections bring the matrix to three diagonals.  Bisection by Sturm counts finds the
eigenvalues there, and inverse iteration the vectors.  Vectors of eigenvalues that lie
close together are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

TINY = np.finfo(float).tiny
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Main diagonal, side diagonal and the Householder vectors that lead there, in order."""
    a, n, reflections = np.array(matrix, float), len(matrix), []
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        size = np.sqrt(v @ v)
        if size > 0:
            v[0] += np.copysign(size, v[0])
            v /= np.sqrt(v @ v)
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        reflections.append(v if size > 0 else np.zeros(n - k - 1))
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(main: np.ndarray, side: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each ``x``: the negative terms of the Sturm sequence."""
    least = TINY + EPS * EPS * (side ** 2).max(initial=0)
    below, term = np.zeros(len(x), np.int64), np.ones(len(x))
    for k in range(len(main)):
        term = main[k] - x - (side[k - 1] ** 2 / term if k else 0)
        term = np.where(np.abs(term) < least, -least, term)
        below += term < 0
    return below


def leading_values(main: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling."""
    reach = np.append(np.abs(side), 0) + np.append(0, np.abs(side))
    low = np.full(count, (main - reach).min())
    high = np.full(count, (main + reach).max())
    rank = len(main) - 1 - np.arange(count)  # so many eigenvalues are smaller
    for _ in range(120):
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        above = count_below(main, side, middle) > rank
        high, low = np.where(above, middle, high), np.where(above, low, middle)
    return (low + high) / 2


def solve(main: np.ndarray, side: np.ndarray, value: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - value) x = right by elimination with row exchanges; ``least`` replaces a zero pivot."""
    n = len(main)
    # Rows of the upper triangle have up to three entries.
    rows, b = np.zeros((n, 3)), right.copy()
    now = [main[0] - value, side[0] if n > 1 else 0.0, 0.0]
    for k in range(n - 1):
        below = [side[k], main[k + 1] - value, side[k + 1] if k + 2 < n else 0.0]
        if abs(below[0]) > abs(now[0]):
            now, below = below, now
            b[k], b[k + 1] = b[k + 1], b[k]
        if abs(now[0]) < least:
            now[0] = least
        factor = below[0] / now[0]
        rows[k] = now
        b[k + 1] -= factor * b[k]
        now = [below[1] - factor * now[1], below[2] - factor * now[2], 0.0]
    rows[-1] = [now[0] if abs(now[0]) >= least else least, 0, 0]
    x = np.zeros(n + 2)
    for k in range(n - 1, -1, -1):
        x[k] = (b[k] - rows[k, 1] * x[k + 1] - rows[k, 2] * x[k + 2]) / rows[k, 0]
    return x[:n]


def leading_vectors(main: np.ndarray, side: np.ndarray, values: np.ndarray, seed: int = 11) -> np.ndarray:
    """Unit eigenvectors of the falling ``values``, as columns, by inverse iteration."""
    rng, norm = np.random.default_rng(seed), max(np.abs(main).max(), np.abs(side).max(initial=0), TINY)
    vectors, first = np.empty((len(main), len(values))), 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > 1e-3 * norm:
            first = j  # a new cluster
        # Within a cluster, equal values are moved apart a little, so that their systems differ.
        shifted = value - 10 * EPS * norm * (j - first)
        x = rng.standard_normal(len(main))
        for _ in range(5):
            for _ in range(2):
                x -= vectors[:, first:j] @ (vectors[:, first:j].T @ x)
            x /= np.sqrt(x @ x)
            x = solve(main, side, shifted, x, EPS * norm)
            x /= np.abs(x).max()
        for _ in range(2):
            x -= vectors[:, first:j] @ (vectors[:, first:j].T @ x)
            x /= np.sqrt(x @ x)
        vectors[:, j] = x
    return vectors


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues (falling) of a symmetric matrix and their unit vectors as columns."""
    count = min(count, len(matrix))
    if not np.any(matrix):
        return np.zeros(count), np.eye(len(matrix), count)
    main, side, reflections = tridiagonal(matrix)
    values = leading_values(main, side, count)
    vectors = leading_vectors(main, side, values)
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values, vectors
