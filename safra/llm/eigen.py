"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal. Sturm counts tell how many of its eigenvalues lie below a value,
so bisection closes in on each of the leading ones. Inverse iteration then gives their eigenvectors; those of
eigenvalues that lie close together are kept orthogonal while they form.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Eigenvalues nearer to each other than this share of the matrix norm form a cluster.
CLOSE = 1e-3
STEPS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`diagonal, beside, turn` such that `turn.T @ matrix @ turn` is tridiagonal and `turn` orthogonal."""
    a = np.array(matrix, float)
    size = len(a)
    turn = np.eye(size)
    for k in range(size - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        rest = a[k + 1 :, k + 1 :]
        along = rest @ mirror
        along -= (mirror @ along) * mirror
        rest -= 2 * (np.outer(mirror, along) + np.outer(along, mirror))
        a[k + 1 :, k] -= 2 * mirror * (mirror @ a[k + 1 :, k])
        turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), turn


def count_below(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray, least: float) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are smaller than each of `values` (Sturm's count)."""
    pivot, found = np.ones(len(values)), np.zeros(len(values), int)
    for a, b in zip(diagonal, np.append(0.0, beside), strict=True):
        pivot = a - values - b * b / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        found += pivot < 0
    return found


def leading_values(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues, falling, each as exact as double precision allows."""
    size = len(diagonal)
    reach = np.abs(np.concatenate([beside, [0]])) + np.abs(np.concatenate([[0], beside]))
    low, high = (diagonal - reach).min(), (diagonal + reach).max()
    least = max(EPS * EPS * max(abs(low), abs(high)), np.finfo(float).tiny)
    low, high = np.full(count, low - least), np.full(count, high + least)
    place = size - np.arange(count)
    while True:
        middle = (low + high) / 2
        inside = (middle > low) & (middle < high)
        if not inside.any():
            return middle
        below = count_below(diagonal, beside, middle, least) >= place
        high = np.where(inside & below, middle, high)
        low = np.where(inside & ~below, middle, low)


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """For each value the solution of `(matrix - value) x = right`, by elimination with row exchanges."""
    size, count = right.shape
    main = diagonal[:, None] - values
    upper = np.repeat(np.append(beside, 0.0)[:, None], count, axis=1)
    second = np.zeros((size + 1, count))
    x = right.copy()
    for i in range(size - 1):
        under, next_main, next_upper = beside[i], main[i + 1].copy(), upper[i + 1].copy()
        swap = np.abs(main[i]) < abs(under)
        pivot = np.where(swap, under, np.where(main[i] == 0, least, main[i]))
        factor = np.where(swap, main[i], under) / pivot
        main[i + 1] = np.where(swap, upper[i] - factor * next_main, next_main - factor * upper[i])
        upper[i + 1] = np.where(swap, -factor * next_upper, next_upper)
        second[i] = np.where(swap, next_upper, 0)
        upper[i] = np.where(swap, next_main, upper[i])
        main[i] = pivot
        x[i], x[i + 1] = np.where(swap, (x[i + 1], x[i] - factor * x[i + 1]), (x[i], x[i + 1] - factor * x[i]))
    main[-1] = np.where(np.abs(main[-1]) < least, least, main[-1])
    for i in reversed(range(size)):
        for above, factors in ((1, upper), (2, second)):
            if i + above < size:
                x[i] -= factors[i] * x[i + above]
        x[i] /= np.where(np.abs(main[i]) < least, least, main[i])
    return x


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    diagonal, beside, turn = tridiagonal(matrix)
    norm = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0))
    if norm == 0:
        return np.zeros(count), np.eye(len(diagonal))[:, :count]
    values = leading_values(diagonal, beside, count)
    clusters = np.split(np.arange(count), np.flatnonzero(values[:-1] - values[1:] > CLOSE * norm) + 1)
    vectors = np.random.default_rng(0).uniform(-1, 1, (len(diagonal), count))
    for _ in range(STEPS):
        vectors = solve_shifted(diagonal, beside, values, vectors / np.linalg.norm(vectors, axis=0), EPS * norm)
        vectors /= np.linalg.norm(vectors, axis=0)
        for cluster in clusters:
            for n, one in enumerate(cluster):
                for _ in range(2):  # a second pass removes what rounding left
                    before = vectors[:, cluster[:n]]
                    vectors[:, one] -= before @ (before.T @ vectors[:, one])
                    vectors[:, one] /= np.linalg.norm(vectors[:, one])
    return values, turn @ vectors
