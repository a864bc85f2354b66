"""Fill bins with pieces of given sizes, knowing only how many pieces of each size there are."""

from __future__ import annotations

import numpy as np

# Stop once the fractional solution is within this share of the least possible number of bins.
GAP = 2e-3
STEPS = 2_000


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable set of pieces that fits one bin, any number of each: dynamic programming over the space used."""
    worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    order = np.argsort(sizes, kind="stable")
    ordered = sizes[order]
    for space in range(1, capacity + 1):
        fits = order[: np.searchsorted(ordered, space, "right")]
        worth[space] = worth[space - 1]
        if len(fits):
            gains = values[fits] + worth[space - sizes[fits]]
            if (top := gains.max()) > worth[space] + 1e-12:
                worth[space], choice[space] = top, fits[gains.argmax()]
    pattern, space = np.zeros(len(sizes), np.int64), capacity
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            pattern[choice[space]] += 1
            space -= sizes[choice[space]]
    return worth[capacity], pattern


def fractional_patterns(counts: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each, by column generation from one-size patterns.

    New patterns are priced between the current prices and the steadiest ones known, those that prove the highest lower
    bound of the number of bins. At first these are the sizes themselves. Without this, prices swing and few patterns help.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / np.diag(basis))
    steady = sizes / capacity
    bound = steady @ counts
    for _ in range(STEPS):
        uses, prices = inverse @ counts, inverse.sum(axis=0)
        if uses.sum() <= bound * (1 + GAP):
            break
        for share in (0.9, 0.5, 0.0):
            mixed = share * steady + (1 - share) * prices
            value, pattern = best_pattern(mixed, sizes, capacity)
            if mixed @ counts / value > bound:
                steady, bound = mixed / value, mixed @ counts / value
            if prices @ pattern > 1 + 1e-7:
                break
        else:
            break
        change = inverse @ pattern
        leaving = np.flatnonzero(change > 1e-9)
        out = leaving[np.argmin(uses[leaving] / change[leaving])]
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return basis, np.maximum(inverse @ counts, 0)


def _fill(left: np.ndarray, sizes: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Bins for the few pieces that whole patterns leave: largest first, each into the fullest bin that has room."""
    bins, by_space = [], [[] for _ in range(capacity + 1)]
    for n in np.argsort(-sizes, kind="stable"):
        for _ in range(left[n]):
            space = next((s for s in range(sizes[n], capacity + 1) if by_space[s]), capacity)
            if by_space[space]:
                pattern = by_space[space].pop()
            else:
                bins.append(pattern := np.zeros(len(sizes), np.int64))
            pattern[n] += 1
            by_space[space - sizes[n]].append(pattern)
    return bins


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns `{size: pieces}` with the number of bins to fill by each, covering `counts` exactly."""
    sizes = np.array(sorted(s for s, n in counts.items() if n), np.int64)
    if not len(sizes):
        return []
    left = np.array([counts[s] for s in sizes], np.int64)
    patterns, uses = fractional_patterns(left, sizes, capacity)
    plan = []
    for n in np.argsort(-(uses % 1), kind="stable"):  # those nearest above a whole number may be used once more
        pattern = patterns[:, n]
        room = int((left[pattern > 0] // pattern[pattern > 0]).min())
        times = min(int(np.floor(uses[n] + 1e-9)), room)
        if times:
            plan.append((pattern, times))
            left = left - times * pattern
    for n in np.argsort(-(uses % 1), kind="stable"):
        if uses[n] % 1 > 0.5 and (left >= patterns[:, n]).all() and patterns[:, n] @ sizes >= capacity - 1:
            plan.append((patterns[:, n], 1))
            left = left - patterns[:, n]
    plan += [(pattern, 1) for pattern in _fill(left, sizes, capacity)]
    return [({int(s): int(k) for s, k in zip(sizes, p, strict=True) if k}, times) for p, times in plan]
