"""Cutting stock by column generation: few bars hold many pieces of given sizes."""

from __future__ import annotations

import numpy as np

TOLERANCE = 1e-7


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable way to fill a bar, any number of each size, by dynamic programming."""
    worth = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    order = np.argsort(sizes)
    fitting = np.searchsorted(sizes[order], np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        worth[room], chosen[room] = worth[room - 1], -1
        if fitting[room]:
            items = order[: fitting[room]]
            totals = worth[room - sizes[items]] + values[items]
            best = int(np.argmax(totals))
            if totals[best] > worth[room]:
                worth[room], chosen[room] = totals[best], items[best]
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return pattern, float(worth[capacity])


def fractional_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each, from the linear program's simplex steps.

    The dual prices of the current patterns value the sizes, and the knapsack
    finds a pattern worth more than a bar; without one the solution is optimal.
    Stopping after ``steps`` leaves a valid solution that may use more bars.
    """
    basis = np.diag((capacity // sizes).astype(float))
    usage = counts / np.diag(basis)
    for _ in range(steps):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        pattern, worth = best_pattern(prices, sizes, capacity)
        if worth <= 1 + TOLERANCE:
            break
        change = np.linalg.solve(basis, pattern)
        limits = np.where(change > TOLERANCE, usage / np.where(change > TOLERANCE, change, 1), np.inf)
        leaving = int(np.argmin(limits))
        usage = np.maximum(usage - limits[leaving] * change, 0)
        usage[leaving], basis[:, leaving] = limits[leaving], pattern
    return basis, usage


def cut_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int, steps: int = 3000) -> list[tuple[np.ndarray, int]]:
    """Whole patterns (pieces per size, times used) that hold every piece exactly once.

    Usages are rounded down; the few pieces left over, at most some bars per
    size, are put into bars largest first.
    """
    if len(sizes) == 0:
        return []
    basis, usage = fractional_patterns(sizes, counts, capacity, steps)
    whole = np.floor(usage + TOLERANCE).astype(np.int64)
    patterns, left = [], counts.astype(np.int64).copy()
    for column in range(len(sizes)):
        pattern = basis[:, column].astype(np.int64)
        times = min([int(whole[column]), *(left[pattern > 0] // pattern[pattern > 0]).tolist()])
        if times:
            patterns.append((pattern, times))
            left -= pattern * times
    while left.any():
        pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
        for item in np.argsort(-sizes):
            pattern[item] = min(left[item], room // sizes[item])
            room -= pattern[item] * sizes[item]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        patterns.append((pattern, times))
        left -= pattern * times
    return patterns
