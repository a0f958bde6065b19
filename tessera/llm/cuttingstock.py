"""Cutting stock by column generation: the fewest bins for a histogram of item sizes."""

from __future__ import annotations

import numpy as np


def price(values: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable pattern: how many items of each size fill one bin (unbounded knapsack)."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = int(np.searchsorted(sizes, room, side="right"))
        if fits:
            gain = best[room - sizes[:fits]] + values[:fits]
            top = int(gain.argmax())
            if gain[top] > best[room] + 1e-12:
                best[room], choice[room] = gain[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return pattern


def solve(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 2e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one row each, items per size) and how often to use each, rounded down.

    ``sizes`` ascend. The linear program over all patterns is solved by the
    revised simplex method; the knapsack finds the pattern that improves it
    most, until the bins are within ``gap`` of the items' total size or of the
    bound that the knapsack's value gives. Rounding down
    leaves fewer items than the patterns can hold, whatever the demand.
    """
    n = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1.0 / np.diag(basis))
    used = inverse @ demand
    volume = demand @ sizes / capacity
    for _ in range(50 * n):
        if used.sum() <= (1 + gap) * volume:
            break
        values = inverse.sum(axis=0)
        pattern = price(values, sizes, capacity)
        if values @ pattern <= 1 + gap:
            break
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        leave = int(ratios.argmin())
        used = np.maximum(used - ratios[leave] * step, 0)
        used[leave] = ratios[leave]
        basis[:, leave] = pattern
        row = inverse[leave] / step[leave]
        inverse -= np.outer(step, row)
        inverse[leave] = row
    patterns, times = basis.T.astype(np.int64), np.floor(used + 1e-6).astype(np.int64)
    while (over := np.flatnonzero(times @ patterns > demand)).size:
        times[np.flatnonzero((patterns[:, over[0]] > 0) & (times > 0))[0]] -= 1
    return patterns[times > 0], times[times > 0]
