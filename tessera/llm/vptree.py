"""All pairs of 64-bit fingerprints within a few bits, found through vantage-point trees."""

from __future__ import annotations

import numpy as np

from tessera.llm.components import forest

#: Sets up to this many pairs are compared directly.
DIRECT = 1 << 20


def _direct(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Stars that link every close pair between two sets, compared in strips of bounded size."""
    left, right = np.zeros(0, np.int64), np.zeros(0, np.int64)
    strip = max(1, DIRECT // max(1, len(b)))
    for low in range(0, len(a), strip):
        i, j = np.nonzero(np.bitwise_count(a[low : low + strip, None] ^ b[None, :]) <= radius)
        left, right = np.concatenate((left, a[low + i])), np.concatenate((right, b[j]))
        if len(left) > 2 * DIRECT:
            left, right = forest(left, right)
    return forest(left, right)


def links(points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever close pairs connect, one per fingerprint and comparison at most.

    A set is split at the median distance to a vantage point. By the triangle
    inequality a close pair lies on one side or within ``radius`` of the border,
    so only those strips of the two sides are compared with each other.
    """
    left, right, todo = [], [], [(points, points)]
    while todo:
        a, b = todo.pop()
        if not len(a) or not len(b):
            continue
        whole = a is b
        from_a = np.bitwise_count(a ^ a[0]).astype(np.int64)
        from_b = from_a if whole else np.bitwise_count(b ^ a[0]).astype(np.int64)
        border = int(np.median(from_a))
        if whole:
            inner, outer = a[from_a <= border], a[from_a > border]
            parts = [(inner, inner), (outer, outer), (a[(from_a <= border) & (from_a > border - radius)], a[(from_a > border) & (from_a <= border + radius)])]
        else:
            parts = [(a[from_a <= border], b[from_b <= border + radius]), (a[from_a > border], b[from_b > border - radius])]
        work = sum(len(x) * len(y) for x, y in parts)
        if len(a) * len(b) <= DIRECT or work > 0.9 * len(a) * len(b):
            x, y = _direct(a, b, radius)
            left.append(x)
            right.append(y)
        else:
            todo.extend(parts)
    none = [np.zeros(0, np.int64)]
    return forest(np.concatenate(none + left), np.concatenate(none + right))
