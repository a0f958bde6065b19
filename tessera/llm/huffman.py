"""Canonical, length-limited Huffman codes over numpy arrays of token ids."""

from __future__ import annotations

import numpy as np

#: Longest code in bits; the decoding table has two to this power entries.
LIMIT = 18
#: Ids between two checkpoints, which is also the number of decoding steps.
STRIDE = 512


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code length of every symbol with a count, none above ``limit`` (0: unused symbol).

    Package-merge: at every level the cheapest items are paired into packages
    and merged with the symbols again; a symbol's length is the number of levels
    at which it is among the items taken.
    """
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes of more than {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    packages, levels = np.zeros(0), []
    for _ in range(limit):
        items = np.concatenate((weights, packages))
        order = np.argsort(items, kind="stable")
        levels.append(np.concatenate(([0], np.cumsum(order < len(weights)))))
        items = items[order]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for symbols in reversed(levels):
        lengths[used[: symbols[take]]] += 1
        take = 2 * (take - symbols[take])
    return lengths


def canonical(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols in code order, and each symbol's code."""
    order = np.flatnonzero(lengths)
    order = order[np.argsort(lengths[order], kind="stable")]
    room = np.int64(1) << (LIMIT - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), dtype=np.uint64)
    codes[order] = (np.cumsum(room) - room) >> (LIMIT - lengths[order].astype(np.int64))
    return order, codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and code length for every value of the next ``LIMIT`` bits."""
    order, _ = canonical(lengths)
    room = np.int64(1) << (LIMIT - lengths[order].astype(np.int64))
    size = 1 << LIMIT
    symbols, steps = np.zeros(size, dtype=np.uint32), np.ones(size, dtype=np.int64)
    symbols[: room.sum()] = np.repeat(order, room)
    steps[: room.sum()] = np.repeat(lengths[order], room)
    return symbols, steps


def encode(ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, codes: np.ndarray):
    """Encode texts, each from a byte boundary on.

    Returns the bytes of all texts, the byte offsets of the texts (with the end),
    and for every ``STRIDE``-th id of a text its bit offset from the text's start.
    """
    bits = lengths[ids].astype(np.int64)
    first = np.concatenate(([0], np.cumsum(sizes)))
    total = np.concatenate(([0], np.cumsum(bits)))
    text_bits = np.diff(total[first])
    offsets = np.concatenate(([0], np.cumsum((text_bits + 7) // 8)))
    in_text = total[:-1] - np.repeat(total[first[:-1]], sizes)
    where = in_text + np.repeat(offsets[:-1] * 8, sizes)
    # Every code falls into one 32-bit word and perhaps the next. Codes never overlap, so sums set the bits.
    word = where >> 5
    placed = codes[ids] << (64 - (where & 31) - bits).astype(np.uint64)
    out = np.zeros(int(offsets[-1]) // 4 + 3, dtype=np.uint64)
    if len(ids):
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[heads]] += np.add.reduceat(placed >> np.uint64(32), heads)
        out[word[heads] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), heads)
    index = np.arange(len(ids)) - np.repeat(first[:-1], sizes)
    return out.astype(">u4").view(np.uint8)[: offsets[-1]], offsets, in_text[index % STRIDE == 0]


def decode(data: np.ndarray, offsets: np.ndarray, marks: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Ids of all texts end to end; all stretches between checkpoints advance together."""
    symbols, steps = decoding_table(lengths)
    stretches = -(-sizes // STRIDE)
    text = np.repeat(np.arange(len(sizes)), stretches)
    number = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    count = np.minimum(sizes[text] - number * STRIDE, STRIDE)
    to = (np.cumsum(sizes) - sizes)[text] + number * STRIDE
    at = offsets[:-1][text] * 8 + marks
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    words = np.ndarray(len(padded) - 3, dtype=">u4", buffer=padded, strides=(1,))
    out = np.empty(int(sizes.sum()), dtype=np.uint32)
    order = np.argsort(-count, kind="stable")
    at, to, left = at[order], to[order], np.searchsorted(-count[order], -np.arange(STRIDE), side="left")
    for step in range(STRIDE):
        n = left[step]
        if not n:
            break
        here = at[:n]
        value = (words[here >> 3].astype(np.int64) >> (32 - LIMIT - (here & 7))) & ((1 << LIMIT) - 1)
        out[to[:n] + step] = symbols[value]
        at[:n] += steps[value]
    return out
