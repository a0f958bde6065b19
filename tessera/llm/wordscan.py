"""Words of many texts at once, as numpy arrays.

The text operators look at every word of every document. Doing that word by
word in Python would dominate their cost, so a slice of documents is scanned as
one byte buffer: word boundaries come from a byte class table, and every word
gets a 64-bit Rabin-Karp hash from prefix sums. UTF-8 never uses ASCII bytes
inside a longer character, so byte classes and code-point classes agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of words separated by ASCII white space: all but 0x20 and 0x09-0x0D.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of alphanumeric words: ASCII digits and letters, and everything beyond ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BYTE_BASE = 0x9E3779B97F4A7C55
_WORD_BASE = 0xD1342543DE82EF95
#: Bytes or words hashed at a time, which bounds the tables of powers.
_SEGMENT = 1 << 18
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def text_slices(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that one slice holds about ``max_bytes`` of text (or one longer text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n; kept per process and grown on demand."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16)
        with np.errstate(over="ignore"):
            up, down = (np.full(size, b, dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64)))
            up[0] = down[0] = 1
            have = _POWERS[base] = (np.cumprod(up), np.cumprod(down))
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Rabin-Karp hash of values[start:end] for every span; spans ascend by start."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _SEGMENT, side="right")))
        high = ends[last - 1]
        up, down = powers(base, int(high - low))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[low:high].astype(np.uint64) * up[: high - low], out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        # Length is part of the hash, so leading zero values still count.
        out[first:last] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        first = last
    return out


@dataclass
class Words:
    """Words of a slice of documents: byte spans, and each document's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_start: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return spans_hash(self.data, self.starts, self.ends, _BYTE_BASE)

    def doc_of_word(self) -> np.ndarray:
        """Index of the document that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (with the end); null counts as empty."""
    texts = texts.cast(pa.large_binary())
    texts = pc.fill_null(texts, b"") if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def scan(texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """All words of ``texts``: maximal runs of the bytes marked in ``word_bytes``."""
    data, begin = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    fresh = np.ones(len(data) + 1, dtype=bool)  # no word runs on from the byte before
    fresh[1:] = ~inside[:-1]
    fresh[begin] = True
    starts = np.flatnonzero(inside & fresh)
    ends = np.flatnonzero(inside[:-1] & (fresh[1:] | ~inside[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, begin), begin)


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``size`` consecutive words inside one document."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    where = np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return where, spans_hash(words, where, where + size, _WORD_BASE)


def runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of the spans [start, end), which ascend by start, as disjoint maximal spans."""
    if not len(starts):
        return starts, ends
    reach = np.maximum.accumulate(ends)
    new = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1])))
    return starts[new], reach[np.concatenate((new[1:] - 1, [len(starts) - 1]))]
