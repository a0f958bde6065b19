"""Quality rules for documents, above all for text that repeats itself.

Repetition is read off a suffix array. Its unit is the run of eight words: a run
that occurs once in its document cannot be part of a repeated passage, so only
the others are sorted, by prefix doubling, for many documents at once. The
longest common prefixes of neighbouring suffixes give every maximal repeated
passage; the union of their spans is the repeated part of a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.wordscan import SPACED, Words, mix, runs, scan, spans_hash, text_slices, window_hashes
from tessera.runtime import read_table

RUN = 8
MIN_WORDS = 20
#: Greatest percentage of words in repeated passages, and most words in one of them.
MAX_REPEATED = 30
MAX_PASSAGE = 100

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LINE_BASE = 0xC2B2AE3D27D4EB4F


def suffix_repeats(words: Words, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Start and length, in words, of the longest repeat at every position that starts one of ``run`` words or more."""
    hashes, n = words.hashes(), len(words.starts)
    doc = words.doc_of_word()
    where, windows = window_hashes(hashes, words.first, run)
    _, rank, count = np.unique(mix(windows ^ (doc[where].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))), return_inverse=True, return_counts=True)
    at = where[count[rank] > 1]
    if not len(at):
        return at, at
    # Ranks of runs at every word; a run that occurs once gets a rank of its own.
    ranks = [np.arange(n, dtype=np.int64) + len(count)]
    ranks[0][at] = rank[count[rank] > 1]
    while len(np.unique(ranks[-1][at])) < len(at):
        last, step = ranks[-1], run << (len(ranks) - 1)
        behind = np.minimum(at + step, n - 1)
        ends = (at + step >= n) | (doc[behind] != doc[at])
        follow = np.where(ends, -1 - at, last[behind])
        order = np.lexsort((follow, last[at]))
        fresh = np.ones(len(at), dtype=np.int64)
        fresh[1:] = (last[at[order[1:]]] != last[at[order[:-1]]]) | (follow[order[1:]] != follow[order[:-1]])
        new = np.arange(n, dtype=np.int64) + len(at) + 1
        new[at[order]] = np.cumsum(fresh)
        ranks.append(new)
    suffixes = at[np.argsort(ranks[-1][at], kind="stable")]
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(len(a), dtype=np.int64)
    inside = lambda: (a < n) & (b < n) & (doc[np.minimum(a, n - 1)] == doc[suffixes[:-1]]) & (doc[np.minimum(b, n - 1)] == doc[suffixes[1:]])
    for level in reversed(range(len(ranks))):
        same = inside() & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        for x in (a, b, common):
            x += same * (run << level)
    going = doc[suffixes[:-1]] == doc[suffixes[1:]]
    for _ in range(run - 1):
        going &= inside() & (hashes[np.minimum(a, n - 1)] == hashes[np.minimum(b, n - 1)])
        for x in (a, b, common):
            x += going
    longest = np.maximum(np.append(common, 0), np.append(0, common))
    order = np.argsort(suffixes)
    return suffixes[order], longest[order]


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, symbol, line and repetition counts of every text."""
    words = scan(texts)
    data, begin, n = words.data, words.text_start, len(words.text_start) - 1
    per_text = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[begin])
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[1:] = data == 0x0A
    breaks[begin] = True
    breaks[-1] = False
    starts = np.flatnonzero(breaks)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    line_doc = np.searchsorted(begin, starts, side="right") - 1
    ends = ends - ((ends > starts) & (data[np.maximum(ends, 1) - 1] == 0x0A)) if len(data) else ends
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    lines = mix(spans_hash(data, starts[full], ends[full], _LINE_BASE) ^ (line_doc[full].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    distinct = np.unique(lines, return_index=True)[1]
    at, length = suffix_repeats(words)
    # Texts are moved apart by one word, so that spans of neighbours never join.
    doc = np.searchsorted(words.first, at, side="right") - 1
    low, high = runs(at + doc, at + doc + length)
    moved = words.first + np.arange(n + 1)
    longest = np.zeros(n, dtype=np.int64)
    np.maximum.at(longest, doc, length)
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_text(SPACED[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_doc[full], minlength=n) - np.bincount(line_doc[full][distinct], minlength=n),
        "n_repeat_words": np.bincount(np.searchsorted(moved, low, side="right") - 1, weights=high - low, minlength=n).astype(np.int64),
        "longest_repeat": longest,
    }


def with_quality(docs: DataFrame) -> DataFrame:
    """``row``, a struct of the columns of ``docs``, and ``quality``, a struct of the rules' counts and verdicts.

    base_failed: fewer than 20 words, or over 30% of them in repeated passages.
    kept: neither that nor a repeated passage of over 100 words. Null and
    empty texts have no words and fail.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(iter([batch]), 1, 2 << 20):
                found = measure(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(found[c], pa.int64()) for c in names)], ["row", *names])

    kinds = ", ".join(f"c{i}: {f.dataType.simpleString()}" for i, f in enumerate(docs.schema))
    packed = docs.select(F.struct(*(F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns))).alias("row"), F.col("text").cast("string").alias("text"))
    counts = packed.mapInArrow(run, f"row struct<{kinds}>, {', '.join(f'{c} long' for c in names)}")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    row = F.struct(*(F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(docs.columns))).alias("row")
    return counts.select(row, F.struct(*names, failed.alias("base_failed"), (~failed & (F.col("longest_repeat") <= MAX_PASSAGE)).alias("kept")).alias("quality"))


def quality_digest(spark, tables_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every row of ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    checked = with_quality(docs)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat"]
    return checked.select("row.doc_id", *(F.col("quality")[c].alias(c) for c in columns))
