"""Find passages of a benchmark in documents, also reworded ones.

Latent semantic retrieval picks candidates: runs of words from all documents are
TF-IDF vectors over the benchmark's telling words, a randomised SVD of that
matrix gives a latent space, and runs close to an item there (by cosine) are
candidates. An item counts as found if the longest common subsequence with the
words around the candidate covers most of it, its closing words, the answer,
among them. Memory and broadcasts depend on the benchmark's size alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.wordscan import ALNUM, scan, text_slices
from tessera.runtime import read_table

#: Words per cell; two neighbouring cells are one passage, so every run of a cell's length lies in one.
CELL = 20
RANK = 256
#: A telling word is in at most this share of the documents, or among the rarest of an item.
COMMON = 0.02
#: This share of an item's distinct words, and so many at least, are telling however many documents hold them.
RAREST, MIN_RAREST = 1 / 3, 5
MIN_COSINE = 0.25
MIN_SHARED = 3
MIN_COVERED = 0.7
MIN_ANSWER = 0.5
_CHUNK = 256
# Sums of so many tasks are added in one task; three levels are enough for two million tasks.
_FAN_IN, _LEVELS = 128, 3


def common_subsequence(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    table = np.zeros((len(a) + 1, len(b) + 1), dtype=np.int32)
    other = np.array(b)
    for i, x in enumerate(a):
        table[i + 1, 1:] = np.maximum(table[i, 1:], table[i, :-1] + (other == x))
        np.maximum.accumulate(table[i + 1], out=table[i + 1])
    i, j, places = len(a), len(b), []
    while i and j:
        if table[i, j] == table[i - 1, j]:
            i -= 1
        elif table[i, j] == table[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            places.append(i)
    return places[::-1]


def is_leak(item: list[int], telling: np.ndarray, around: list[int]) -> bool:
    """Whether most of an item stands in order in ``around``.

    Most of its telling words must be there too, as common words alone line up
    anywhere, and at least half of its last fifth, the answer.
    """
    places = common_subsequence(item, around)
    answer = max(1, len(item) // 5)
    return (
        len(places) >= MIN_COVERED * len(item)
        and telling[places].sum() >= MIN_COVERED * telling.sum()
        and sum(p >= len(item) - answer for p in places) >= MIN_ANSWER * answer
    )


def telling_words(items: list[np.ndarray], counts: np.ndarray, total: float) -> np.ndarray:
    """Which words of the vocabulary are telling, by the number of documents with each.

    Copies of an item make all its words frequent but keep their order, so its
    rarest words stay telling even if most documents hold the item.
    """
    telling = counts <= max(COMMON * total, 5)
    for item in items:
        own = np.unique(item)
        telling[own[np.argsort(counts[own], kind="stable")][: max(MIN_RAREST, math.ceil(RAREST * len(own)))]] = True
    return telling


class Passages:
    """Turns documents into passages over a vocabulary of word hashes; small enough to send to every task."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray):
        self.vocabulary, self.weights = vocabulary, weights

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place, -1)

    def telling(self, texts: pa.Array):
        """Telling words by cell: their numbers, where each cell with one begins among them, its document and place."""
        words = scan(texts, ALNUM, lower=True)
        found = self.numbers(words.hashes())
        at = np.flatnonzero((found >= 0) & (self.weights[found] > 0))
        doc = np.searchsorted(words.first, at, side="right") - 1
        cell = (at - words.first[doc]) // CELL
        heads = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(cell, prepend=-1) != 0))
        return words, found, found[at], heads, doc[heads], cell[heads]

    def pairs(self, heads: np.ndarray, doc: np.ndarray, cell: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
        """First and end telling word of every passage with enough of them."""
        ends = np.append(heads[1:], total)
        joined = np.zeros(len(heads), dtype=bool)
        joined[:-1] = (doc[1:] == doc[:-1]) & (cell[1:] == cell[:-1] + 1)
        ends = np.where(joined, np.append(ends[1:], total), ends)
        enough = ends - heads >= MIN_SHARED
        return np.flatnonzero(enough), ends[enough]


def latent_space(docs: DataFrame, passages: Passages, rank: int) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix of all passages, one row per word.

    One pass over the documents sums A'(A R) for a random matrix R, in pieces
    of the vocabulary; the Nystrom formula turns that sum into singular vectors.
    The tasks' sums are added in levels, so that no task adds more than a few hundred.
    """
    size = len(passages.vocabulary)
    rank = min(rank, size)
    random = np.random.default_rng(0).standard_normal((size, rank)).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, rank), dtype=np.float32)
        for part in text_slices(batches, 0):
            _, _, words, heads, doc, cell = passages.telling(part.column(0))
            which, ends = passages.pairs(heads, doc, cell, len(words))
            lengths = ends - heads[which]
            for low in range(0, len(which), 20_000):
                n = lengths[low : low + 20_000]
                row = np.repeat(np.arange(len(n)), n)
                word = words[np.arange(n.sum()) + np.repeat(heads[which[low : low + 20_000]] - (np.cumsum(n) - n), n)]
                weight = passages.weights[word][:, None].astype(np.float32)
                image = np.add.reduceat(random[word] * weight, np.cumsum(n) - n, axis=0)
                order = np.argsort(word, kind="stable")
                first = np.flatnonzero(np.diff(word[order], prepend=-1))
                total[word[order[first]]] += np.add.reduceat((image[row] * weight)[order], first, axis=0)
        for low in range(0, size, _CHUNK):
            if total[low : low + _CHUNK].any():
                yield pa.RecordBatch.from_arrays([pa.array([low]), pa.array([total[low : low + _CHUNK].astype(np.float64).tobytes()], pa.binary())], ["low", "part"])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x) for x in table["part"].to_pylist())
        return pa.table({"low": pa.array([key[0].as_py()]), "task": pa.array([key[1].as_py()]), "part": pa.array([total.tobytes()], pa.binary())})

    image = np.zeros((size, rank))
    parts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "low long, part binary")
    sums = parts.withColumn("task", F.spark_partition_id().cast("long"))
    for _ in range(_LEVELS):
        sums = sums.withColumn("task", F.floor(F.col("task") / _FAN_IN)).groupBy("low", "task").applyInArrow(add, "low long, task long, part binary")
    for row in sums.collect():
        part = np.frombuffer(row.part).reshape(-1, rank)
        image[row.low : row.low + len(part)] += part
    core = random.T.astype(np.float64) @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > 1e-6 * max(values.max(), 1e-12)
    left, sizes, _ = np.linalg.svd(image @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return left[:, sizes > 0]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``row``, a struct of the columns of ``docs``, and ``items``, the item_ids of the benchmark found in its text.

    ``benchmark`` has item_id and text; items without words are never found.
    Null and empty texts hold none, and every copy of a row is judged alike.
    """
    items = [r for r in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct().orderBy("item_id", "text").collect()]
    words = scan(pa.array([r.text for r in items], pa.string()), ALNUM, lower=True)
    hashes = words.hashes()
    vocabulary = np.unique(hashes) if len(hashes) else np.zeros(1, dtype=np.uint64)
    every = Passages(vocabulary, np.ones(len(vocabulary)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(vocabulary), dtype=np.int64), 0
        for part in text_slices(batches, 0):
            found = scan(part.column(0), ALNUM, lower=True)
            number, doc = every.numbers(found.hashes()), found.doc_of_word()
            seen = np.unique(doc[number >= 0] * len(vocabulary) + number[number >= 0])
            total += np.bincount(seen % len(vocabulary), minlength=len(vocabulary))
            rows += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total))), pa.array(np.append(rows, total))], ["word", "n"])

    counts = np.zeros(len(vocabulary) + 1)
    for row in docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row.word + 1] = row.n
    numbers = every.numbers(hashes)
    worded = [numbers[a:b] for a, b in zip(words.first, words.first[1:])]
    weights = np.where(telling_words(worded, counts[1:], counts[0]), np.log((counts[0] + 1) / (counts[1:] + 1)) + 1, 0)
    passages = Passages(vocabulary, weights)
    space = latent_space(docs, passages, RANK) * weights[:, None]
    texts = [x.tolist() for x in worded]
    centre = np.array([space[t].sum(axis=0) for t in texts]).reshape(len(texts), space.shape[1])
    centre = (centre / np.maximum(np.linalg.norm(centre, axis=1, keepdims=True), 1e-12)).astype(np.float32)
    space32, ids = space.astype(np.float32), [r.item_id for r in items]
    fields = [f"c{i}" for i in range(len(docs.columns))]
    kinds = ", ".join(f"{c}: {f.dataType.simpleString()}" for c, f in zip(fields, docs.schema))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            leaks: list[set[int]] = [set() for _ in range(len(part))]
            found, number, telling, heads, doc, cell = passages.telling(part.column(1))
            which, ends = passages.pairs(heads, doc, cell, len(telling))
            for low in range(0, len(which) if texts else 0, 20_000):
                chosen = which[low : low + 20_000]
                n = ends[low : low + 20_000] - heads[chosen]
                word = telling[np.arange(n.sum()) + np.repeat(heads[chosen] - (np.cumsum(n) - n), n)]
                place = np.add.reduceat(space32[word], np.cumsum(n) - n, axis=0)
                place /= np.maximum(np.linalg.norm(place, axis=1, keepdims=True), 1e-12)
                for p, item in zip(*(x.tolist() for x in np.nonzero(place @ centre.T >= MIN_COSINE))):
                    d = int(doc[chosen[p]])
                    if ids[item] in leaks[d]:
                        continue
                    begin, size = int(found.first[d]), len(texts[item])
                    start = begin + int(cell[chosen[p]]) * CELL
                    around = number[max(begin, start - size) : min(int(found.first[d + 1]), start + 2 * CELL + size)]
                    if len(np.intersect1d(around, texts[item])) >= 0.5 * len(set(texts[item])) and is_leak(texts[item], weights[texts[item]] > 0, around.tolist()):
                        leaks[d].add(ids[item])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([sorted(x) for x in leaks], pa.list_(pa.int64()))], ["row", "items"])

    packed = docs.select(F.struct(*(F.col(c).alias(f) for c, f in zip(docs.columns, fields))).alias("row"), F.col("text").cast("string").alias("text"))
    out = packed.mapInArrow(search, f"row struct<{kinds}>, items array<long>")
    return out.select(F.struct(*(F.col("row")[f].alias(c) for c, f in zip(docs.columns, fields))).alias("row"), "items")


def leak_report(spark, tables_dir: str) -> DataFrame:
    """Every pair of a document and an item of ``benchmark`` that it holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("row.doc_id", F.explode("items").alias("item_id"))
