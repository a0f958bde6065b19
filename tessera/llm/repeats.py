"""Remove long passages that occur more than once anywhere in a corpus.

Every window of ``size`` consecutive words gets a Rabin-Karp hash, and Spark
brings equal hashes of all documents together. Windows are shipped as packed
arrays, one per hash bucket and block of documents, not as rows: a window costs
about nine bytes. A hash that repeats inside a block is known there and sent
once, so a passage that a third of the corpus shares never gathers in one task.
Windows are 64-bit hashes; among n windows about n*n / 2**65 pairs match by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.wordscan import runs, scan, text_slices, window_hashes
from tessera.llm.workspace import Workspace
from tessera.runtime import read_table

WINDOW = 35


def _pack(hashes: np.ndarray, places: np.ndarray) -> tuple[bytes, bytes]:
    """Hashes without their top byte, which the bucket implies, and places; by byte column, which compresses well."""
    by_byte = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]
    return by_byte.T.tobytes(), places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _hashes(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 7, 8), dtype=np.uint8)
    out[:, :7] = np.frombuffer(data, dtype=np.uint8).reshape(7, -1).T
    return out.view("<u8").ravel()


def _places(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()


def repeated_spans(texts: DataFrame, size: int = WINDOW) -> DataFrame:
    """Word spans covered by windows that start at two places or more.

    ``texts`` has two long key columns, k1 and k2, and ``text``. Returns k1, k2
    and the arrays starts and ends (word numbers), one row per text with a span.
    """
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(8, (buckets - 1).bit_length() + 2)
    wide = "bucket int, block long, hashes binary, places binary, known binary, head binary"

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for part in text_slices(batches, 2):
            words = scan(part.column(2))
            where, hashes = window_hashes(words.hashes(), words.first, size)
            order = np.argsort(hashes, kind="stable")
            same = np.zeros(len(order) + 1, dtype=bool)
            same[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
            twice = np.zeros(len(order), dtype=bool)
            twice[order] = same[1:] | same[:-1]
            first = np.zeros(len(order), dtype=bool)
            first[order] = ~same[:-1]
            rows = []
            bucket = (hashes >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.int64)
            by_bucket = np.argsort(bucket, kind="stable")
            by_bucket = by_bucket[first[by_bucket]]
            borders = np.searchsorted(bucket[by_bucket], np.arange((1 << bits) + 1))
            for b in np.flatnonzero(np.diff(borders)):
                here = by_bucket[borders[b] : borders[b + 1]]
                known = twice[here]
                rows.append((int(b), block, *_pack(hashes[here[~known]], where[here[~known]]), _pack(hashes[here[known]], here[:0])[0], None))
            keys = np.concatenate([np.asarray(part.column(i), dtype="<i8") for i in (0, 1)])
            counts = np.array([len(part), int(twice.sum())], dtype="<i8")
            head = b"".join(x.tobytes() for x in (counts, keys, words.first.astype("<i8"), where[twice].astype("<u4")))
            rows.append((((block >> 32) * 7919 + block) % (1 << bits), block, None, None, None, head))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), *[pa.binary()] * 4])],
                ["bucket", "block", "hashes", "places", "known", "head"],
            )
            block += 1

    def match(table: pa.Table) -> pa.Table:
        heads = table.filter(pc.is_valid(table["head"])).select(["block", "head"])
        rows = table.filter(pc.is_null(table["head"]))
        sent = [_hashes(x) for x in rows["hashes"].to_pylist()]
        hashes = np.concatenate([np.zeros(0, "<u8"), *sent, *(_hashes(x) for x in rows["known"].to_pylist())])
        order = np.argsort(hashes, kind="stable")
        same = np.zeros(len(order) + 1, dtype=bool)
        same[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
        twice = np.zeros(len(order), dtype=bool)
        twice[order] = same[1:] | same[:-1]
        blocks, places, at = [], [], 0
        for block, x, data in zip(rows["block"].to_pylist(), sent, rows["places"].to_pylist()):
            found = _places(data)[twice[at : at + len(x)]]
            at += len(x)
            if len(found):
                blocks.append(block)
                places.append(found.tobytes())
        out = pa.table({"block": pa.array(blocks, pa.int64()), "places": pa.array(places, pa.binary()), "head": pa.nulls(len(blocks), pa.binary())})
        heads = heads.append_column("places", pa.nulls(len(heads), pa.binary())).select(["block", "places", "head"])
        return pa.concat_tables([out, heads])

    def join_spans(table: pa.Table) -> pa.Table:
        head = np.frombuffer(next(x for x in table["head"].to_pylist() if x is not None), dtype=np.uint8)
        n, known = head[:16].view("<i8").tolist()
        numbers = np.frombuffer(head[16 : 16 + 8 * (3 * n + 1)].tobytes(), dtype="<i8")
        k1, k2, first = numbers[:n], numbers[n : 2 * n], numbers[2 * n :]
        places = [np.frombuffer(x, dtype="<u4") for x in table["places"].to_pylist() if x is not None]
        starts = np.sort(np.concatenate([head[16 + 8 * (3 * n + 1) :].view("<u4"), *places])).astype(np.int64)
        # Spans of neighbouring texts must not join, so every text is moved on by one word.
        starts += np.searchsorted(first, starts, side="right") - 1
        starts, ends = runs(starts, starts + size)
        moved = first + np.arange(n + 1)
        doc = np.searchsorted(moved, starts, side="right") - 1
        have, lengths = np.unique(doc, return_counts=True)
        offsets = pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32))
        spans = [pa.ListArray.from_arrays(offsets, pa.array((x - moved[doc]).astype(np.int32))) for x in (starts, ends)]
        return pa.table({"k1": k1[have], "k2": k2[have], "starts": spans[0], "ends": spans[1]})

    sent = texts.select("k1", "k2", "text").mapInArrow(hash_windows, wide)
    matched = sent.groupBy("bucket").applyInArrow(match, "block long, places binary, head binary")
    return matched.groupBy("block").applyInArrow(join_spans, "k1 long, k2 long, starts array<int>, ends array<int>")


def cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut spans of words out of texts; input and output end in (text, starts, ends) and (text, n_words, n_removed)."""
    for batch in batches:
        at = batch.num_columns - 3
        for part in text_slices(iter([batch]), at):
            words = scan(part.column(at))
            texts, removed = part.column(at).to_pylist(), np.zeros(len(part), dtype=np.int64)
            spans = zip(part.column(at + 1).to_pylist(), part.column(at + 2).to_pylist())
            for i, (starts, ends) in enumerate(spans):
                if not starts:
                    continue
                low, high = words.text_start[i], words.text_start[i + 1]
                begins = np.append(words.starts[words.first[i] : words.first[i + 1]], high)
                kept, last = [], low
                for start, end in zip(starts, ends):
                    kept.append(words.data[last : begins[start]].tobytes())
                    last = begins[end]
                    removed[i] += end - start
                texts[i] = b"".join([*kept, words.data[last:high].tobytes()]).decode("utf-8")
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:at], pa.array(texts, pa.string()), pa.array(np.diff(words.first)), pa.array(removed)],
                [*part.schema.names[:at], "text", "n_words", "n_removed"],
            )


def remove_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text and any others) without its repeated passages.

    Every word under a window of ``size`` words that also starts elsewhere is
    cut, in all its places; the rest of a text stays as it is. Returns two
    columns: ``row``, a struct of the columns of ``docs`` with the new text,
    and ``words``, a struct of n_words and n_removed. Null texts stay null and
    shorter texts than a window stay whole; repeated rows lose the same words.
    """
    space = Workspace(docs.sparkSession, "repeats")
    keyed = docs.select(
        F.xxhash64("doc_id", "text").alias("k1"), F.xxhash64("text", "doc_id").alias("k2"), F.struct("*").alias("row"), F.col("text").alias("text")
    )
    spans = space.save(repeated_spans(keyed, size).dropDuplicates(["k1", "k2"]), "spans")
    others = [c for c in docs.columns if c != "text"]
    found = keyed.join(spans, ["k1", "k2"], "left").select(
        F.struct(*(F.col("row")[c].alias(f"c{i}") for i, c in enumerate(others))).alias("others"), "text", "starts", "ends"
    )
    kinds = ", ".join(f"c{i}: {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(others))
    cut = found.mapInArrow(cut_words, f"others struct<{kinds}>, text string, n_words long, n_removed long")
    place = {c: F.col("others")[f"c{i}"] for i, c in enumerate(others)} | {"text": F.col("text")}
    return cut.select(F.struct(*(place[c].alias(c) for c in docs.columns)).alias("row"), F.struct("n_words", "n_removed").alias("words"))


def repeat_removal_digest(spark, tables_dir: str) -> DataFrame:
    """What passage removal leaves of every text of ``documents``: word counts and a hash of the kept words."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("row.text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("row.doc_id", "words.n_words", "words.n_removed", F.sha2(words, 256).alias("kept_sha256"))
