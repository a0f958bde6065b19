"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A split by distance to a vantage point cannot prune far in 64 dimensions, where
most fingerprints lie about 32 bits from anywhere. The search therefore starts
from four blocks of 16 bits: two fingerprints within three bits agree in at
least one block, so that their distance there is zero, no shard border lies
between them, and nothing needs copying across borders. Inside a shard,
vantage-point trees over all 64 bits find the close pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.components import components, forest
from tessera.llm.vptree import links
from tessera.llm.wordscan import SPACED, scan, text_slices
from tessera.llm.workspace import Workspace
from tessera.runtime import read_table

SHINGLE = 3
MAX_BITS = 3
BLOCKS = 4
SEED = 42


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """SimHash of every text: each bit is set if it is set in over half of the shingles' hashes.

    Shingles are runs of ``shingle`` lower-cased words joined by a space, repeats
    included; a shorter text is one shingle, and a text without words gives zero.
    """
    words = scan(texts, lower=True)
    n = len(words.starts)
    # One space between words: keep the words' bytes and the first byte behind each.
    keep = SPACED[words.data]
    spaces = words.ends[:-1][words.ends[:-1] < words.starts[1:]] if n else words.ends
    keep[spaces] = True
    moved = np.concatenate(([0], np.cumsum(keep)))
    raw = np.where(SPACED[words.data], words.data, 0x20).astype(np.uint8)[keep].tobytes()
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    ends_at = np.cumsum(shingles)
    first = np.repeat(words.first[:-1] - (ends_at - shingles), shingles) + np.arange(shingles.sum())
    last = np.minimum(first + shingle, np.repeat(words.first[1:], shingles)) - 1
    spans = zip(moved[words.starts[first]].tolist(), moved[words.ends[last]].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[s:e], SEED) for s, e in spans), dtype=np.uint64, count=len(first))
    votes = np.zeros((len(texts), 64), dtype=np.int64)
    doc = np.repeat(np.arange(len(texts)), shingles)
    for low in range(0, len(hashes), 1 << 16):
        part = hashes[low : low + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        heads = np.flatnonzero(np.diff(doc[low : low + (1 << 16)], prepend=-1))
        votes[doc[low + heads]] += np.add.reduceat(np.unpackbits(part, axis=1), heads, axis=0, dtype=np.int32)
    bits = np.packbits(2 * votes > shingles[:, None], axis=1)
    return bits.view(">u8").ravel().astype(np.uint64)


def add_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, of any type, and the fingerprint of ``text`` as a long, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, 2 << 20):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(fingerprints(part.column(1), shingle).view(np.int64))], ["doc_id", "fp"])

    chosen = docs.select("doc_id", "text")
    return chosen.mapInArrow(run, StructType([chosen.schema["doc_id"], StructField("fp", LongType())]))


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` bits of each other."""
    if max_bits >= BLOCKS:
        raise ValueError(f"{BLOCKS} blocks find pairs within {BLOCKS - 1} bits")
    width = 64 // BLOCKS
    mask = (1 << width) - 1
    shards = prints.select("fp", F.posexplode(F.array(*(F.shiftrightunsigned("fp", width * i).bitwiseAND(mask) for i in range(BLOCKS)))).alias("block", "value"))
    sorted_shards = shards.select((F.col("value") * BLOCKS + F.col("block")).alias("shard"), "fp").repartition("shard").sortWithinPartitions("shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_shard, held = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def close(shard: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            heads = np.flatnonzero(np.diff(shard, prepend=-1))
            sizes = np.diff(np.append(heads, len(shard)))
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i in np.flatnonzero(sizes > 512):
                a, b = links(fp[heads[i] : heads[i] + sizes[i]], max_bits)
                left.append(a)
                right.append(b)
            # Small shards are searched together: each fingerprint with the next, the second next, and so on.
            small = np.repeat(sizes <= 512, sizes)
            after = np.repeat(heads + sizes, sizes) - np.arange(len(fp)) - 1
            here = np.flatnonzero(small & (after > 0))
            step = 1
            while len(here):
                near = here[np.bitwise_count(fp[here] ^ fp[here + step]) <= max_bits]
                left.append(fp[near])
                right.append(fp[near + step])
                step += 1
                here = here[after[here] >= step]
            a, b = forest(np.concatenate(left), np.concatenate(right))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            shard = np.concatenate((held_shard, np.asarray(batch.column(0))))
            fp = np.concatenate((held, np.asarray(batch.column(1))))
            done = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
            if done:
                yield close(shard[:done], fp[:done])
            held_shard, held = shard[done:], fp[done:]
        if len(held):
            yield close(held_shard, held)

    return sorted_shards.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fp and component_id of every row of ``docs`` (doc_id, text).

    Rows belong together if a chain of fingerprints within ``max_bits`` bits
    links them; component_id is the smallest doc_id among them, which may be of
    any type that has an order. Null and empty
    texts have fingerprint zero and are linked like any others. Null ids never
    name a component unless it has no other.
    """
    space = Workspace(docs.sparkSession, "simhash")
    prints = space.save(add_fingerprints(docs, shingle), "prints")
    distinct = space.save(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct")
    found = components(close_links(distinct.select("fp"), max_bits), space)
    roots = distinct.join(found.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    names = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    # A written table lets Spark split the rows of a fingerprint that very many documents share.
    labels = space.save(roots.join(names, "root").select("fp", "component_id"), "labels")
    return prints.join(labels, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_digest(spark, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
