"""Shards of bounded size by extendible hashing.

A directory maps prefixes of a row's hash to shards. It starts with one shard
for everything; a shard over the byte limit splits on the next bit, and only
such shards do. The hash is that of the id followed by that of id and text, so
different texts under one id split too. Rows equal in both share all bits; if
they outgrow a shard, they are dealt over numbered pages of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace
from tessera.runtime import read_table

SHARD_BYTES = 64 << 20
_HASH_BYTES = 16


def number_equal_rows(rows: DataFrame, space: Workspace) -> DataFrame:
    """Add ``number``, from 0, to rows of equal ``hash``, however many there are.

    They are written in order of hash per partition; the numbers go on from one
    partition to the next by a table with a row per hash and partition.
    """
    placed = rows.sortWithinPartitions("hash").select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
    placed = space.save(placed, "equal-rows")
    before = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("hash", "part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    parts = parts.select("hash", "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(parts, ["hash", "part"]).withColumn("number", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def assign_shards(sizes: DataFrame, limit: int, space: Workspace) -> DataFrame:
    """Shard of every row of ``sizes`` (hash: 16 bytes, bytes: long), as ``shard`` next to its columns.

    Sizes are summed for eight further bits at a time, and the shallowest of
    these depths at which a shard fits is taken. Rows still in oversized shards
    go on to the next byte of the hash. A row that is itself over the limit
    ends in a shard of its own. Rows with equal hashes, which are equal rows, are
    numbered and fill one page after the other.
    """
    parts, rest = [], sizes
    for used in range(_HASH_BYTES):
        cell, byte = F.substring("hash", 1, used + 1), F.conv(F.hex(F.substring("hash", used + 1, 1)), 16, 10).cast("int")
        cells = rest.groupBy(cell.alias("cell"), F.substring("hash", 1, used).alias("parent"), byte.alias("byte")).agg(F.sum("bytes").alias("size"), F.count("*").alias("rows"))
        shards = F.lit(None).cast("string")
        for depth in reversed(range(9)):
            group = Window.partitionBy("parent", F.shiftright("byte", 8 - depth))
            bits = F.concat(F.hex("parent"), F.lit("-"), F.substring(F.lpad(F.bin("byte"), 8, "0"), 1, depth))
            fits = F.sum("size").over(group) <= limit
            if depth == 8:
                fits = fits | (F.sum("rows").over(group) == 1) | F.lit(used == _HASH_BYTES - 1)
            shards = F.when(fits, bits).otherwise(shards)
        paged = F.lit(used == _HASH_BYTES - 1) & (F.col("size") > limit) & (F.col("rows") > 1)
        directory = space.save(cells.select("cell", shards.alias("shard"), paged.alias("paged")), f"directory-{used}")
        placed = rest.withColumn("cell", cell).join(directory, "cell").drop("cell")
        if used == _HASH_BYTES - 1:
            page = F.floor(F.col("number") / F.greatest(F.lit(1), F.floor(limit / F.col("bytes"))))
            dealt = number_equal_rows(placed.where("paged"), space).withColumn("shard", F.concat("shard", F.lit("-"), page.cast("string")))
            parts.append(dealt.select(*sizes.columns, "shard"))
            placed = placed.where("not paged")
        placed = placed.drop("paged")
        parts.append(placed.where("shard is not null"))
        if directory.where("shard is null").isEmpty():
            break
        rest = placed.where("shard is null").drop("shard")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Write ``docs`` into one folder per shard of at most ``limit`` bytes of text, and read them back.

    Returns ``row``, a struct of the columns of ``docs``, ``bytes`` and ``shard``:
    the hash prefix, in whole bytes and further bits. Null texts count no bytes.
    """
    space = Workspace(docs.sparkSession, "shards")
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    row_hash = F.concat(*(F.lpad(F.hex(F.xxhash64(*c)), 16, "0") for c in (["doc_id"], ["doc_id", "text"])))
    sized = docs.select(F.struct("*").alias("row"), text_bytes.alias("bytes"), F.unhex(row_hash).alias("hash"))
    placed = assign_shards(sized, limit, space).select("row", "bytes", F.concat(F.lit("h"), "shard").alias("shard"))
    # Rebalancing gathers a small shard in one file and splits a large one over several tasks.
    placed.hint("rebalance", "shard").write.partitionBy("shard").option("compression", "zstd").parquet(f"{space.path}/shards")
    return docs.sparkSession.read.schema(placed.schema).parquet(f"{space.path}/shards")


def shard_digest(spark, tables_dir: str) -> DataFrame:
    """Write all ``documents`` into shards and tell which one holds each."""
    return write_shards(read_table(spark, tables_dir, "documents")).select("row.doc_id", "shard", "bytes")
