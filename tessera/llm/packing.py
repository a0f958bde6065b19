"""Pack documents into training sequences of a fixed length with little padding.

Documents are cut into pieces of the sequence length; a whole piece is a sequence
of its own, and what remains of each document is packed by cutting-stock column
generation over the histogram of lengths. Lengths are rounded up to a small
grain there, so the histogram, the linear program and the table of slots have a
fixed greatest size however many documents there are. The few pieces left by
rounding the program's solution are laid end to end and cut at sequence borders,
the last of them into lengths that are powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.cuttingstock import solve
from tessera.llm.tokenfiles import END_ID
from tessera.llm.tokens import encoder, id_bytes
from tessera.llm.wordscan import text_slices
from tessera.llm.workspace import Workspace
from tessera.operators.ranking import rank_rows
from tessera.runtime import read_table

LENGTH = 2048
#: Size classes of pieces; more of them waste less room and make a larger linear program.
CLASSES = 128


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Token ids of whole texts (column ``text``), cut every ``length`` ids.

    Columns: doc_id, doc_tokens (with the end id), start, length, ids (binary,
    little-endian unsigned 32-bit). A null or empty text is its end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, 1 << 20):
            ids, sizes = encoder(tokenizer).encode(part.column(1), end_id)
            pieces = -(-sizes // length)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            lengths = np.minimum(sizes[doc] - start, length)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(doc)), *map(pa.array, (sizes[doc], start, lengths)), id_bytes(ids, lengths)],
                ["doc_id", "doc_tokens", "start", "length", "ids"],
            )

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, doc_tokens long, start long, length long, ids binary")


def slots(histogram: dict[int, int], capacity: int) -> tuple[list[tuple[int, ...]], int, dict[int, int]]:
    """Which ranks of every size class go to which sequences.

    Returns rows (class, first rank, end rank, first sequence, sequences, slot),
    the number of sequences, and the ranks of each class that got a place. Rank
    r of a row's class lies in sequence first + (r - first rank) % sequences.
    """
    sizes = np.array(sorted(histogram), dtype=np.int64)
    if not len(sizes):
        return [], 0, {}
    patterns, times = solve(sizes, np.array([histogram[s] for s in sizes.tolist()]), capacity)
    placed, rows, sequences = dict.fromkeys(sizes.tolist(), 0), [], 0
    for pattern, n in zip(patterns.tolist(), times.tolist()):
        slot = 0
        for size, copies in zip(sizes.tolist(), pattern):
            if copies:
                rows.append((size, placed[size], placed[size] + copies * n, sequences, n, slot))
                placed[size] += copies * n
                slot += copies
        sequences += n
    return rows, sequences, placed


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Give every piece of ``token_pieces`` a sequence_id and an offset in that sequence.

    ``pieces`` is read several times and must have a unique column ``piece``, so
    it should be a written table. A few pieces are cut further. Sequences hold
    at most ``length`` ids. Equal documents are packed like any others.
    """
    spark = pieces.sparkSession
    grain = max(1, length // CLASSES)
    rest = pieces.where(F.col("length") < length).select("piece", "length", F.ceil(F.col("length") / grain).alias("class"))
    histogram = {r["class"]: r["n"] for r in rest.groupBy("class").agg(F.count("*").alias("n")).collect()}
    rows, sequences, placed = slots(histogram, length // grain)
    classes, before = [], 0
    for size in sorted(histogram):
        classes.append((size, before, placed[size]))
        before += histogram[size]
    # Both small tables are bounded by the number of size classes, so they can always be broadcast.
    class_table = F.broadcast(spark.createDataFrame(classes, "class long, before long, placed long"))
    slot_table = F.broadcast(spark.createDataFrame(rows, "class long, low long, high long, first long, n long, slot long"))
    ranked = rank_rows(rest, [F.col("class"), F.col("piece")]).join(class_table, "class")
    ranked = ranked.select("piece", "length", "class", (F.col("rank") - 1 - F.col("before")).alias("r"), "placed")

    turn = F.col("r") - F.col("low")
    in_order = Window.partitionBy("sequence_id").orderBy("slot")
    by_pattern = (
        ranked.join(slot_table, "class")
        .where((F.col("r") >= F.col("low")) & (F.col("r") < F.col("high")))
        .select("piece", "length", (F.col("first") + turn % F.col("n")).alias("sequence_id"), (F.col("slot") + F.floor(turn / F.col("n"))).alias("slot"))
        .select("piece", F.lit(0).cast("long").alias("skip"), "length", "sequence_id", (F.sum("length").over(in_order) - F.col("length")).alias("offset"))
    )

    # Fewer pieces than the patterns of one solution hold, whatever the input.
    left = ranked.where(F.col("r") >= F.col("placed")).select("piece", "length", "class", "r")
    total = left.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    full, tail = divmod(total, length)
    ends = [full * length]
    for bit in reversed(range(length.bit_length())):
        if tail & 1 << bit:
            ends.append(ends[-1] + (1 << bit))
    low = F.sum("length").over(Window.orderBy("class", "r")) - F.col("length")
    border = (F.floor(F.col("low") / length) + 1) * length
    points = F.filter(F.array(border, *(F.lit(e).cast("long") for e in ends)), lambda x: (x > F.col("low")) & (x < F.col("low") + F.col("length")) & ((x <= ends[0]) | x.isin(ends)))
    laid = left.withColumn("low", low).withColumn("cuts", F.array_sort(F.array_distinct(F.concat(F.array("low"), points))))
    cut = laid.select("piece", "length", "low", F.posexplode("cuts").alias("i", "at"), "cuts").withColumn(
        "end", F.coalesce(F.try_element_at("cuts", F.col("i") + 2), F.col("low") + F.col("length"))
    )
    start = F.greatest(*(F.when(F.col("at") >= e, F.lit(e)).otherwise(F.lit(0)) for e in ends), F.lit(0))
    number = sum((F.when(F.col("at") >= e, 1).otherwise(0) for e in ends[1:]), F.least(F.floor(F.col("at") / length), F.lit(full)))
    laid_out = cut.select(
        "piece",
        (F.col("at") - F.col("low")).alias("skip"),
        (F.col("end") - F.col("at")).alias("length"),
        (number + sequences).cast("long").alias("sequence_id"),
        (F.col("at") - F.when(F.col("at") < ends[0], F.floor(F.col("at") / length) * length).otherwise(start)).cast("long").alias("offset"),
    )
    places = by_pattern.unionByName(laid_out).withColumnRenamed("length", "part")
    ids = F.when(F.col("part") == F.col("length"), F.col("ids")).otherwise(F.expr("substring(ids, int(4 * skip + 1), int(4 * part))"))
    shared = pieces.where(F.col("length") < length).join(places, "piece")
    count = full + len(ends) + sequences
    return shared.select(
        "doc_id", "doc_tokens", (F.col("start") + F.col("skip")).alias("start"), F.col("part").alias("length"), ids.alias("ids"), "sequence_id", "offset"
    ).unionByName(
        pieces.where(F.col("length") == length).select(
            "doc_id", "doc_tokens", "start", "length", "ids", (F.col("piece") + count).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
        )
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences of at most 2048 ids from all texts: one row per piece, with its ids.

    Columns: doc_id, doc_tokens, start, length, ids, sequence_id, offset. Other
    columns of ``docs`` are left behind. Rows with null or repeated ids are
    packed like any others; an empty table gives no rows.
    """
    space = Workspace(docs.sparkSession, "packing")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, tokenizer).withColumn("piece", F.monotonically_increasing_id())
    return pack(space.save(pieces, "pieces"))


def packing_digest(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every text of ``documents`` lies, with the CRC-32 of its ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_dir)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
