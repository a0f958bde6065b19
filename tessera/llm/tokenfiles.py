"""Token-id files: every document's ids, Huffman-coded, in ascending order of document id.

Layout of a file (integers little-endian)::

    magic "TSRHUF01" | n_docs, n_symbols, n_marks, n_bytes: int64
    ids of documents: int64 x n_docs | flags, 1 = null id: uint8 x n_docs
    ids per document: int64 x n_docs | start byte of each document: int64 x (n_docs + 1)
    checkpoints, bit offset in the document of every 512th id: int64 x n_marks
    code length of every token id: uint8 x n_symbols | code bytes

Codes are canonical, so their lengths alone define them. Each document begins at
a byte boundary and can be decoded alone, from any of its checkpoints. Files are
folders ``shard=N`` in ascending order of document id, with gaps in their numbers.
A file is bounded in bytes, whatever the ids: rows with one id may span several
files, and only a single longer document makes a longer file. One byte after the
code bytes ends the file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import huffman
from tessera.llm.tokens import encoder, id_bytes
from tessera.llm.wordscan import text_slices
from tessera.llm.workspace import Workspace
from tessera.runtime import read_table

MAGIC = b"TSRHUF01"
END_ID = 1
#: A file is closed once it holds so many bytes.
FILE_BYTES = 8 << 20
#: Beyond so many files a task writes several of them.
MAX_TASKS = 20_000


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Token ids of whole texts: doc_id, n_tokens and ids (little-endian unsigned 32-bit), end id included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, 1 << 20):
            ids, sizes = encoder(tokenizer).encode(part.column(1), end_id)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), id_bytes(ids, sizes)], ["doc_id", "n_tokens", "ids"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def id_counts(encoded: DataFrame) -> np.ndarray:
    """How often every token id occurs, over all documents; one entry per id of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for part in text_slices(batches, 0):
            found = np.bincount(_ids(part.column(0)))
            if len(found) > len(total):
                total = np.concatenate((total, np.zeros(len(found) - len(total), dtype=np.int64)))
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = (rows.column(c).to_numpy() for c in ("id", "n"))
    counts = np.zeros(int(ids.max()) + 1 if len(ids) else 1, dtype=np.int64)
    counts[ids] = n
    return counts


def _ids(column: pa.Array) -> np.ndarray:
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    return np.frombuffer(raw, dtype="<u4")[offsets[0] // 4 : offsets[-1] // 4] if raw is not None else np.zeros(0, "<u4")


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def _token_file(rows: pa.Table, lengths: np.ndarray) -> bytes:
    """One file of coded documents, in the order given."""
    code, marks = (b"".join(rows[c].to_pylist()) for c in ("code", "marks"))
    ends = np.concatenate(([0], np.cumsum(np.asarray(pc.binary_length(rows["code"]), dtype=np.int64))))
    return b"".join(
        [
            MAGIC,
            np.array([len(rows), len(lengths), len(marks) // 8, len(code)], dtype="<i8").tobytes(),
            np.asarray(rows["doc_id"].fill_null(0), dtype="<i8").tobytes(),
            np.asarray(pc.is_null(rows["doc_id"])).astype(np.uint8).tobytes(),
            np.asarray(rows["n_tokens"], dtype="<i8").tobytes(),
            ends.astype("<i8").tobytes(),
            marks,
            lengths.tobytes(),
            code,
        ]
    )


def bounded_groups(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Successive rows in groups of at most ``limit`` bytes; a longer row is a group of its own."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(sum(np.asarray(pc.binary_length(batch[c]), dtype=np.int64) for c in ("code", "marks")) + 25)
        low = 0
        while low < len(batch):
            before = ends[low - 1] if low else 0
            high = int(np.searchsorted(ends, before + limit - size, side="right"))
            if high <= low and not held:
                high = low + 1
            if high > low:
                held.append(batch.slice(low, high - low))
                size += int(ends[high - 1] - before)
                low = high
            if low < len(batch):
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def write_token_files(encoded: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write the ids of ``encode_texts`` to ``path`` as token files.

    ``encoded`` is read twice, so it should be a written table. Documents are coded
    before they are sorted, which moves a quarter of the bytes. Rows with a null id
    come first. Rows with equal ids are ordered by a hash of their codes and then
    by their place in the table, so that the rows of one id can be sorted by many tasks.
    """
    counts = id_counts(encoded)
    lengths = huffman.code_lengths(counts)
    codes = huffman.canonical(lengths)[1]
    tasks = min(MAX_TASKS, int(counts @ lengths[: len(counts)].astype(np.int64)) // 8 // file_bytes + 1)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            sizes = np.asarray(batch.column(1), dtype=np.int64)
            data, offsets, marks = huffman.encode(_ids(batch.column(2)), sizes, lengths, codes)
            per_doc = np.concatenate(([0], np.cumsum(-(-sizes // huffman.STRIDE))))
            columns = [batch.column(0), batch.column(1), _binary(data, offsets), _binary(marks.astype("<i8"), per_doc * 8)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "code", "marks"])

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, rows in enumerate(bounded_groups(batches, file_bytes)):
            yield pa.RecordBatch.from_arrays([pa.array([first + number]), pa.array([_token_file(rows, lengths)], pa.binary())], ["shard", "file"])

    space = Workspace(encoded.sparkSession, "token-codes")
    coded = encoded.mapInArrow(code, "doc_id long, n_tokens long, code binary, marks binary")
    # Written first, as sorting by range reads its input twice.
    coded = space.save(coded.select("*", F.xxhash64("code").alias("hash"), F.monotonically_increasing_id().alias("place")), "codes")
    order = [F.asc_nulls_first("doc_id"), F.asc("hash"), F.asc("place")]
    ranged = coded.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("doc_id", "n_tokens", "code", "marks")
    # Spark's text writer stores a value's bytes as they are, on any file system and with its commit protocol.
    written = ranged.mapInArrow(files, "shard long, file binary").select("shard", F.col("file").cast("string").alias("value"))
    written.write.partitionBy("shard").text(path)
    space.drop("codes")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: shard, position in the shard's id stream, doc_id, n_tokens and ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, body in zip(batch.column(0), batch.column(1)):
                raw = np.frombuffer(body.as_buffer(), dtype=np.uint8)
                if raw[:8].tobytes() != MAGIC:
                    raise ValueError("not a token file")
                docs, symbols, n_marks, n_bytes = raw[8:40].view("<i8").tolist()
                cuts = np.cumsum([40, 8 * docs, docs, 8 * docs, 8 * docs + 8, 8 * n_marks, symbols, n_bytes])
                ids, null, sizes, ends, marks, lengths, code = (raw[a:b] for a, b in zip(cuts, cuts[1:]))
                sizes, ends, marks = (np.frombuffer(x.tobytes(), dtype="<i8") for x in (sizes, ends, marks))
                tokens = huffman.decode(code, ends, marks, sizes, lengths)
                starts = np.cumsum(sizes) - sizes
                for low in range(0, docs, 2048):
                    part = slice(low, low + 2048)
                    n = sizes[part]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(n), shard.as_py(), dtype=np.int64)),
                            pa.array(starts[part]),
                            pa.array(np.frombuffer(ids.tobytes(), dtype="<i8")[part], mask=null[part].astype(bool)),
                            pa.array(n),
                            id_bytes(tokens[starts[low] : starts[low] + n.sum()], n),
                        ],
                        ["shard", "offset", "doc_id", "n_tokens", "ids"],
                    )

    if not any(True for _ in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path").take(1)):
        return spark.createDataFrame([], "shard long, offset long, doc_id long, n_tokens long, ids binary")
    files = spark.read.format("binaryFile").load(path).select(F.col("shard").cast("long"), "content")
    return files.mapInArrow(run, "shard long, offset long, doc_id long, n_tokens long, ids binary")


def token_file_digest(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` to token files and describe what the files hold.

    Per document, as read back: its position in the stream of all ids, its number
    of ids with the end id, and their CRC-32. A null or empty text has the end id
    alone; an empty table gives no rows.
    """
    space = Workspace(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = space.save(encode_texts(read_table(spark, tables_dir, "documents"), tokenizer), "ids")
    write_token_files(encoded, f"{space.path}/files")
    space.drop("ids")
    digest = space.save(
        read_token_files(spark, f"{space.path}/files").select("shard", "offset", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32")), "digest"
    )
    # One row per file, so the unpartitioned window stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = digest.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return digest.join(shards, "shard").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
