import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import huffman, tokenfiles
from tessera.llm.tokens import Encoder

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, ids string, shard int"
# Invented rows: null and empty texts, a null and a repeated id, odd white space, a very long text.
ROWS = [
    (7, "It was, it's a  test.\nNext line", "x", 1),
    (3, None, None, None),
    (None, "no id", "y", 2),
    (5, "", "z", 3),
    (7, "again 7", "x", 1),
    (1, "long word " * 20_000, None, 0),
    (2, " lead and 　 trail <|endoftext|> ", None, 0),
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_the_tokenizer(name):
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list(" \n\ta1b'.,é× ١<|>"), 40)) for _ in range(2000)] + ["", "a  b", "\n\n x"]
    encoder = Encoder(os.path.join(TOKENIZERS, name), keep=500)
    for _ in range(2):
        ids, sizes = encoder.encode(pa.array(texts), 1)
        want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in texts]
        assert sizes.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 0, 21])
    lengths = huffman.code_lengths(counts)
    assert (lengths * counts).sum() == 132  # the cost of an unlimited Huffman tree
    limited = huffman.code_lengths(2 ** np.arange(12), limit=5)
    assert limited.max() == 5 and (2.0 ** -limited.astype(float)).sum() <= 1
    assert huffman.code_lengths(np.array([0, 4])).tolist() == [0, 1]


def test_codes_round_trip():
    rng = np.random.default_rng(1)
    sizes = np.array([0, 1, 5000, 0, 511, 512, 513])
    ids = (rng.pareto(0.6, sizes.sum()) * 3).clip(0, 30_000).astype(np.uint32)
    lengths = huffman.code_lengths(np.bincount(ids))
    data, offsets, marks = huffman.encode(ids, sizes, lengths, huffman.canonical(lengths)[1])
    assert huffman.decode(data, offsets, marks, sizes, lengths).tolist() == ids.tolist()


def test_files_hold_every_document_in_order(spark, tmp_path):
    tokenizer = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    encoded = tokenfiles.encode_texts(spark.createDataFrame(ROWS, SCHEMA), tokenizer).cache()
    tokenfiles.write_token_files(encoded, str(tmp_path / "files"), file_bytes=100)
    got = tokenfiles.read_token_files(spark, str(tmp_path / "files")).orderBy("shard", "offset").collect()
    assert [r.doc_id for r in got] == [None, 1, 2, 3, 5, 7, 7]
    plain = Encoder(tokenizer).tokenizer
    want = {(i, np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()) for i, t, *_ in ROWS}
    assert {(r.doc_id, bytes(r.ids)) for r in got} == want


def test_rows_of_one_id_span_files_of_bounded_size(spark, tmp_path):
    # Invented rows: a third share one id, some of them are equal, and one document is longer than a file.
    texts = [(5 if i % 3 == 0 else i, f"text {i % 40} " * (i % 7 + 1), "", 0) for i in range(1500)] + [(9, "long word " * 50_000, "", 0)]
    encoded = tokenfiles.encode_texts(spark.createDataFrame(texts, SCHEMA), os.path.join(TOKENIZERS, "word_bpe_49k.json")).cache()
    tokenfiles.write_token_files(encoded, str(tmp_path / "files"), file_bytes=4000)
    rows = tokenfiles.read_token_files(spark, str(tmp_path / "files")).orderBy("shard", "offset").collect()
    assert [r.doc_id for r in rows] == sorted(i for i, *_ in texts)
    assert sorted((r.doc_id, bytes(r.ids)) for r in rows) == sorted((r.doc_id, bytes(r.ids)) for r in encoded.collect())
    assert len({r.shard for r in rows if r.doc_id == 5}) > 2
    per_file = Counter(r.shard for r in rows)
    assert max(per_file.values()) <= 4000 // 25
    assert all(per_file[r.shard] == 1 for r in rows if r.n_tokens > 50_000)


def test_digest_over_tables(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = tokenfiles.token_file_digest(spark, str(tmp_path)).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 1, 2, 3, 5, 7, 7]
    assert got[0].start == 0 and all(b.start == a.start + a.n_tokens for a, b in zip(got, got[1:]))
    assert got[3].ids_crc32 == zlib.crc32((1).to_bytes(4, "little")) and got[3].n_tokens == 1


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert tokenfiles.token_file_digest(spark, str(tmp_path)).collect() == []
