import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import cuttingstock, packing
from tessera.llm.tokens import Encoder

PIECES = "doc_id long, doc_tokens long, start long, length long, ids binary, piece long"


def test_pricing_equals_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(20):
        sizes, values = np.array([2, 3, 5]), rng.random(3)
        best = max(
            values @ (a, b, c) for a in range(7) for b in range(5) for c in range(3) if 2 * a + 3 * b + 5 * c <= 12
        )
        pattern = cuttingstock.price(values, sizes, 12)
        assert pattern @ sizes <= 12 and values @ pattern == pytest.approx(best)


def test_column_generation_finds_a_perfect_packing():
    patterns, times = cuttingstock.solve(np.array([3, 4, 7]), np.array([2000, 1000, 1000]), 10)
    # 3 + 7 and 3 + 3 + 4 fill bins exactly; the least number of bins is 17000 / 10 by volume.
    assert (patterns @ (3, 4, 7) <= 10).all() and (times @ patterns <= (2000, 1000, 1000)).all()
    assert times.sum() == pytest.approx((times @ patterns) @ (3, 4, 7) / 10, rel=0.1)


@pytest.mark.parametrize("n", [0, 1, 50, 6000])
def test_pieces_fill_sequences_without_gaps(spark, n):
    rng = np.random.default_rng(n)
    sizes = [64 if i % 3 == 0 else int(rng.integers(1, 65)) for i in range(n)]
    rows = [(i % 7 or None, s, 0, s, np.arange(s, dtype="<u4").tobytes(), i) for i, s in enumerate(sizes)]
    pieces = spark.createDataFrame(rows, PIECES).withColumn("doc_tokens", F.col("piece"))
    by_sequence, by_piece = defaultdict(list), defaultdict(list)
    for r in packing.pack(pieces, 64).collect():
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_piece[r.doc_tokens].append((r.start, r.length))
        assert np.frombuffer(r.ids, "<u4").tolist() == list(range(r.start, r.start + r.length))
    used = {}
    for parts in (*by_sequence.values(), *by_piece.values()):
        at = 0
        for low, length in sorted(parts):
            assert low == at and length > 0
            at += length
    assert {k: sum(x[1] for x in v) for k, v in by_piece.items()} == dict(enumerate(sizes))
    used = [sum(x[1] for x in parts) for parts in by_sequence.values()]
    padding = sum(64 - u for u in used if u & (u - 1))
    assert max(used, default=0) <= 64 and padding <= 0.06 * sum(used)


def test_digest_over_odd_rows(spark, tmp_path):
    # Invented rows: null and empty texts, null and repeated ids, a clashing extra column, a long text.
    rows = [(1, "a b " * 5000, 1), (None, None, 2), (3, "", 3), (1, "a b " * 5000, 1), (4, "short one", None)]
    spark.createDataFrame(rows, "doc_id long, text string, piece int").write.parquet(str(tmp_path / "documents.parquet"))
    got = packing.packing_digest(spark, str(tmp_path)).collect()
    plain = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).tokenizer
    for doc_id, text, _ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        mine = [r for r in got if r.doc_id == doc_id]
        assert {r.doc_tokens for r in mine} == {len(ids)}
        assert sum(r.length for r in mine) == len(ids) * sum(r[0] == doc_id for r in rows)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in mine)
