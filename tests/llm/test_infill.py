import hashlib
import re

import oracle
import pytest
from pyspark.sql import functions as F

from tessera.llm import infill


def plain(doc_id, text):
    """An example by its definition, one text at a time."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", text
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_their_definition_and_restore_the_text(spark):
    """Invented texts: marks and parts of marks, dollar signs, odd white space, characters beyond 16 bits."""
    texts = [None, "", " \n\t", "one", "a <S> b", "x < S> <P <", "cost $1 \\2 {3} ", "   a b\u0085 c\r\n d", "\U0001f600 \U0001f601️ é", "w " * 30, "<" * 9, "\n\nx"]
    rows = [(i * 13 + j, t, "x", 1) for i in range(25) for j, t in enumerate(texts)] + [(None, "null id text", "y", 2), (5, "twice", "z", 3), (5, "twice", "z", 3)]
    made = infill.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string, n int"))
    got = made.select("row.*", "example", infill.restore(F.col("example.output"), F.col("example.form")).alias("back")).collect()
    assert sorted((tuple(r)[:4] for r in got), key=repr) == sorted(rows, key=repr)
    assert {r.example.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r.example) == plain(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_very_long_texts(spark):
    long = "".join(f" wörd{i}\n" for i in range(400_000))
    rows = [(i, long) for i in range(6)] + [(i, "x" * 2_000_000) for i in range(6, 12)] + [(i, " " * 2_000_000) for i in range(12, 18)]
    got = infill.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(tuple(r.example) == plain(r.row.doc_id, r.row.text) for r in got)


@pytest.mark.parametrize("share, first, forms", [(0, 50, {"plain"}), (100, 0, {"psm"}), (100, 100, {"spm"})])
def test_shares(spark, share, first, forms):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some words in a row").alias("text"))
    assert {r.example.form for r in infill.fill_in_middle(docs, share, first).collect()} == forms


def test_digest_equals_sql(spark, data_dir):
    oracle.assert_matches_sql(infill.infill_digest(spark, data_dir), data_dir, infill.INFILL_SQL)


def test_empty_table(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
