import numpy as np

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    """Invented documents: clean ones, near copies, a shared passage, a benchmark item, junk and nulls."""
    rng = np.random.default_rng(3)
    text = lambda n: " ".join(f"word{int(i)}" for i in rng.integers(0, 9000, n))
    shared, item, copy = text(60), text(40), text(400)
    rows = [(i, text(200)) for i in range(40)]
    rows += [(100 + i, f"{text(150)} {shared}") for i in range(3)] + [(200, f"{text(150)} {item}")]
    rows += [(300 + i, copy + (" end" if i else "")) for i in range(4)] + [(400, "spam " * 90), (401, None), (402, ""), (None, text(90))]
    spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
    kept = {r.doc_id: r for r in docs.collect()}
    assert kept.keys() == {*range(40), 100, 101, 102, 300, None}
    assert all(len(kept[i].text.split()) == 150 for i in (100, 101, 102))
    assert kept[5].text == dict(rows)[5] and kept[100].n_chars == len(kept[100].text)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept.keys()


def test_one_row_of_each_group_whatever_its_ids(spark):
    """Invented documents: unlike texts with null and with equal ids, and copies of some under the same and other ids."""
    rng = np.random.default_rng(8)
    texts = [" ".join(f"word{int(i)}" for i in rng.integers(0, 9000, 300)) for _ in range(12)]
    rows = [(None, t) for t in texts[:5]] + [(7, t) for t in texts[5:10]] + [(1, texts[10]), (2, texts[11])]
    rows += [(None, texts[0]), (7, texts[5]), (7, texts[10]), (3, texts[6]), (None, texts[7] + " end"), (9, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted(((r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()), key=str)
    want = [(None, t) for t in (texts[0], *texts[2:5])] + [(9, texts[1]), (3, texts[6]), (1, texts[10]), (2, texts[11])] + [(7, texts[i]) for i in (5, 7, 8, 9)]
    assert got == sorted(want, key=str)
