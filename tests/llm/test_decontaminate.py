import numpy as np

from tessera.llm import decontaminate


def test_common_subsequence():
    assert decontaminate.common_subsequence([1, 2, 3, 4, 5], [9, 1, 3, 9, 5, 4]) in ([0, 2, 3], [0, 2, 4])


def test_exact_and_reworded_items_are_found(spark):
    """Invented texts; some hold an item, some an item with every sixth word changed, some only half of one."""
    rng = np.random.default_rng(12)
    text = lambda n: [f"w{int(i)}" for i in np.where(rng.random(n) < 0.4, rng.integers(0, 20, n), rng.integers(0, 20_000, n))]
    items = [text(int(n)) for n in rng.integers(15, 70, 30)]
    rows, want = [(i, " ".join(text(300)), "x") for i in range(300)], set()
    for i, item in enumerate(items):
        changed = [f"new{j}" if j % 6 == 2 else w for j, w in enumerate(item)]
        for kind, passage in enumerate((item, changed, item[: len(item) // 2])):
            doc_id = 1000 + 10 * i + kind
            rows.append((doc_id, " ".join(text(90)) + ".\n" + " ".join(passage).upper() + " " + " ".join(text(50)), "x"))
            want |= {(doc_id, i)} if kind < 2 else set()
    docs = spark.createDataFrame([*rows, (None, None, None), (5000, "", None)], "doc_id long, text string, items string").repartition(3)
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (99, None), (98, "")], "item_id long, text string")
    out = decontaminate.find_leaks(docs, benchmark).collect()
    assert len(out) == len(rows) + 2 and out[0].row.asDict().keys() == {"doc_id", "text", "items"}
    got = {(r.row.doc_id, item) for r in out for item in r["items"]}
    assert len(got - want) <= 1 and len(want - got) <= 2


def test_items_in_a_third_of_the_documents_and_of_everyday_words(spark):
    """Invented texts: one item stands in every third document, one of words that all documents use in a single one."""
    rng = np.random.default_rng(4)
    text = lambda n, size: " ".join(f"w{int(i)}" for i in rng.integers(0, size, n))
    copied, everyday = " ".join(f"item{i}" for i in range(30)), text(40, 60)
    rows = [(i, f"{text(150, 60)} {text(100, 9000)} {copied if i % 3 == 0 else ''} {everyday if i == 100 else ''} {text(50, 60)}") for i in range(600)]
    benchmark = spark.createDataFrame([(1, copied), (2, everyday)], "item_id long, text string")
    out = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    got = {(r.row.doc_id, item) for r in out for item in r["items"]}
    assert got == {(i, 1) for i in range(0, 600, 3)} | {(100, 2)}


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b c d")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert decontaminate.find_leaks(docs, items.limit(0)).collect()[0]["items"] == []
    assert decontaminate.find_leaks(docs.limit(0), items).count() == 0
