import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import repeats


def brute_force(rows, size):
    """Kept words of each text, by counting every window as a tuple."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    for (doc_id, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        yield doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Invented texts: shared passages, copies, repeats in one text, odd white space, null, empty and long texts."""
    rng = np.random.default_rng(8)
    text = lambda n: " ".join(f"wörd{i}" for i in rng.integers(0, 5000, n))
    shared, copy = text(60), text(200)
    out = [(i, text(150)) for i in range(30)]
    out += [(100 + i, f"{text(40)}\n{shared}\t {text(i)}") for i in range(20)]
    out += [(200 + i, copy) for i in range(50)] + [(300, copy), (300, copy), (None, shared)]
    out += [(400, "a " * 3000), (401, None), (402, ""), (403, "  \n"), (404, text(34)), (405, text(20_000) + " " + shared)]
    return out


def test_digest_equals_brute_force(spark, rows, tmp_path):
    spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, k1 int, starts string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = repeats.repeat_removal_digest(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(brute_force(rows, 35), key=repr)


def test_other_columns_and_white_space_stay(spark):
    passage = " ".join(map(str, range(40)))
    data = [(1, f"head\n\n{passage}\ttail  end", 7), (2, f"{passage} x", 8), (3, None, None)]
    out = repeats.remove_repeats(spark.createDataFrame(data, "doc_id long, text string, k1 int")).select("row.*").collect()
    assert sorted(map(tuple, out)) == [(1, "head\n\ntail  end", 7), (2, "x", 8), (3, None, None)]


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
