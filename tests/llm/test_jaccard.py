import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.llm import jaccard


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain(rows, percent=80):
    """Groups by comparing all pairs of distinct sets."""
    sets = [frozenset(shingles(t)) for _, t in rows]
    distinct, holders = list(set(sets) - {frozenset()}), {}
    for s in distinct:
        for x in s:
            holders.setdefault(x, []).append(s)
    root = {s: s for s in distinct}

    def top(s):
        while root[s] is not s:
            s = root[s]
        return s

    for s in distinct:
        shared = {}
        for x in s:
            for other in holders[x]:
                shared[other] = shared.get(other, 0) + 1
        for other, n in shared.items():
            if 100 * n >= percent * (len(s) + len(other) - n) and top(s) is not top(other):
                root[top(s)] = top(other)
    names = {}
    for (i, _), s in zip(rows, sets):
        if s:
            names[top(s)] = min((x for x in (names.get(top(s)), i) if x is not None), default=None)
    return sorted(((i, len(s), names[top(s)] if s else i) for (i, _), s in zip(rows, sets)), key=repr)


@pytest.fixture(scope="module")
def rows():
    """Invented texts: chains of ever more changed copies around the limit, exact copies, shared passages, odd rows."""
    rng = np.random.default_rng(6)
    words = lambda n: [f"Wörd{i}" for i in rng.integers(0, 4000, n)]
    texts = [" ".join(words(int(rng.integers(1, 90)))) for _ in range(150)]
    for length, most in [(60, 3), (200, 8), (90, 4), (12, 2), (7, 1)]:
        base = words(length)
        for _ in range(90):
            copy = list(base)
            for at in rng.integers(0, length, int(rng.integers(0, most + 1))):
                copy[at] = f"new{rng.integers(0, 9999)}"
            texts.append(" ".join(copy))
            if rng.random() < 0.2:
                base = copy
    passage = words(60)
    texts += [" ".join(passage + words(int(rng.integers(0, 40)))) for _ in range(80)]
    texts += [texts[0]] * 30 + ["a b c", "A  b\tc", "a b", "a b c d e", "a b c d e f", "x " * 50, "x " * 9, None, "", " \n"]
    out = [(int(i), t) for i, t in zip(rng.permutation(len(texts)) + 1, texts)]
    return out + [(None, texts[0]), (None, None), (out[3][0], "another text under a known id"), out[5], (9000, " ".join(words(40_000)))]


def test_groups_equal_all_pairs(spark, rows, monkeypatch):
    table = spark.createDataFrame([(*r, 7, 8) for r in rows], "doc_id long, text string, n_shingles int, root int").repartition(5)
    want = plain(rows)
    assert sorted(map(tuple, jaccard.similar_documents(table).collect()), key=repr) == want
    # Small bounds send groups through the comparison in parts as well.
    monkeypatch.setattr(jaccard, "SMALL_GROUP", 2)
    monkeypatch.setattr(jaccard, "PART_SHINGLES", 900)
    assert sorted(map(tuple, jaccard.similar_documents(table).collect()), key=repr) == want


def test_common_counts():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, int(rng.integers(1, 50)))) for _ in range(40)]
    got = jaccard.common_counts(sets[:25], sets[25:])
    assert got.tolist() == [[len(set(a) & set(b)) for b in sets[:25]] for a in sets[25:]]


def test_digest(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    got = jaccard.similar_document_digest(spark, data_dir)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain(list(zip(*(c.to_pylist() for c in table.columns))))


def test_empty_tables(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    blank = spark.createDataFrame([(1, None), (2, " ")], "doc_id long, text string")
    assert sorted(map(tuple, jaccard.similar_documents(blank).collect())) == [(1, 0, 1), (2, 0, 2)]


def test_exact_copies_are_counted_once(spark, monkeypatch):
    found = []
    search = jaccard.similar_groups
    monkeypatch.setattr(jaccard, "similar_groups", lambda sets, *more: found.append(sets.count()) or search(sets, *more))
    texts = [" ".join(f"w{i}-{j}" for j in range(30)) for i in range(4)]
    docs = spark.createDataFrame([(i, texts[i % 4]) for i in range(20)], "doc_id long, text string")
    got = jaccard.similar_documents(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(i, i % 4) for i in range(20)]
    assert found == [0]
