import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tessera.llm import simhash, vptree
from tessera.llm.components import components, forest
from tessera.llm.workspace import Workspace


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, pairs):
    """Smallest member of each node's group, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.fixture(scope="module")
def rows():
    """Invented texts: near and exact copies, short, empty and null ones, odd white space, a null id, a long text."""
    rng = np.random.default_rng(2)
    text = lambda n: " ".join(f"Wörd{i}" for i in rng.integers(0, 900, n))
    base = text(400)
    out = [(i, text(int(rng.integers(1, 80)))) for i in range(10, 120)]
    out += [(200 + i, base.replace(f"Wörd{i} ", "other ", 1)) for i in range(60)] + [(500 + i, base) for i in range(30)]
    out += [(5, None), (6, ""), (7, " \n\t"), (8, "one"), (9, "One\n"), (None, base), (600, "a\t\tb  c\nd "), (601, text(30_000))]
    return out


def test_fingerprints_equal_the_definition(rows):
    texts = [t for _, t in rows if len(t or "") < 9000]
    assert simhash.fingerprints(pa.array(texts, pa.string())).tolist() == [plain_fingerprint(t) for t in texts]


def test_tree_search_connects_what_all_pairs_connect():
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 62, 40)
    points = np.unique(np.concatenate([centres[rng.integers(0, 40, 3000)] ^ (1 << rng.integers(0, 62, 3000)) ^ (1 << rng.integers(0, 62, 3000)), rng.integers(0, 1 << 62, 3000)]))
    i, j = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 3)
    want = set(zip(*(x.tolist() for x in forest(points[i], points[j]))))
    assert set(zip(*(x.tolist() for x in vptree.links(points, 3)))) == want


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(139, 50)]
    found = components(spark.createDataFrame(pairs, "a long, b long"), Workspace(spark, "test"))
    want = groups({x for p in pairs for x in p}, pairs)
    assert dict(map(tuple, found.collect())) == {k: v for k, v in want.items() if k != v}


def test_groups_equal_brute_force(spark, rows, tmp_path):
    spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, fp int, root int").write.parquet(str(tmp_path / "documents.parquet"))
    got = simhash.near_duplicate_digest(spark, str(tmp_path)).collect()
    prints = [(i, plain_fingerprint(t) if len(t or "") < 9000 else int(simhash.fingerprints(pa.array([t]))[0])) for i, t in rows]
    nodes = {fp for _, fp in prints}
    label = groups(nodes, [(a, b) for a in nodes for b in nodes if a < b and (a ^ b).bit_count() <= 3])
    names = {}
    for i, fp in prints:
        names[label[fp]] = min(x for x in (names.get(label[fp]), i) if x is not None)
    want = [(i, f"{fp:016x}", names[label[fp]]) for i, fp in prints]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
