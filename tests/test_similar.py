import numpy as np

from tessera.plans import similar


def plain(vectors, k):
    """Nearest vectors by comparing all pairs."""
    out = {}
    for i, v in vectors.items():
        cosine = lambda w: round(float(v @ w / (np.sqrt(v @ v) * np.sqrt(w @ w))), 9) if v.any() and w.any() else 0.0
        out[i] = sorted((-cosine(w), j) for j, w in vectors.items() if j != i)[:k]
    return out


def check(rows, vectors, k):
    found = {}
    for i, rank, other, similarity in sorted(rows):
        found.setdefault(i, []).append((rank, -round(similarity, 9), other))
    want = {i: [(rank, s, j) for rank, (s, j) in enumerate(near, 1)] for i, near in plain(vectors, k).items() if near}
    assert found == want


def test_blocks_equal_all_pairs(spark):
    """Invented vectors, with ties: equal ones, multiples and zeros."""
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-2, 3, 4).astype(float) for i in range(150)} | {200: np.zeros(4), 201: np.ones(4), 202: np.ones(4) * 2}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "id long, features array<float>")
    for block in (20, 1000):
        check(map(tuple, similar.nearest_vectors(table, 5, block).collect()), vectors, 5)


def test_more_vectors_do_not_make_more_copies(spark, monkeypatch):
    """Invented vectors. Every vector is sent once to each block, so a task for each pair of blocks counts the copies."""
    table = spark.range(600).selectExpr("id", "array(float(id % 7), float(id % 11), 1f) features")
    dealt, deal = [], type(table).repartition
    monkeypatch.setattr(type(table), "repartition", lambda frame, n, *by: dealt.append(n) or deal(frame, n, *by))
    monkeypatch.setattr(similar, "HELD", 1000)
    found = similar.nearest_vectors(table, 3, 10).collect()
    assert dealt == [similar.FEW_BLOCKS**2]
    check(map(tuple, found), {r.id: np.array(r.features) for r in table.collect()}, 3)


def test_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0])], "id long, features array<float>")
    assert similar.nearest_vectors(table).count() == 0
    assert similar.nearest_vectors(table.limit(0)).count() == 0
