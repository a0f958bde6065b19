import hashlib
import math

import numpy as np
import oracle
import pyarrow.parquet as pq

from tessera.llm import centroids


def plain(rows, clusters, rounds, dimensions):
    """Clusters by their definition, one vector at a time: the rows as a sorted list, and the centroids."""
    kept = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    at = [v for _, v in order[:clusters]]
    near = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(at))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        at = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(at)]
    return sorted(((i, v, near(v)[1], near(v)[0]) for i, v in kept), key=repr), at


def test_clusters_equal_their_definition(spark):
    """Invented vectors: ties, equal rows, repeated and null ids, and rows that cannot be used."""
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.choice([-1.5, -0.001, 0.0, 0.25, 2.0], 4)]) for i in range(300)]
    rows += [(5, rows[5][1])] * 40 + [(5, [9.0] * 4), (None, [3.0] * 4), (None, [2.0] * 4)]
    rows += [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0] * 5), (904, [1.0, None, 0.0, 0.0]), (905, [1.0, math.nan, 0.0, 0.0]), (906, [math.inf] * 4), (907, [-math.inf] * 4)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, cluster int, vector int")
    for clusters, rounds in [(12, 5), (1, 2), (400, 1)]:
        found, at = centroids.cluster_vectors(table, clusters, rounds, 4)
        want, centres = plain(rows, clusters, rounds, 4)
        assert at == centres
        assert sorted(((r.vec_id, list(r.vector), r.cluster, r.distance) for r in found.collect()), key=repr) == want


def test_large_components_are_held_within_bounds(spark):
    table = spark.createDataFrame([(1, [3e38, -3e38]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    found, _ = centroids.cluster_vectors(table, 1, 1, 2)
    assert all(r.distance >= 0 for r in found.collect())


def test_digest(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding"])
    want, at = plain(list(zip(*(c.to_pylist() for c in table.columns))), 40, 5, 64)
    sums, digests = {}, [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in at]
    for _, _, cluster, distance in want:
        sums[cluster] = sums.get(cluster, 0) + distance
    got = sorted(map(tuple, centroids.cluster_digest(spark, data_dir).collect()), key=repr)
    assert got == sorted(((i, c, d, sums[c], sum(sums.values()), digests[c]) for i, _, c, d in want), key=repr)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = centroids.cluster_digest(spark, str(tmp_path))
    assert found.count() == 0 and found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
