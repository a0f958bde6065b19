"""Cluster vectors around centroids in exact integer arithmetic, within Spark's own expressions.

Components become integers, so distances, sums and centroids come out the same
however Spark deals the rows. Centroids are literals in the plan; an update is
one aggregation with a sum per component, which Spark combines before it
shuffles, so that a very large cluster costs no more than a small one.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace
from tessera.runtime import read_table

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
SEED = 2
#: Greatest size of an integer component, which keeps squared distances within 64 bits.
MAX_COMPONENT = 1 << 27


def as_integers(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component, held within MAX_COMPONENT."""
    return F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(MAX_COMPONENT)), F.lit(-MAX_COMPONENT)))


def usable(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Whether a vector has all its components, each a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def dot(a: Column, b: Column) -> Column:
    """Sum of the products of two arrays' components."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def nearest(vector: Column, square: Column, centroids: list[list[int]]) -> Column:
    """Struct of distance (squared) and cluster, the number of the nearest centroid; ties go to the smaller number.

    ``square`` is the vector's product with itself: |v - c|**2 is |v|**2 - 2 v.c + |c|**2,
    so a component costs one product and one sum.
    """
    # Optimised into one literal, which is much quicker to plan than a literal per component.
    text = json.dumps([{"at": [-2 * x for x in c], "square": sum(x * x for x in c), "cluster": i} for i, c in enumerate(centroids)])
    known = F.from_json(F.lit(text), "array<struct<at: array<long>, square: long, cluster: int>>")
    return F.array_min(F.transform(known, lambda c: F.struct((dot(vector, c["at"]) + c["square"] + square).alias("distance"), c["cluster"].alias("cluster"))))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the floor of the mean of its vectors; one without vectors stays."""
    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    found = vectors.select("vector", nearest(F.col("vector"), F.col("square"), centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(F.count("*").alias("n"), *sums)
    means = {r.cluster: [r[f"s{i}"] // r.n for i in range(len(centroids[0]))] for r in found.collect()}
    return [means.get(i, c) for i, c in enumerate(centroids)]


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED
) -> tuple[DataFrame, list[list[int]]]:
    """Clusters of ``vectors`` (vec_id, embedding and any others), and the final centroids.

    Returns vec_id, vector (integers), cluster and distance (squared) for every
    row with ``dimensions`` finite components; other rows are left out. The
    first centroids are the vectors whose ids have the smallest hashes with the
    seed. Repeated ids may all serve, ordered by their components; a null id
    hashes as an empty one. With fewer vectors than ``clusters`` there are fewer
    centroids. The driver holds the centroids only.
    """
    space = Workspace(vectors.sparkSession, "centroids")
    kept = vectors.where(usable(F.col("embedding"), dimensions)).select("vec_id", as_integers(F.col("embedding"), scale).alias("vector"))
    kept = space.save(kept.withColumn("square", dot(F.col("vector"), F.col("vector"))), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = [list(r.vector) for r in kept.orderBy(order, "vector").limit(clusters).select("vector").collect()]
    for _ in range(rounds if centroids else 0):
        centroids = moved(kept, centroids)
    found = nearest(F.col("vector"), F.col("square"), centroids) if centroids else F.lit(None).cast("struct<distance:long,cluster:int>")
    return kept.select("vec_id", "vector", found.alias("found")).select("vec_id", "vector", "found.cluster", "found.distance"), centroids


def cluster_digest(spark, tables_dir: str) -> DataFrame:
    """Cluster and squared distance of every usable row of ``embeddings``, with the sums over its cluster and over all."""
    clustered, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    rows = Workspace(spark, "clusters").save(clustered.select("vec_id", "cluster", "distance"), "rows")
    inertia = {r.cluster: r.total for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    of_cluster = lambda values, kind: F.element_at(F.array(*map(F.lit, values)) if values else F.array().cast(f"array<{kind}>"), F.col("cluster") + 1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return rows.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([inertia.get(i, 0) for i in range(len(centroids))], "long").cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )
