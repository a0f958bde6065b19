"""Films that the fitted factor model holds for similar.

Similarity is the cosine of two films' factor vectors. Every film is compared with
every other exactly, in blocks of vectors: two blocks meet in one task as
matrices, which passes on only the nearest films of each row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import join_item_details
from tessera.operators.ranking import top_k_per_group
from tessera.plans.films import title_map
from tessera.plans.recommend import dot, fitted_model
from tessera.runtime import read_table

BLOCK_VECTORS = 2048
#: Every vector is sent to every block. So more vectors make larger blocks, not more than these, until a block holds LARGEST_BLOCK.
FEW_BLOCKS = 8
LARGEST_BLOCK = 100_000
#: Similarities that a task holds at a time.
HELD = 4_000_000
#: Decimal places of a similarity; beyond them only the order of summation differs.
PLACES = 12


def nearest_vectors(vectors: DataFrame, k: int = 10, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """For every row of ``vectors`` (id, features) the ``k`` others of greatest cosine.

    Returns id, rank, other and similarity; ties go to the smaller id. A vector of
    zeros has similarity 0 to all.
    """
    n = vectors.count()
    blocks = max(1, min(-(-n // block_vectors), FEW_BLOCKS), -(-n // LARGEST_BLOCK))
    numbered = vectors.select("id", "features", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    packed = numbered.groupBy("block").agg(F.collect_list(F.struct("id", "features")).alias("rows"))
    one = packed.select(F.col("block").alias("x"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("y"), F.col("rows").alias("mine"))
    meeting = one.join(packed.select(F.col("block").alias("y"), F.col("rows").alias("others")), "y").select("mine", "others")

    def matrix(rows) -> tuple[np.ndarray, np.ndarray]:
        values = np.array([r["features"] for r in rows], dtype=np.float64)
        sizes = np.linalg.norm(values, axis=1, keepdims=True)
        return np.array([r["id"] for r in rows]), values / np.where(sizes == 0, 1, sizes)

    def nearest(a: np.ndarray, left: np.ndarray, b: np.ndarray, right: np.ndarray) -> pd.DataFrame:
        near = np.round(left @ right.T, PLACES)
        near[a[:, None] == b[None, :]] = -np.inf
        last = max(0, len(b) - k)
        row, column = np.nonzero(near >= np.partition(near, last, axis=1)[:, [last]])
        value = near[row, column]
        order = np.lexsort((-value, row))  # equal ones stay in order of their ids
        row, column, value = row[order], column[order], value[order]
        best = (np.arange(len(row)) - np.searchsorted(row, row) < k) & np.isfinite(value)
        return pd.DataFrame({"id": a[row[best]], "other": b[column[best]], "near": value[best]})

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for mine, others in zip(frame["mine"], frame["others"]):
                (a, left), (b, right) = matrix(mine), matrix(others)
                by_id = np.argsort(b)
                b, right = b[by_id], right[by_id]
                step = max(1, HELD // len(b))
                for start in range(0, len(a), step):
                    yield nearest(a[start : start + step], left[start : start + step], b, right)

    candidates = meeting.repartition(max(1, min(blocks * blocks, 4096))).mapInPandas(search, "id long, other long, near double")
    candidates = top_k_per_group(candidates, ["id"], [F.desc("near"), F.asc("other")], k).select("id", "other")
    size = lambda c: F.sqrt(dot(F.col(c), F.col(c)))
    known = vectors.select("id", F.col("features").alias("f"), size("features").alias("size"))
    scored = candidates.join(known, "id").join(known.select(F.col("id").alias("other"), F.col("f").alias("g"), F.col("size").alias("other_size")), "other")
    cosine = F.round(F.coalesce(F.try_divide(dot(F.col("f"), F.col("g")), F.col("size") * F.col("other_size")), F.lit(0.0)), PLACES)
    ranked = top_k_per_group(scored.select("id", "other", cosine.alias("similarity")), ["id"], [F.desc("similarity"), F.asc("other")], k)
    return ranked.select("id", F.col("rank").cast("int"), "other", "similarity")


def als_similar_films(spark: SparkSession, tables_dir: str, k: int = 10, **settings) -> DataFrame:
    """More like this: the ``k`` films most similar to every film of the saved factor model, with titles."""
    films = fitted_model(spark, tables_dir, **settings).itemFactors.select(F.col("id").cast("long").alias("id"), "features")
    near = nearest_vectors(films, k).select(F.col("id").alias("film_id"), "rank", F.col("other").alias("similar_film_id"), "similarity")
    titles = title_map(read_table(spark, tables_dir, "films")).select("film_id", "title")
    return join_item_details(near, titles, "similar_film_id", "film_id").select("film_id", "rank", "similar_film_id", "title", "similarity")
