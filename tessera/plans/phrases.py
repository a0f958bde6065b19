"""Phrases: neighbouring words that belong together, not just pairs of common words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.runtime import job_dir, read_table, table_path

MIN_COUNT = 5


def pair_counts(lines: DataFrame) -> DataFrame:
    """Occurrences, n, of every two successive words of a line: first_word, second_word."""
    words = lines.select(tokens(F.col("line")).alias("w")).where(F.size("w") > 1)
    pairs = F.arrays_zip(F.slice("w", 1, F.size("w") - 1).alias("first_word"), F.slice("w", 2, F.size("w") - 1).alias("second_word"))
    return words.select(F.inline(pairs)).toDF("first_word", "second_word").groupBy("first_word", "second_word").agg(F.count("*").alias("n"))


def associated_pairs(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """The pairs that occur at least ``min_count`` times and more often than their words' frequencies explain.

    score is n * ln(n * total / (n_first * n_second)), the pair's share of the
    log-likelihood ratio, by which a pair of merely common words scores low.
    ``counts`` comes from ``pair_counts`` and is read four times, so it should
    be a written table.
    """
    total = counts.select(F.sum("n")).scalar()
    frequent = counts.where(F.col("n") >= min_count)
    for side in ("first", "second"):
        # Only words of frequent pairs are looked up. The null-safe comparison deals both
        # sides anew, so that Spark can split a word that begins very many pairs.
        known = counts.groupBy(F.col(f"{side}_word").alias(f"_{side}")).agg(F.sum("n").alias(f"n_{side}")).where(F.col(f"n_{side}") >= min_count)
        frequent = frequent.join(known, F.col(f"{side}_word").eqNullSafe(F.col(f"_{side}")))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    above_chance = wide("n") * total.cast("decimal(19,0)") > wide("n_first") * wide("n_second")
    ratio = F.col("n").cast("double") * total / (F.col("n_first").cast("double") * F.col("n_second"))
    return frequent.where(above_chance).select("first_word", "second_word", "n", "n_first", "n_second", (F.col("n") * F.ln(ratio)).alias("score"))


def frequent_phrases(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """The phrases of all documents with their frequencies and association score."""
    where = f"{job_dir(spark, 'frequent_phrases', table_path(tables_dir, 'doc_lines'))}/pairs"
    pair_counts(read_table(spark, tables_dir, "doc_lines")).write.mode("overwrite").parquet(where)
    return associated_pairs(spark.read.parquet(where), min_count)


# Reference SQL (DuckDB dialect) over a view ``doc_lines``.
FREQUENT_PHRASES_SQL = r"""
WITH lines AS (SELECT regexp_extract_all(line, '[^\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+') AS w FROM doc_lines
), pairs AS (SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word FROM lines WHERE len(w) > 1
), counts AS (SELECT first_word, second_word, count(*) AS n FROM pairs GROUP BY ALL
), scored AS (
  SELECT *, (sum(n) OVER (PARTITION BY first_word))::BIGINT AS n_first, (sum(n) OVER (PARTITION BY second_word))::BIGINT AS n_second,
         (sum(n) OVER ())::BIGINT AS total
  FROM counts
)
SELECT first_word, second_word, n, n_first, n_second, n * ln(n::DOUBLE * total / (n_first::DOUBLE * n_second)) AS score
FROM scored WHERE n >= 5 AND n::HUGEINT * total > n_first::HUGEINT * n_second
"""
