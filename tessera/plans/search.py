"""Ranked search for several words at once, answered from the stored word index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.operators.ranking import top_k_per_group
from tessera.plans.text import text_search_index
from tessera.runtime import input_fingerprint, job_dir, path_exists, table_path

SEARCHES = ("Spark query", "data table", "run job task")


def stored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word index over ``doc_lines``: read if one was written for the same files, else built."""
    src = table_path(tables_dir, "doc_lines")
    where = f"{job_dir(spark, 'text_search', src)}/{input_fingerprint(spark, src)}"
    if not path_exists(spark, f"{where}/index/_SUCCESS"):
        text_search_index(spark, tables_dir, where)
    return spark.read.parquet(f"{where}/index")


def search_index(index: DataFrame, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` documents that fit each search best: search, rank, file_name, n_words and score.

    ``index`` has a row per word and document, with its weight there, in order of
    words: the filter on words lets Parquet skip all files and row groups but
    those around them. A search may repeat words; its order of words doesn't matter.
    """
    asked = index.sparkSession.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(tokens(F.col("search")))).alias("word"))
    words = sorted({r.word for r in asked.select("word").collect()})
    found = index.where(F.col("word").isin(words)).select("word", "file_name", "weight").join(F.broadcast(asked), "word")
    scores = found.groupBy("search", "file_name").agg(F.count("*").cast("int").alias("n_words"), F.round(F.sum("weight"), 6).alias("score"))
    ranked = top_k_per_group(scores, ["search"], [F.desc("score"), F.asc("file_name")], k)
    return ranked.select("search", F.col("rank").cast("int"), "file_name", "n_words", "score")


def text_search(spark: SparkSession, tables_dir: str, searches: Sequence[str] = SEARCHES, k: int = 10) -> DataFrame:
    """The ten documents that fit each search best, from the stored word index alone."""
    return search_index(stored_index(spark, tables_dir), searches, k)


# Reference SQL (DuckDB dialect) over a view ``doc_lines``: a scan of all documents.
TEXT_SEARCH_SQL = r"""
WITH words AS (
  SELECT file_name, unnest(regexp_extract_all(line, '[^\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM doc_lines
), asked AS (
  SELECT DISTINCT search, unnest(string_split(search, ' ')) AS word
  FROM (VALUES ('Spark query'), ('data table'), ('run job task')) AS t(search)
), cells AS (
  SELECT word, file_name, count(*) AS n FROM words WHERE word IN (SELECT word FROM asked) GROUP BY ALL
), weighted AS (
  SELECT word, file_name, n * ln((SELECT count(DISTINCT file_name) FROM doc_lines) / count(*) OVER (PARTITION BY word)) AS weight FROM cells
), scored AS (
  SELECT search, file_name, count(*)::INTEGER AS n_words, round(sum(weight), 6) AS score FROM weighted JOIN asked USING (word) GROUP BY ALL
), ranked AS (SELECT *, row_number() OVER (PARTITION BY search ORDER BY score DESC, file_name) AS rank FROM scored)
SELECT search, rank::INTEGER AS rank, file_name, n_words, score FROM ranked WHERE rank <= 10
"""
