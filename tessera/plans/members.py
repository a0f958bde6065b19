"""Viewer profile reports over ``members(user_id, age, gender, occupation, zip_code)``.

Every row counts, repeated rows included. Text values are compared exactly
(case, spaces, tabs and the empty string all matter) and null is a value of
its own, both in distinct counts and as a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import distinct_with_null, histogram, value_counts
from tessera.operators.ranking import rank_rows
from tessera.runtime import read_table

TEXT_COLUMNS = ("gender", "occupation", "zip_code")


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "members")


def summarize_members(members: DataFrame) -> DataFrame:
    """Rows and distinct users, genders, occupations and ZIP codes, in one aggregation."""
    return members.agg(
        F.count(F.lit(1)).alias("n_rows"),
        distinct_with_null("user_id").alias("n_users"),
        distinct_with_null("gender").alias("n_genders"),
        distinct_with_null("occupation").alias("n_occupations"),
        distinct_with_null("zip_code").alias("n_zip_codes"),
    )


def column_value_counts(df: DataFrame, cols) -> DataFrame:
    """Rows per value of each listed column, as (column_name, value, n), from one scan.

    Each row is expanded into one (column, value) pair per column, then one
    aggregation counts them all.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    )
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def member_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The viewer profile report as one row."""
    return summarize_members(_members(spark, tables_dir))


def occupation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewer rows per occupation, compared exactly, null its own group."""
    return value_counts(_members(spark, tables_dir), "occupation")


def member_age_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewer rows per age, ranked by ascending age with the null group last."""
    counts = value_counts(_members(spark, tables_dir), "age")
    ranked = rank_rows(counts, [F.asc_nulls_last("age")])
    return ranked.select("age", "n", F.col("rank").cast("int"))


def member_age_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of non-null ages with densities."""
    return histogram(_members(spark, tables_dir), "age", bins)


def member_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every value of gender, occupation and zip_code."""
    return column_value_counts(_members(spark, tables_dir), TEXT_COLUMNS)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a view ``members``.
# --------------------------------------------------------------------------

MEMBER_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS n_rows,
       (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_users,
       (count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_genders,
       (count(DISTINCT occupation) + max(CASE WHEN occupation IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_occupations,
       (count(DISTINCT zip_code) + max(CASE WHEN zip_code IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_zip_codes
FROM members
"""

OCCUPATION_COUNTS_SQL = """
SELECT occupation, count(*)::BIGINT AS n FROM members GROUP BY occupation
"""

MEMBER_AGE_COUNTS_SQL = """
SELECT age, count(*)::BIGINT AS n, row_number() OVER (ORDER BY age ASC NULLS LAST)::INTEGER AS rank
FROM members GROUP BY age
"""

MEMBER_AGE_HISTOGRAM_SQL = """
WITH v AS (SELECT age::BIGINT AS x FROM members WHERE age IS NOT NULL),
s AS (SELECT count(*) AS total, min(x) AS a, max(x) AS b FROM v),
binned AS (
  SELECT CASE WHEN s.a = s.b THEN 1 ELSE least((20 * (x - s.a)) // (s.b - s.a) + 1, 20) END AS bin
  FROM v, s
),
c AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
bins AS (
  SELECT unnest(CASE WHEN a = b THEN [1] ELSE range(1, 21) END) AS bin, total, a::DOUBLE AS a,
         (b - a)::DOUBLE / 20 AS w
  FROM s WHERE total > 0
)
SELECT bins.bin::INTEGER AS bin, a + (bins.bin - 1) * w AS lo, a + bins.bin * w AS hi,
       COALESCE(c.n, 0)::BIGINT AS n,
       CASE WHEN w > 0 THEN COALESCE(c.n, 0) / (total * w) END AS density
FROM bins LEFT JOIN c ON c.bin = bins.bin
"""

MEMBER_VALUE_COUNTS_SQL = """
SELECT 'gender' AS column_name, gender AS value, count(*)::BIGINT AS n FROM members GROUP BY gender
UNION ALL SELECT 'occupation', occupation, count(*)::BIGINT FROM members GROUP BY occupation
UNION ALL SELECT 'zip_code', zip_code, count(*)::BIGINT FROM members GROUP BY zip_code
"""
