"""Table profiles of the viewer, film and rating tables.

``table_profile`` reports each column's type, the table's row count and the
column's exact cardinality (null counted as a value); ``describe_columns``
reports count, mean, sample deviation and range of the numeric columns. Each
table is profiled in one aggregation, and the per-table results are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.aggregates import describe_numeric, profile_table
from tessera.runtime import read_table

PROFILED_TABLES = ("members", "films", "film_ratings")


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema, row count and exact cardinality of every column of the three tables."""
    parts = [profile_table(read_table(spark, tables_dir, t), t) for t in PROFILED_TABLES]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "position", "data_type", "n_rows", "n_distinct"
    )


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric column."""
    parts = [describe_numeric(read_table(spark, tables_dir, t), t) for t in PROFILED_TABLES]
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views ``members``, ``films`` and
# ``film_ratings``, spelled out per column.
# --------------------------------------------------------------------------

PROFILED_COLUMNS = {
    "members": [("user_id", "bigint"), ("age", "int"), ("gender", "string"),
                ("occupation", "string"), ("zip_code", "string")],
    "films": [("film_id", "bigint"), ("title", "string"), ("release_date", "string"),
              ("video_release_date", "string"), ("imdb_link", "string")],
    "film_ratings": [("user_id", "bigint"), ("film_id", "bigint"), ("rating", "int"),
                     ("ts", "bigint"), ("received_at", "timestamp")],
}

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1}::INTEGER AS position, "
    f"'{ty}' AS data_type, count(*)::BIGINT AS n_rows, "
    f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_distinct FROM {t}"
    for t, cols in PROFILED_COLUMNS.items()
    for i, (c, ty) in enumerate(cols)
)

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c})::BIGINT AS n, "
    f"avg({c})::DOUBLE AS mean, stddev_samp({c})::DOUBLE AS stddev, "
    f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM {t}"
    for t, cols in PROFILED_COLUMNS.items()
    for c, ty in cols
    if ty in ("bigint", "int")
)
