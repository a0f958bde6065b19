"""Jobs over uploaded CSV files (``csv_uploads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.runtime import read_table
from tessera.sources.uploads import DEFAULT_DATABASE, escaped_rows, header_names, load_uploads


def csv_header_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned column names of every upload's header, with collisions flagged."""
    return header_names(read_table(spark, tables_dir, "csv_uploads"))


def escaped_text_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line split into its backslash-escaped fields."""
    return escaped_rows(read_table(spark, tables_dir, "csv_uploads"))


def csv_table_load(
    spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE, location: str | None = None
) -> DataFrame:
    """Load each upload into its own catalog table; report each upload's status."""
    return load_uploads(spark, read_table(spark, tables_dir, "csv_uploads"), database, location)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a view ``csv_uploads``.
# --------------------------------------------------------------------------

CSV_HEADER_NAMES_SQL = """
WITH h AS (
  SELECT upload_path, unnest(string_split(line, ',')) AS raw_name,
         generate_subscripts(string_split(line, ','), 1) AS position
  FROM csv_uploads WHERE line_no = 1
), c AS (
  SELECT upload_path, position::INTEGER AS position, raw_name,
         replace(replace(raw_name, '"', ''), ' ', '') AS column_name FROM h
)
SELECT upload_path, position, raw_name, column_name,
       count(*) OVER (PARTITION BY upload_path, column_name) > 1 OR column_name = '' AS collides
FROM c
"""

ESCAPED_TEXT_PARSE_SQL = r"""
SELECT upload_path, line_no,
       list_transform(
         regexp_extract_all(regexp_replace(line, '^((?:[^\\]|\\.)*)\\$', '\1\\\\') || ',', '((?:[^,\\]|\\.)*),', 1),
         lambda f: CASE WHEN f = '\N' THEN NULL ELSE regexp_replace(f, '\\(.)', '\1', 'gs') END) AS fields
FROM csv_uploads WHERE line_no >= 2
"""

CSV_TABLE_LOAD_SQL = r"""
WITH paths AS (
  SELECT upload_path, count(*) FILTER (WHERE line_no >= 2)::BIGINT AS n_rows FROM csv_uploads GROUP BY upload_path
), header AS (
  SELECT upload_path, list_transform(string_split(line, ','), lambda x: replace(replace(x, '"', ''), ' ', '')) AS names
  FROM csv_uploads WHERE line_no = 1
), u AS (
  SELECT p.upload_path,
         regexp_replace(lower(regexp_replace(regexp_extract(p.upload_path, '([^/]*)$', 1), '\.csv$', '')), '[^a-z0-9_]', '_', 'g') AS table_name,
         COALESCE(len(h.names), 0)::INTEGER AS n_columns, p.n_rows,
         h.names IS NULL OR len(list_distinct(h.names)) < len(h.names) OR list_contains(h.names, '') AS rejected
  FROM paths p LEFT JOIN header h ON h.upload_path = p.upload_path
)
SELECT upload_path, table_name,
       CASE WHEN rejected THEN 'rejected'
            WHEN upload_path = max(CASE WHEN NOT rejected THEN upload_path END) OVER (PARTITION BY table_name) THEN 'loaded'
            ELSE 'replaced' END AS status,
       n_columns, n_rows
FROM u
"""
