"""Uploaded CSV files: header names, escaped data lines and catalog loads.

Input is ``csv_uploads(upload_path, line_no, line)``: one row per text line of
each uploaded file, line 1 being the header. Header names are split at commas
and lose every double quote and U+0020 space. Data lines are
backslash-escaped (see ``tessera.functions.escaped``) and fill the header's
columns by position, all as strings.

``load_uploads`` turns every accepted upload into its own catalog table named
after the file. All data lines are parsed in one distributed pass; then one job
for every number of columns writes the rows of all tables that have so many, each
table's to a folder of its own. The tables are created over these folders, which
needs no job, so many small uploads cost little more than a few large ones. Only
the list of uploads and their headers, one small row per file, reaches the driver.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tessera.functions.escaped import split_escaped
from tessera.runtime import work_root

DEFAULT_DATABASE = "tmp_sparkdb"

#: Lines of an upload that one task writes, and files that a task writes one after the other.
PART_LINES = 1_000_000
TASK_FILES = 8


def clean_name(raw) -> F.Column:
    """A header name without double quotes and U+0020 spaces."""
    return F.translate(raw, '" ', "")


def table_name_for(path) -> F.Column:
    """Last path segment without its final '.csv', lower-cased, other characters made '_'."""
    stem = F.regexp_replace(F.regexp_extract(path, r"([^/]*)\z", 1), r"\.csv\z", "")
    return F.regexp_replace(F.lower(stem), "[^a-z0-9_]", "_")


def header_names(uploads: DataFrame) -> DataFrame:
    """One row per upload and header position: raw name, cleaned name, collision flag.

    A name collides when another position of the same header has the same
    cleaned name (case-sensitive), or when the cleaned name is empty.
    """
    headers = uploads.where(F.col("line_no") == 1).select(
        "upload_path", F.posexplode(F.split("line", ",", -1)).alias("pos", "raw_name")
    )
    named = headers.select(
        "upload_path",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        clean_name(F.col("raw_name")).alias("column_name"),
    )
    same = Window.partitionBy("upload_path", "column_name")
    return named.withColumn(
        "collides", (F.count(F.lit(1)).over(same) > 1) | (F.col("column_name") == "")
    )


def escaped_rows(uploads: DataFrame) -> DataFrame:
    """Data lines (line 2 onwards) split into their unescaped fields."""
    return uploads.where(F.col("line_no") >= 2).select(
        "upload_path", "line_no", split_escaped(F.col("line")).alias("fields")
    )


def upload_status(uploads: DataFrame) -> DataFrame:
    """Per upload: table name, status, column count, data-line count and cleaned names.

    An upload is rejected when its cleaned names repeat or one is empty, when it
    has no header, or when its file name leaves no table name; among the others sharing a table name the greatest
    upload_path is loaded and the rest are replaced.
    """
    paths = uploads.groupBy("upload_path").agg(F.count_if(F.col("line_no") >= 2).alias("n_rows"))
    header = uploads.where(F.col("line_no") == 1).select(
        "upload_path", F.transform(F.split("line", ",", -1), clean_name).alias("names")
    )
    per_upload = paths.join(header, "upload_path", "left").select(
        "upload_path",
        table_name_for(F.col("upload_path")).alias("table_name"),
        F.coalesce(F.size("names"), F.lit(0)).cast("int").alias("n_columns"),
        "n_rows",
        "names",
        (
            F.col("names").isNull()
            | (F.size(F.array_distinct("names")) < F.size("names"))
            | F.array_contains("names", "")
            | (table_name_for(F.col("upload_path")) == "")
        ).alias("rejected"),
    )
    winner = F.max(F.when(~F.col("rejected"), F.col("upload_path"))).over(Window.partitionBy("table_name"))
    return per_upload.select(
        "upload_path",
        "table_name",
        F.when(F.col("rejected"), F.lit("rejected"))
        .when(F.col("upload_path") == winner, F.lit("loaded"))
        .otherwise(F.lit("replaced"))
        .alias("status"),
        "n_columns",
        "n_rows",
        "names",
    )


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def load_uploads(
    spark: SparkSession,
    uploads: DataFrame,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
    parallelism: int = 16,
) -> DataFrame:
    """Load every accepted upload into its own table of ``database``; return per-upload status.

    The database is created if missing (at ``location``, by default under the
    shared work folder). Each loaded table is dropped and recreated with one
    STRING column per header name, commented with that name, over the rows that
    this run wrote, so loading twice leaves one copy in it. Rejected uploads load
    no table. The status is written beside the database folder and read back.
    """
    root = location or f"{work_root(spark)}/warehouse/{database}.db"
    # Beside the tables, not among them, as uploads name tables freely.
    status_dir = f"{root.rstrip('/')}-load/status"
    staging_dir = f"{root.rstrip('/')}-load/rows"
    # A new folder for each run: tables that are not loaded again keep their rows.
    tables_dir = f"{root.rstrip('/')}-load/tables-{uuid.uuid4().hex}"
    status = upload_status(uploads)
    status.write.mode("overwrite").parquet(status_dir)
    status = spark.read.parquet(status_dir)

    part = F.floor(F.col("line_no") / PART_LINES).alias("part")
    loaded = status.where(F.col("status") == "loaded").select("upload_path", "table_name", "n_columns")
    staged_rows = escaped_rows(uploads).join(loaded, "upload_path").select("table_name", part, "fields", "n_columns")
    staged_rows.write.mode("overwrite").partitionBy("n_columns").parquet(staging_dir)
    staged = spark.read.schema(staged_rows.schema).parquet(staging_dir)

    def write_rows(job):
        width, files = job
        # ORC columns that are all named _col and a number are read by position, so one job can write
        # tables of different column names. The zeros keep them apart from such names in a header.
        fields = [F.get("fields", i).alias(f"_col{i:012}") for i in range(width)]
        rows = staged.where(F.col("n_columns") == width).repartition(-(-files // TASK_FILES), "table_name", "part")
        rows.select("table_name", *fields).write.partitionBy("table_name").orc(f"{tables_dir}/{width}")

    parts = F.sum(1 + F.floor(F.col("n_rows") / PART_LINES))
    widths = status.where(F.col("status") == "loaded").groupBy("n_columns").agg(parts).collect()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{root}'")
    targets = [(r.table_name, list(r.names)) for r in status.where(F.col("status") == "loaded").select("table_name", "names").collect()]
    # Header names may differ in case alone.
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")

    def create(target):
        table, names = target
        columns = StructType()
        for name in names:
            columns.add(name, StringType(), metadata={"comment": name})
        full_name = f"{_quote(database)}.{_quote(table)}"
        session.sql(f"DROP TABLE IF EXISTS {full_name}")
        session.catalog.createTable(full_name, f"{tables_dir}/{len(names)}/table_name={table}", "orc", columns)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(write_rows, widths))
        list(pool.map(create, targets))
    return status.select("upload_path", "table_name", "status", "n_columns", "n_rows")
