"""Read raw text files into line tables: ``(file_name, line_no, line)``.

Spark's text source splits large files into several input splits, so "the
n-th line of a file" is not known inside one task. ``read_lines`` numbers the
lines of every split locally (rows of a split are read in file order and get
increasing ids), counts the lines of each split, turns those counts into
per-file offsets with a window over the splits of each file (one row per
split, a small table), and adds the offset back. No file is ever read by a
single task unless it is a single split anyway.

The other readers build on it, giving the same frames the jobs take from
tables: purchase lines, delimited records and uploaded CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.purchases import purchases
from tessera.sources.delimited import Layout, accepted, parse_records


def read_lines(spark: SparkSession, path: str, encoding: str | None = None) -> DataFrame:
    """Every line of the text files at ``path`` with its file and 1-based line number.

    Blank lines are kept. ``encoding`` decodes files that are not UTF-8.
    """
    raw = spark.read.text(path, wholetext=False)
    text = F.col("value") if encoding is None else F.decode(F.col("value").cast("binary"), encoding)
    lines = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        text.alias("line"),
    )
    splits = lines.groupBy("file_name", "_split").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_id").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_split", "_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")
    )
    return lines.join(offsets, ["file_name", "_split"]).select(
        "file_name",
        (F.col("_offset") + (F.col("_id") - F.col("_first")) + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_purchase_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed purchases from headerless ``user_name,product,price`` files."""
    return purchases(read_lines(spark, path))


def read_record_files(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Accepted typed records from delimited files in one of the record layouts."""
    return accepted(parse_records(read_lines(spark, path), layout), layout)


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded CSV files as ``(upload_path, line_no, line)``, ready for header and load jobs."""
    return read_lines(spark, path).withColumnRenamed("file_name", "upload_path")
