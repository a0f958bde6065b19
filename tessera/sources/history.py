"""History of tables that are uploaded whole, again and again.

A row is the whole text of a data line, and equal lines of one upload are copies of it.
The history is a table of changes, partitioned by day: for every row whose number of
copies differs from the day before, the new number, 0 for a row that has gone. It
grows with what changes, not with what is uploaded, and any day's state can be rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.runtime import path_exists

ROW = ["upload_path", "line"]
CHANGES_SCHEMA = "upload_path string, line string, n_copies bigint, day int"


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The stored changes; none before the first day."""
    return spark.read.schema(CHANGES_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], CHANGES_SCHEMA)


def state_on(changes: DataFrame, day: int) -> DataFrame:
    """The rows that were valid on ``day``, with their number of copies."""
    latest = changes.where(F.col("day") <= day).groupBy(*ROW).agg(F.max_by("n_copies", "day").alias("n_copies"))
    return latest.where("n_copies > 0")


def take_in(spark: SparkSession, uploads: DataFrame, day: int, path: str) -> None:
    """Store what the uploads of ``day`` (upload_path, line: data lines only) change.

    Days are taken in in ascending order, and a day's uploads hold every table whole: rows
    that they lack have gone. Only the day's own partition is written, from the days
    before it, so taking in the same day again changes nothing.
    """
    before = state_on(read_changes(spark, path), day - 1).withColumnRenamed("n_copies", "n_before")
    now = uploads.groupBy(*ROW).agg(F.count("*").alias("n_now"))
    copies, earlier = F.coalesce("n_now", F.lit(0)), F.coalesce("n_before", F.lit(0))
    changed = now.join(before, ROW, "full").where(copies != earlier)
    changed.select(*ROW, copies.cast("bigint").alias("n_copies")).write.mode("overwrite").parquet(f"{path}/day={day}")


def validity(changes: DataFrame) -> DataFrame:
    """Every row's periods with an unchanged number of copies; ``valid_to`` is null while it is current."""
    following = F.lead("day").over(Window.partitionBy(*ROW).orderBy("day"))
    periods = changes.select(*ROW, "n_copies", F.col("day").alias("valid_from"), (following - 1).cast("int").alias("valid_to"))
    return periods.where("n_copies > 0")
