"""Word counts per window of send time, published window by window.

A line counts if it arrived before its window's deadline. Each line is judged by
its own two times, so the result doesn't depend on how lines are spread over files
or batches, as it would with a watermark, which drops whatever lands behind newer lines.

Every batch adds its partial counts under the hour of their windows. A window is
published when a line newer than its deadline has arrived: from then on only a file
that lands out of turn can change it, and such a file leads to its publication anew.
A batch reads the hours that it touched or closed, however many batches there were.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.runtime import path_exists
from tessera.streaming.common import with_trigger

HOUR = 3600
COUNTS = "window_start timestamp, word string, n bigint"


@dataclass(frozen=True)
class WindowJob:
    """Windows of ``seconds``, counted up to ``deadline`` seconds after they start.

    ``report`` makes the published rows, which have a window_start, from the counts
    (window_start, word, n). They may look ``back`` seconds further than the window itself.
    """

    seconds: int
    deadline: int
    tokens: Callable[[Column], Column]
    report: Callable[[DataFrame], DataFrame]
    schema: str
    back: int = 0

    def start(self, time: str) -> Column:
        return F.timestamp_seconds(F.floor(F.unix_seconds(time) / self.seconds) * self.seconds)

    def closed(self, newest: int) -> Column:
        """Whether a line that arrived in second ``newest`` is past a window's deadline."""
        return F.unix_seconds("window_start") + self.deadline < newest


def _read_hours(spark: SparkSession, path: str, schema: str, hours: Iterable[int]) -> DataFrame:
    found = [p for p in (f"{path}/hour={h}" for h in sorted(set(hours))) if path_exists(spark, p)]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*found)


def _write(rows: DataFrame, path: str, *keys: str) -> None:
    hour = F.floor(F.unix_seconds("window_start") / HOUR).cast("bigint")
    rows.withColumn("hour", hour).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", *keys).parquet(path)


def _newest(spark: SparkSession, out_dir: str, batch_id: int | None = None) -> int | None:
    """The newest second of arrival up to a batch, or up to now."""
    path = f"{out_dir}/clock" if batch_id is None else f"{out_dir}/clock/batch_id={batch_id}"
    return spark.read.schema("newest bigint").parquet(path).agg(F.max("newest")).first()[0] if path_exists(spark, path) else None


def window_stream(lines: DataFrame, out_dir: str, job: WindowJob, live: bool = False) -> StreamingQuery:
    """Count the words of every window of ``lines`` (sent_at, arrived_at, line) and publish closed windows."""

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        placed = df.select(job.start("sent_at").alias("window_start"), "arrived_at", "line")
        in_time = F.col("arrived_at") <= F.timestamp_seconds(F.unix_seconds("window_start") + job.deadline)
        hour = F.floor(F.unix_seconds("window_start") / HOUR)
        last, touched = placed.agg(F.max(F.unix_seconds("arrived_at")), F.collect_set(F.when(in_time, hour))).first()
        words = placed.where(in_time).select("window_start", F.explode(job.tokens(F.col("line"))).alias("word"))
        counts = words.groupBy("window_start", "word").agg(F.count("*").alias("n"))
        _write(counts.withColumn("batch_id", F.lit(batch_id)), f"{out_dir}/counts", "batch_id")

        before = _newest(spark, out_dir, batch_id - 1)
        newest = max((x for x in (before, last) if x is not None), default=None)
        if newest is None:
            return
        # What this batch changed, windows that look back on it, and what the new lines closed.
        hours = {h + i for h in touched for i in range(-(-job.back // HOUR) + 1)}
        if before is not None:
            hours |= set(range((before - job.deadline) // HOUR, (newest - job.deadline) // HOUR + 1))
        reach = {h - i for h in hours for i in range(-(-job.back // HOUR) + 1)}
        known = _read_hours(spark, f"{out_dir}/counts", COUNTS, reach).groupBy("window_start", "word").agg(F.sum("n").alias("n"))
        # An hour is published whole. Its row without a word replaces what is no longer true even if nothing takes its place.
        marks = spark.createDataFrame([(h * HOUR,) for h in hours], "second bigint").select(F.timestamp_seconds("second").alias("window_start"))
        report = job.report(known).where(hour.isin(sorted(hours)) & job.closed(newest))
        _write(report.unionByName(marks, allowMissingColumns=True), f"{out_dir}/published")
        spark.range(1).select(F.lit(newest).cast("bigint").alias("newest")).write.mode("overwrite").parquet(f"{out_dir}/clock/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/checkpoint")
    return with_trigger(writer, live).start()


def published_windows(spark: SparkSession, out_dir: str, job: WindowJob) -> DataFrame:
    """Rows of all windows that were published so far."""
    path = f"{out_dir}/published"
    if not path_exists(spark, path):
        return spark.createDataFrame([], job.schema)
    return spark.read.schema(job.schema).parquet(path).where("word is not null").select(*spark.createDataFrame([], job.schema).columns)


def unfinished_windows(spark: SparkSession, out_dir: str, job: WindowJob) -> DataFrame:
    """Rows of the windows that may still change, as of now."""
    newest = _newest(spark, out_dir)
    if newest is None:
        return spark.createDataFrame([], job.schema)
    counts = spark.read.schema(f"{COUNTS}, hour bigint").parquet(f"{out_dir}/counts")
    recent = counts.where(F.col("hour") >= (newest - job.deadline - job.back) // HOUR)
    return job.report(recent.groupBy("window_start", "word").agg(F.sum("n").alias("n"))).where(~job.closed(newest))
