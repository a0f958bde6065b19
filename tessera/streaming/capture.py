"""Capture a raw stream into a table, every row exactly once across restarts.

The file sink commits each micro-batch's files in its own metadata log
together with the checkpointed source offsets, so a restart resumes after the
last committed batch and readers of the table only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.runtime import job_dir, path_exists, table_path
from tessera.streaming.common import run, table_stream, with_trigger


def capture_stream(rows: DataFrame, out_dir: str, live: bool = False) -> StreamingQuery:
    """Append every incoming row, unchanged, to the Parquet table ``out_dir/rows``."""
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/rows")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    return with_trigger(writer, live).start()


def captured(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The captured rows committed so far."""
    if not path_exists(spark, f"{out_dir}/rows/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{out_dir}/rows")


def stream_line_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture the text stream into a table, every line exactly once."""
    out = job_dir(spark, "stream_line_capture", table_path(tables_dir, "line_stream"))
    run(capture_stream(table_stream(spark, tables_dir, "line_stream"), out), False)
    return captured(spark, out, "seq bigint, sent_at timestamp, arrived_at timestamp, line string").select(
        "seq", "sent_at", "arrived_at", "line"
    )


STREAM_LINE_CAPTURE_SQL = """
SELECT seq, sent_at, arrived_at, line FROM line_stream
"""
