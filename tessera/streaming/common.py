"""Stream sources, triggers and restart-safe sinks shared by the streaming jobs.

Sources are file streams: every Parquet file that lands in a folder is read
once, and the query's checkpoint remembers which files were processed, so a
restarted query neither loses nor repeats a file.

Sinks written from ``foreachBatch`` are keyed by the micro-batch id and written
with dynamic partition overwrite: a batch replayed after a failure rewrites
exactly its own partition, so results never double. Stateful aggregations in
update mode publish a changelog this way; the current value of a key is its
row from the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tessera.runtime import is_folder, path_exists, table_path

LIVE_INTERVAL = "1 second"


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over table ``name`` in ``tables_dir``.

    A table that is a folder of part files, as Spark writes them, is streamed
    itself, so files that land there later arrive too. A single file is picked
    out of its parent folder by name.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return folder_stream(spark, path, schema, "*.parquet", max_files_per_trigger)
    return folder_stream(spark, tables_dir, schema, f"{name}.parquet", max_files_per_trigger)


def folder_stream(
    spark: SparkSession,
    folder: str,
    schema,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over the Parquet files arriving in ``folder`` (optionally matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines typed into a TCP text socket, with their arrival time as ``arrived_at``.

    The socket source cannot replay after a failure; use a file stream where
    exactly-once results matter.
    """
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )
    return raw.select(F.col("value").alias("line"), F.col("timestamp").alias("arrived_at"))


def with_trigger(writer: DataStreamWriter, live: bool) -> DataStreamWriter:
    """One-second micro-batches while ``live``; otherwise process what is there and stop."""
    return writer.trigger(processingTime=LIVE_INTERVAL) if live else writer.trigger(availableNow=True)


def run(query: StreamingQuery, live: bool) -> StreamingQuery:
    """Block until a drain run finishes (re-raising its failure); return a live query as is."""
    if not live:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows into partition ``batch_id`` of the table at ``path``."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing (optionally transformed) batches under ``path``."""

    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(transform(df) if transform else df, batch_id, path)

    return handle


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The batch-keyed table at ``path``; empty with ``schema`` before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path)


def latest_per_key(changelog: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current value of every key in a changelog: its row from the highest batch id."""
    latest = F.max_by(F.struct(*values), "batch_id").alias("v")
    return changelog.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])
