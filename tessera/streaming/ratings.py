"""Streaming jobs over rating events in arrival (``received_at``) order.

Redelivered rows are identical in every column, ``received_at`` included, so
deduplication keys on all columns. Files may arrive in any order, so there is no
watermark, which would drop rows: the state store keeps the key of every event
counted so far (alerts keep those of late events alone). State and progress live in the checkpoint, so a
restart neither recounts nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.runtime import job_dir, path_exists, table_path
from tessera.streaming.common import batch_writer, latest_per_key, read_batches, run, table_stream, with_trigger

LATE_AFTER_SECONDS = 86_400
RATING_COLUMNS = ("user_id", "film_id", "rating", "ts", "received_at")


def _distinct_events(ratings: DataFrame) -> DataFrame:
    return ratings.dropDuplicates(list(RATING_COLUMNS))


def film_counts_stream(ratings: DataFrame, out_dir: str, live: bool = False) -> StreamingQuery:
    """Running count and rating sum per film over distinct valid events; changelog per batch."""
    valid = _distinct_events(ratings).where(F.col("rating").between(1, 5))
    per_film = valid.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )
    writer = (
        per_film.writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{out_dir}/changelog"))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    return with_trigger(writer, live).start()


def current_film_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Published per-film figures: latest count and mean rating of every film."""
    changelog = read_batches(spark, f"{out_dir}/changelog", "film_id bigint, n_ratings bigint, rating_sum bigint")
    latest = latest_per_key(changelog, ["film_id"], ["n_ratings", "rating_sum"])
    return latest.select(
        "film_id", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).cast("double").alias("mean_rating")
    )


def late_alerts_stream(ratings: DataFrame, out_dir: str, live: bool = False) -> StreamingQuery:
    """Append one alert per distinct event received more than a day after it happened."""
    delay_micros = F.unix_micros("received_at") - F.col("ts") * F.lit(1_000_000)
    late = _distinct_events(ratings.where(delay_micros > F.lit(LATE_AFTER_SECONDS * 1_000_000)))
    alerts = late.select(
        *RATING_COLUMNS,
        F.floor(delay_micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )
    writer = (
        alerts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/alerts")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    return with_trigger(writer, live).start()


def alerts_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    if not path_exists(spark, f"{out_dir}/alerts/_spark_metadata"):
        return spark.createDataFrame(
            [], "user_id bigint, film_id bigint, rating int, ts bigint, received_at timestamp, delay_seconds bigint"
        )
    return spark.read.parquet(f"{out_dir}/alerts")


def stream_film_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film: running count and mean of distinct valid ratings."""
    out = job_dir(spark, "stream_film_rating_counts", table_path(tables_dir, "film_ratings"))
    run(film_counts_stream(table_stream(spark, tables_dir, "film_ratings"), out), False)
    return current_film_counts(spark, out)


def stream_late_rating_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for rating events received more than a day after they happened."""
    out = job_dir(spark, "stream_late_rating_alerts", table_path(tables_dir, "film_ratings"))
    run(late_alerts_stream(table_stream(spark, tables_dir, "film_ratings"), out), False)
    return alerts_so_far(spark, out).select(*RATING_COLUMNS, "delay_seconds")


STREAM_FILM_RATING_COUNTS_SQL = """
SELECT film_id, count(*)::BIGINT AS n_ratings, avg(rating)::DOUBLE AS mean_rating
FROM (SELECT DISTINCT * FROM film_ratings) WHERE rating BETWEEN 1 AND 5 GROUP BY film_id
"""

STREAM_LATE_RATING_ALERTS_SQL = """
SELECT user_id, film_id, rating, ts, received_at,
       floor((epoch_us(received_at) - ts * 1000000) / 1000000)::BIGINT AS delay_seconds
FROM (SELECT DISTINCT * FROM film_ratings)
WHERE epoch_us(received_at) - ts * 1000000 > 86400000000
"""
