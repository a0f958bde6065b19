"""Rating activity over time: arrival delays, re-ratings and monthly film trends.

Days and months are UTC calendar days computed from epoch seconds, so results
do not depend on the session time zone. Every job is one aggregation over the
rating events (with map-side combining), keyed by day, pair or film-month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.runtime import read_table

LATE_AFTER_SECONDS = 86_400


def utc_day(epoch_seconds: Column) -> Column:
    """The UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86_400)).cast("int"))


def arrival_delays(ratings: DataFrame) -> DataFrame:
    """Per UTC day of arrival: events, late events (over a day), mean and largest delay in seconds."""
    delay_micros = F.unix_micros("received_at") - F.col("ts") * F.lit(1_000_000)
    with_delay = ratings.select(
        utc_day(F.unix_seconds("received_at")).alias("arrival_day"),
        delay_micros.alias("delay_micros"),
    )
    return with_delay.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("delay_micros") > F.lit(LATE_AFTER_SECONDS * 1_000_000)).alias("n_late"),
        (F.avg("delay_micros") / F.lit(1_000_000)).cast("double").alias("mean_delay_s"),
        F.floor(F.max("delay_micros") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )


def rerated(ratings: DataFrame) -> DataFrame:
    """Pairs whose non-null rating changed: first and last rating by event time, counts."""
    order = F.struct("ts", "received_at", "rating")
    per_pair = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id", "film_id")
        .agg(
            F.min(order).alias("first"),
            F.max(order).alias("last"),
            F.count(F.lit(1)).alias("n_deliveries"),
            F.count_distinct("rating").alias("n_ratings"),
        )
    )
    return per_pair.where(F.col("n_ratings") >= 2).select(
        "user_id",
        "film_id",
        F.col("first.rating").alias("first_rating"),
        F.col("last.rating").alias("last_rating"),
        F.col("first.ts").alias("first_ts"),
        F.col("last.ts").alias("last_ts"),
        "n_deliveries",
        "n_ratings",
    )


def monthly_film_ratings(ratings: DataFrame) -> DataFrame:
    """Per film and UTC month of event time: distinct valid ratings (1 to 5) and their mean."""
    distinct_valid = ratings.where(F.col("rating").between(1, 5)).dropDuplicates()
    with_month = distinct_valid.select(
        "film_id", F.trunc(utc_day(F.col("ts")), "month").alias("month"), "rating"
    )
    return with_month.groupBy("film_id", "month").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").cast("double").alias("mean_rating")
    )


def rating_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-delay figures of rating events per UTC day of arrival."""
    return arrival_delays(read_table(spark, tables_dir, "film_ratings"))


def rerated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewer and film pairs rated more than once with a changed rating."""
    return rerated(read_table(spark, tables_dir, "film_ratings"))


def film_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film and month: number and mean of distinct valid ratings."""
    return monthly_film_ratings(read_table(spark, tables_dir, "film_ratings"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a view ``film_ratings``.
# --------------------------------------------------------------------------

RATING_ARRIVAL_DELAY_SQL = """
SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER)) AS arrival_day,
       count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE epoch_us(received_at) - ts * 1000000 > 86400000000)::BIGINT AS n_late,
       avg(epoch_us(received_at) - ts * 1000000) / 1000000 AS mean_delay_s,
       floor(max(epoch_us(received_at) - ts * 1000000) / 1000000)::BIGINT AS max_delay_s
FROM film_ratings GROUP BY 1
"""

RERATED_PAIRS_SQL = """
SELECT user_id, film_id,
       arg_min(rating, (ts, received_at, rating)) AS first_rating,
       arg_max(rating, (ts, received_at, rating)) AS last_rating,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(*)::BIGINT AS n_deliveries, count(DISTINCT rating)::BIGINT AS n_ratings
FROM film_ratings WHERE rating IS NOT NULL
GROUP BY user_id, film_id HAVING count(DISTINCT rating) >= 2
"""

FILM_RATING_TREND_SQL = """
SELECT film_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month,
       count(*)::BIGINT AS n_ratings, avg(rating)::DOUBLE AS mean_rating
FROM (SELECT DISTINCT * FROM film_ratings WHERE rating BETWEEN 1 AND 5)
GROUP BY 1, 2
"""
