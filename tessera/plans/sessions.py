"""Sittings of viewers: their ratings grouped where less than half an hour lies between.

One viewer may hold a tenth of all ratings. Sessions are therefore cut per viewer
and day, where most of them are complete. Only those that come close to midnight
are then put in one order per viewer, a short row each, to join what runs over it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.runtime import read_table, work_root

GAP_SECONDS = 1800
DAY_SECONDS = 86_400


def with_session_start(rows: DataFrame, by: list[str], start: str, end: str, gap: int) -> DataFrame:
    """Add session_start: the last ``start``, up to a row's own, that lies ``gap`` seconds or more after the end before it."""
    order = Window.partitionBy(*by).orderBy(start)
    before = F.lag(end).over(order)
    fresh = rows.withColumn("_fresh", F.when(before.isNull() | (F.col(start) - before >= gap), F.col(start)))
    return fresh.withColumn("session_start", F.max("_fresh").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_fresh")


def sessions(ratings: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """One row per viewer and session: its first and last second, ratings and distinct films.

    Rows equal in every column are one rating delivered again. The order and time
    of arrival don't matter. Ratings without a viewer or a time are left out.
    """
    day = ["user_id", "midnight"]
    timed = ratings.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    by_day = timed.withColumn("midnight", F.col("ts") - F.pmod("ts", F.lit(DAY_SECONDS)))
    # In this order a repeated delivery follows its first copy; the windows below use the same shuffle.
    columns = ["ts", *(c for c in ratings.columns if c not in ("user_id", "ts"))]
    order = Window.partitionBy(*day).orderBy(*columns)
    again = reduce(and_, (F.col(c).eqNullSafe(F.lag(c).over(order)) for c in columns))
    events = by_day.withColumn("again", again).where("NOT again").select(*day, "film_id", "ts")
    in_day = with_session_start(events, day, "ts", "ts", gap).withColumnRenamed("session_start", "part_start")

    # All rows of a part are in one place and, sorted by film, counted as they pass.
    part = Window.partitionBy(*day, "part_start")
    by_film = part.orderBy("film_id")
    new_film = F.col("film_id").isNotNull() & ~F.col("film_id").eqNullSafe(F.lag("film_id").over(by_film))
    marked = in_day.withColumns({"first": F.row_number().over(by_film) == 1, "new_film": new_film.cast("long")})
    counted = marked.withColumns({
        "part_end": F.max("ts").over(part), "n_ratings": F.count("*").over(part), "n_films": F.sum("new_film").over(part)
    })
    # A part that keeps the gap from both midnights is a whole session, and one row has all its figures.
    whole = (F.col("part_start") - F.col("midnight") >= gap) & (F.col("midnight") + DAY_SECONDS - F.col("part_end") >= gap)
    work_root(ratings.sparkSession)
    kept = counted.withColumn("whole", whole).where("first OR NOT whole").drop("midnight", "new_film").checkpoint()

    parts = kept.where("first AND NOT whole").select("user_id", "part_start", "part_end")
    starts = with_session_start(parts, ["user_id"], "part_start", "part_end", gap).drop("part_end")
    over_midnight = kept.where("NOT whole").join(starts, ["user_id", "part_start"]).groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count("*").alias("n_ratings"), F.count_distinct("film_id").alias("n_films")
    )
    within_day = kept.where("whole").select(
        "user_id", F.col("part_start").alias("session_start"), F.col("part_end").alias("session_end"), "n_ratings", "n_films"
    )
    return within_day.unionByName(over_midnight)


def viewer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long viewers stay and how many films they rate at a time."""
    return sessions(read_table(spark, tables_dir, "film_ratings"))


# Reference SQL (DuckDB dialect) over a view ``film_ratings``.
VIEWER_SESSIONS_SQL = """
WITH events AS (SELECT DISTINCT * FROM film_ratings
), marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < 1800 THEN 0 ELSE 1 END AS fresh FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_ratings, count(DISTINCT film_id) AS n_films
FROM numbered GROUP BY user_id, session
"""
