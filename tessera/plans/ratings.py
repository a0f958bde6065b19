"""Rating-event jobs over ``film_ratings(user_id, film_id, rating, ts, received_at)``.

Reference tables are ``members`` (viewers) and ``films`` (catalogue). Ratings
are events: a pair may be re-rated, a row may be delivered twice, and ratings
may be null or outside 1 to 5. Activity is skewed (one viewer holds about a
tenth of all rows), so per-viewer work aggregates before it joins or ranks:
statistics per occupation join one pre-aggregated row per viewer, and
per-viewer top-k lists are cut down per partition before the shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import HLL_LG_K, approx_distinct, histogram, stats_columns
from tessera.operators.joins import flag_missing, join_item_details, lookup_values
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.plans.films import title_map
from tessera.runtime import folder_bytes, job_dir, read_table, source_files, table_path, work_root

RATING_COLUMNS = ("user_id", "film_id", "rating", "ts", "received_at")
VALIDATION_REASONS = ("null_rating", "bad_rating", "unknown_user", "unknown_film", "repeat", "valid")


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "film_ratings")


def rated(ratings: DataFrame) -> DataFrame:
    """Rows with a non-null rating."""
    return ratings.where(F.col("rating").isNotNull())


def member_activity(ratings: DataFrame) -> DataFrame:
    """Per viewer: rows, distinct films, non-null ratings, first and last event time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("film_id").alias("n_films"),
        F.count("rating").alias("n_rated"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def top_rated(ratings: DataFrame, k: int = 33) -> DataFrame:
    """Each viewer's ``k`` highest ratings: rating desc, film asc, newest event first."""
    order = [F.desc("rating"), F.asc("film_id"), F.desc("ts"), F.desc("received_at")]
    ranked = top_k_per_group(rated(ratings), ["user_id"], order, k)
    return ranked.select("user_id", F.col("rank").cast("int"), "film_id", "rating", "ts")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Per (viewer, film): the newest non-null rating and the number of deliveries.

    Newest means greatest ts, then greatest received_at, then highest rating,
    so arrival order never changes the answer.
    """
    newest = F.struct("ts", "received_at", "rating")
    return (
        rated(ratings)
        .groupBy("user_id", "film_id")
        .agg(F.max(newest).alias("cur"), F.count(F.lit(1)).alias("n_deliveries"))
        .select(
            "user_id",
            "film_id",
            F.col("cur.rating").alias("rating"),
            F.col("cur.ts").alias("ts"),
            F.col("cur.received_at").alias("received_at"),
            "n_deliveries",
        )
    )


def film_statistics(ratings: DataFrame) -> DataFrame:
    """Per film over non-null ratings: count, mean, exact median, deviation, range."""
    stats = rated(ratings).groupBy("film_id").agg(*stats_columns("rating", prefix="r_"))
    return stats.select(
        "film_id",
        F.col("r_n").alias("n"),
        F.col("r_mean").alias("mean_rating"),
        F.col("r_median").alias("median_rating"),
        F.col("r_stddev_pop").alias("stddev_pop"),
        F.col("r_min").cast("int").alias("min_rating"),
        F.col("r_max").cast("int").alias("max_rating"),
    )


def orphans(ratings: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """Rating rows whose viewer or film is missing from the reference tables."""
    flagged = flag_missing(ratings, members, "user_id", "missing_user")
    flagged = flag_missing(flagged, films, "film_id", "missing_film")
    return flagged.where(F.col("missing_user") | F.col("missing_film")).select(
        *RATING_COLUMNS, "missing_user", "missing_film"
    )


# --------------------------------------------------------------------------
# Jobs over a tables folder
# --------------------------------------------------------------------------


def ratings_per_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ratings each viewer gave, over how many films, and when."""
    return member_activity(_ratings(spark, tables_dir))


def top_films_with_titles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-rated films with their greatest title and mean rating."""
    per_film = rated(_ratings(spark, tables_dir)).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")
    )
    top = top_k(per_film, [F.desc("n"), F.asc("film_id")], k)
    titles = title_map(read_table(spark, tables_dir, "films")).select("film_id", "title")
    return join_item_details(top, titles, "film_id").select(
        F.col("rank").cast("int"), "film_id", "title", "n", F.col("mean_rating").cast("double")
    )


def occupation_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per viewer occupation: count, distinct viewers and mean rating.

    Ratings are first reduced to one row per viewer (count and sum), so the
    join to the viewer table moves one row per viewer, not one per rating.
    """
    per_user = rated(_ratings(spark, tables_dir)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    occupations = (
        read_table(spark, tables_dir, "members")
        .groupBy("user_id")
        .agg(F.max("occupation").alias("occupation"))
    )
    return (
        per_user.join(occupations, "user_id")
        .groupBy("occupation")
        .agg(
            F.sum("n").cast("bigint").alias("n_ratings"),
            F.count(F.lit(1)).alias("n_users"),
            (F.sum("s") / F.sum("n")).cast("double").alias("mean_rating"),
        )
    )


def ratings_per_member_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """20-bin histogram of rating rows per viewer."""
    per_user = _ratings(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    return histogram(per_user, "c", bins)


def join_ratings_to_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating event with its catalogue title and release date (null when unknown)."""
    films = read_table(spark, tables_dir, "films").select("film_id", "title", "release_date")
    return join_item_details(_ratings(spark, tables_dir), films, "film_id").select(
        "user_id", "film_id", "rating", "ts", "title", "release_date"
    )


def lookup_titles_for_member(spark: SparkSession, tables_dir: str, user_id: int = 789) -> DataFrame:
    """Titles of the films one viewer rated; fails if a film is missing from the catalogue."""
    films_rated = (
        _ratings(spark, tables_dir).where(F.col("user_id") == user_id).select("film_id").distinct()
    )
    return lookup_values(films_rated, read_table(spark, tables_dir, "films"), "film_id", "title")


def rating_distinct_approx(spark: SparkSession, tables_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """HyperLogLog sketch estimates of distinct viewers and films."""
    return _ratings(spark, tables_dir).agg(
        approx_distinct("user_id", lg_k).alias("n_users_est"),
        approx_distinct("film_id", lg_k).alias("n_films_est"),
    )


def film_median_rating_approx(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per film: exact rating count and an approximate median (rank error below n/accuracy)."""
    return rated(_ratings(spark, tables_dir)).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", 0.5, accuracy).cast("double").alias("median_est"),
    )


def rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, range, mean, median and deviation of ratings, and ratings per viewer and film.

    The two divisors (distinct viewers in ``members``, rows of ``films``) are
    scalar subqueries, so the rating scan is one aggregation.
    """
    ratings = _ratings(spark, tables_dir)
    n_members = read_table(spark, tables_dir, "members").select(F.count_distinct("user_id")).scalar()
    n_films = read_table(spark, tables_dir, "films").select(F.count(F.lit(1))).scalar()
    summary = ratings.agg(F.count(F.lit(1)).alias("n_ratings"), *stats_columns("rating", prefix="r_"))
    return summary.select(
        "n_ratings",
        F.col("r_min").cast("int").alias("min_rating"),
        F.col("r_max").cast("int").alias("max_rating"),
        F.col("r_mean").alias("mean_rating"),
        F.col("r_median").alias("median_rating"),
        F.col("r_stddev_pop").alias("stddev_pop"),
        F.try_divide(F.col("n_ratings").cast("double"), n_members).alias("ratings_per_user"),
        F.try_divide(F.col("n_ratings").cast("double"), n_films).alias("ratings_per_film"),
    )


def lookup_member_ratings(spark: SparkSession, tables_dir: str, user_id: int = 789) -> DataFrame:
    """All rating rows of one viewer; the filter reaches the Parquet scan."""
    return _ratings(spark, tables_dir).where(F.col("user_id") == user_id).select(*RATING_COLUMNS)


def top_rated_by_member(spark: SparkSession, tables_dir: str, k: int = 33) -> DataFrame:
    """Each viewer's ``k`` highest-rated films."""
    return top_rated(_ratings(spark, tables_dir), k)


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating events referring to a viewer or film missing from the reference tables."""
    return orphans(
        _ratings(spark, tables_dir),
        read_table(spark, tables_dir, "members"),
        read_table(spark, tables_dir, "films"),
    )


def film_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film: count, mean, exact median, population deviation and range of ratings."""
    return film_statistics(_ratings(spark, tables_dir))


# --------------------------------------------------------------------------
# Validation with clean and quarantine tables
# --------------------------------------------------------------------------


def validate_ratings(ratings: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """Checked rating rows: each distinct row with its reasons and how many copies it stands for.

    Identical rows are collapsed into one group with a copy count (a
    map-side-combined aggregation), and the checks against the viewer and film
    tables run once per group. A group yields at most two rows: its first copy
    with the group's reasons (``copies`` = 1), and, when repeated, the other
    copies with ``repeat`` added (``copies`` = the number of repeats). No group
    is ever expanded row by row, so a row repeated millions of times costs one
    output row.
    """
    groups = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    groups = flag_missing(groups, members, "user_id", "unknown_user")
    groups = flag_missing(groups, films, "film_id", "unknown_film")
    rating = F.col("rating")
    checks = F.array(
        F.when(rating.isNull(), F.lit("null_rating")),
        F.when(rating.isNotNull() & ~rating.between(1, 5), F.lit("bad_rating")),
        F.when(F.col("unknown_user"), F.lit("unknown_user")),
        F.when(F.col("unknown_film"), F.lit("unknown_film")),
    )
    base = F.filter(checks, lambda r: r.isNotNull())
    parts = F.array(
        F.struct(base.alias("reasons"), F.lit(1).cast("bigint").alias("copies")),
        F.struct(
            F.concat(base, F.array(F.lit("repeat"))).alias("reasons"),
            (F.col("n_copies") - 1).alias("copies"),
        ),
    )
    return (
        groups.select(*RATING_COLUMNS, F.inline(parts))
        .where(F.col("copies") > 0)
        .select(*RATING_COLUMNS, "reasons", "copies")
    )


def rating_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every rating event; write clean and quarantined rows; count rows per reason.

    One pass writes the checked rows partitioned by outcome: ``outcome=clean``
    is the clean table (one row per distinct valid event), ``outcome=quarantine``
    holds failing rows with their reasons and the number of copies each stands
    for. The counts are read back from that table.
    """
    src = table_path(tables_dir, "film_ratings")
    out = out_dir or job_dir(spark, "rating_validation", src)
    checked = validate_ratings(
        spark.read.parquet(src),
        read_table(spark, tables_dir, "members"),
        read_table(spark, tables_dir, "films"),
    )
    checked.withColumn(
        "outcome", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    ).write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/checked")
    written = spark.read.parquet(f"{out}/checked")

    def rows_with(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0)).cast("bigint")

    per_reason = F.array(
        *[F.struct(F.lit(r).alias("reason"), rows_with(F.array_contains("reasons", r)).alias("n")) for r in VALIDATION_REASONS[:-1]],
        F.struct(F.lit("valid").alias("reason"), rows_with(F.col("outcome") == "clean").alias("n")),
    )
    return written.agg(per_reason.alias("c")).select(F.inline("c"))


# --------------------------------------------------------------------------
# Upsert of current ratings into a versioned table
# --------------------------------------------------------------------------


STATE_DATABASE = "tessera_state"
# Bucket sizing of the current-rating table: at least 8 buckets, about 512 MB
# of Parquet per bucket, always a power of two.
MIN_STATE_BUCKETS = 8
STATE_BUCKET_BYTES = 512 * 1024 * 1024
STATE_SCHEMA = "user_id BIGINT, film_id BIGINT, rating INT, ts BIGINT, received_at TIMESTAMP, n_deliveries BIGINT"


def _versions(spark: SparkSession, folder: str, complete: bool) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = [s.getPath() for s in fs.listStatus(hpath) if s.getPath().getName().startswith("v=")]
    return [int(v.getName()[2:]) for v in found if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(v, "_SUCCESS"))]


def state_buckets(n_bytes: int, at_least: int = MIN_STATE_BUCKETS) -> int:
    """Power-of-two bucket count giving about ``STATE_BUCKET_BYTES`` per bucket."""
    buckets = max(at_least, MIN_STATE_BUCKETS)
    while buckets * STATE_BUCKET_BYTES < n_bytes:
        buckets *= 2
    return buckets


def _state_table(spark: SparkSession, table_dir: str, version: int, buckets: int, new: bool = False) -> str:
    """Catalog name of one state version, registered over its folder if this session lacks it.

    Each version is a bucketed table (clustered and sorted by user_id, film_id),
    so a merge joins it with the delivery without shuffling the state.
    """
    digest = hashlib.sha1(table_dir.encode("utf-8")).hexdigest()[:10]
    name = f"{STATE_DATABASE}.current_ratings_{digest}_v{version}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {STATE_DATABASE} LOCATION '{table_dir}/_catalog'")
    if new:  # forgets what a stopped merge registered; the files of an external table stay
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({STATE_SCHEMA}) USING parquet "
        f"CLUSTERED BY (user_id, film_id) SORTED BY (user_id, film_id) INTO {buckets} BUCKETS "
        f"LOCATION '{table_dir}/v={version}'"
    )
    return name


def merge_current_ratings(
    spark: SparkSession, ratings: DataFrame, table_dir: str, buckets: int | None = None
) -> DataFrame:
    """Bring the current-rating table at ``table_dir`` up to date with ``ratings``.

    ``ratings`` is the whole table of events, as read from its files. Files that
    arrived since the last merge are merged: new pairs are inserted; an existing
    pair is replaced only by a newer row (greater ts, then received_at, then
    rating) and its delivery count grows. Without new files nothing happens. If
    a merged file has changed or gone, the table is built anew from all files.

    Each merge writes a new version ``v=N``, bucketed by (user_id, film_id): the
    new events are reduced to one row per pair and hash-partitioned into the
    same buckets, so the full outer join with the previous version moves only
    them. The bucket count is sized from the data; when the table outgrows it,
    it doubles, and only that merge shuffles the state. ``buckets`` fixes the
    count instead. A version counts once the list of its files, written last,
    is complete, so a merge that was stopped is simply done again. Earlier
    versions stay, as readers may still use them. Returns the current version.
    """
    work_root(spark)
    files = source_files(ratings).checkpoint()
    listed = f"{table_dir}/_files"
    latest = max(_versions(spark, listed, complete=True), default=None)
    current, arrived, at_least = None, files, MIN_STATE_BUCKETS
    if latest is not None:
        merged_files = spark.read.parquet(f"{listed}/v={latest}")
        known = merged_files.first()
        if known and merged_files.join(files, files.columns, "left_anti").isEmpty():
            arrived, at_least = files.join(merged_files, "path", "left_anti"), known.buckets
            current = spark.table(_state_table(spark, table_dir, latest, known.buckets))
            # The driver plans a scan file by file anyway; naming the new ones spares reading the others.
            paths = [r.path for r in arrived.select("path").collect()]
            if not paths:
                return current
            ratings = ratings.where(F.col("_metadata.file_path").isin(paths))
    n_bytes = arrived.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    if current is not None:
        n_bytes += folder_bytes(spark, f"{table_dir}/v={latest}")
    target = buckets or state_buckets(n_bytes, at_least)
    merged = current_ratings(ratings).repartition(target, "user_id", "film_id")
    if current is not None:
        event = F.struct("ts", "received_at", "rating")
        new = merged.select("user_id", "film_id", event.alias("new"), F.col("n_deliveries").alias("new_n"))
        old = current.select("user_id", "film_id", event.alias("old"), F.col("n_deliveries").alias("old_n"))
        merged = old.join(new, ["user_id", "film_id"], "full_outer").select(
            "user_id",
            "film_id",
            F.inline(F.array(F.greatest("old", "new"))),
            (F.coalesce("old_n", F.lit(0)) + F.coalesce("new_n", F.lit(0))).alias("n_deliveries"),
        )
    version = max(_versions(spark, table_dir, complete=False), default=0) + 1
    name = _state_table(spark, table_dir, version, target, new=True)
    merged.select("user_id", "film_id", "rating", "ts", "received_at", "n_deliveries").write.insertInto(name)
    files.withColumn("buckets", F.lit(target)).write.parquet(f"{listed}/v={version}")
    return spark.table(name)


def rating_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the rating events into the current-rating table and return its current state."""
    src = table_path(tables_dir, "film_ratings")
    target = table_dir or job_dir(spark, "rating_upsert", src)
    return merge_current_ratings(spark, spark.read.parquet(src), target).select(
        "user_id", "film_id", "rating", "ts", "received_at", "n_deliveries"
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views ``film_ratings``, ``members``, ``films``.
# --------------------------------------------------------------------------

RATINGS_PER_MEMBER_SQL = """
SELECT user_id, count(*)::BIGINT AS n_rows, count(DISTINCT film_id)::BIGINT AS n_films,
       count(rating)::BIGINT AS n_rated, min(ts) AS first_ts, max(ts) AS last_ts
FROM film_ratings GROUP BY user_id
"""

TOP_FILMS_WITH_TITLES_SQL = """
WITH per_film AS (
  SELECT film_id, count(*)::BIGINT AS n, avg(rating)::DOUBLE AS mean_rating
  FROM film_ratings WHERE rating IS NOT NULL GROUP BY film_id
), top AS (
  SELECT *, row_number() OVER (ORDER BY n DESC, film_id) AS rank FROM per_film
), titles AS (SELECT film_id, max(title) AS title FROM films GROUP BY film_id)
SELECT rank::INTEGER AS rank, top.film_id, titles.title, n, mean_rating
FROM top LEFT JOIN titles ON titles.film_id = top.film_id WHERE rank <= 10
"""

OCCUPATION_RATING_STATS_SQL = """
WITH occ AS (SELECT user_id, max(occupation) AS occupation FROM members GROUP BY user_id)
SELECT occ.occupation, count(*)::BIGINT AS n_ratings, count(DISTINCT r.user_id)::BIGINT AS n_users,
       avg(r.rating)::DOUBLE AS mean_rating
FROM film_ratings r JOIN occ ON occ.user_id = r.user_id
WHERE r.rating IS NOT NULL GROUP BY occ.occupation
"""

RATINGS_PER_MEMBER_HISTOGRAM_SQL = """
WITH v AS (SELECT count(*)::BIGINT AS x FROM film_ratings GROUP BY user_id),
s AS (SELECT count(*) AS total, min(x) AS a, max(x) AS b FROM v),
binned AS (
  SELECT CASE WHEN s.a = s.b THEN 1 ELSE least((20 * (x - s.a)) // (s.b - s.a) + 1, 20) END AS bin
  FROM v, s
),
c AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
bins AS (
  SELECT unnest(CASE WHEN a = b THEN [1] ELSE range(1, 21) END) AS bin, total, a::DOUBLE AS a,
         (b - a)::DOUBLE / 20 AS w
  FROM s WHERE total > 0
)
SELECT bins.bin::INTEGER AS bin, a + (bins.bin - 1) * w AS lo, a + bins.bin * w AS hi,
       COALESCE(c.n, 0)::BIGINT AS n,
       CASE WHEN w > 0 THEN COALESCE(c.n, 0) / (total * w) END AS density
FROM bins LEFT JOIN c ON c.bin = bins.bin
"""

JOIN_RATINGS_TO_FILMS_SQL = """
SELECT r.user_id, r.film_id, r.rating, r.ts, f.title, f.release_date
FROM film_ratings r LEFT JOIN films f ON f.film_id = r.film_id
"""

LOOKUP_TITLES_FOR_MEMBER_SQL = """
SELECT r.film_id, max(f.title) AS title
FROM (SELECT DISTINCT film_id FROM film_ratings WHERE user_id = 789) r
JOIN films f ON f.film_id = r.film_id GROUP BY r.film_id
"""

RATING_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS n_ratings, min(rating)::INTEGER AS min_rating, max(rating)::INTEGER AS max_rating,
       avg(rating)::DOUBLE AS mean_rating, median(rating::DOUBLE) AS median_rating,
       stddev_pop(rating)::DOUBLE AS stddev_pop,
       count(*) / NULLIF((SELECT count(DISTINCT user_id) FROM members), 0)::DOUBLE AS ratings_per_user,
       count(*) / NULLIF((SELECT count(*) FROM films), 0)::DOUBLE AS ratings_per_film
FROM film_ratings
"""

LOOKUP_MEMBER_RATINGS_SQL = """
SELECT user_id, film_id, rating, ts, received_at FROM film_ratings WHERE user_id = 789
"""

TOP_RATED_BY_MEMBER_SQL = """
SELECT user_id, rank::INTEGER AS rank, film_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY rating DESC, film_id ASC, ts DESC, received_at DESC) AS rank
  FROM film_ratings WHERE rating IS NOT NULL
) WHERE rank <= 33
"""

RATING_UPSERT_SQL = """
SELECT user_id, film_id, arg_max(rating, (ts, received_at, rating)) AS rating,
       max(ts) AS ts, arg_max(received_at, (ts, received_at, rating)) AS received_at,
       count(*)::BIGINT AS n_deliveries
FROM film_ratings WHERE rating IS NOT NULL GROUP BY user_id, film_id
"""

RATING_VALIDATION_SQL = """
WITH g AS (
  SELECT user_id, film_id, rating, ts, received_at, count(*) AS copies
  FROM film_ratings GROUP BY ALL
), f AS (
  SELECT g.*,
         rating IS NULL AS null_rating,
         rating IS NOT NULL AND (rating < 1 OR rating > 5) AS bad_rating,
         user_id NOT IN (SELECT user_id FROM members) AS unknown_user,
         film_id NOT IN (SELECT film_id FROM films) AS unknown_film
  FROM g
)
SELECT 'null_rating' AS reason, COALESCE(sum(copies) FILTER (WHERE null_rating), 0)::BIGINT AS n FROM f
UNION ALL SELECT 'bad_rating', COALESCE(sum(copies) FILTER (WHERE bad_rating), 0)::BIGINT FROM f
UNION ALL SELECT 'unknown_user', COALESCE(sum(copies) FILTER (WHERE unknown_user), 0)::BIGINT FROM f
UNION ALL SELECT 'unknown_film', COALESCE(sum(copies) FILTER (WHERE unknown_film), 0)::BIGINT FROM f
UNION ALL SELECT 'repeat', COALESCE(sum(copies - 1), 0)::BIGINT FROM f
UNION ALL SELECT 'valid', count(*) FILTER (WHERE NOT (null_rating OR bad_rating OR unknown_user OR unknown_film))::BIGINT FROM f
"""

ORPHAN_RATINGS_SQL = """
SELECT user_id, film_id, rating, ts, received_at,
       user_id NOT IN (SELECT user_id FROM members) AS missing_user,
       film_id NOT IN (SELECT film_id FROM films) AS missing_film
FROM film_ratings
WHERE user_id NOT IN (SELECT user_id FROM members) OR film_id NOT IN (SELECT film_id FROM films)
"""

FILM_RATING_STATS_SQL = """
SELECT film_id, count(*)::BIGINT AS n, avg(rating)::DOUBLE AS mean_rating,
       median(rating::DOUBLE) AS median_rating, stddev_pop(rating)::DOUBLE AS stddev_pop,
       min(rating)::INTEGER AS min_rating, max(rating)::INTEGER AS max_rating
FROM film_ratings WHERE rating IS NOT NULL GROUP BY film_id
"""
