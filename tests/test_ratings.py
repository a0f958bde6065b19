import datetime as dt
import os

import pytest
from oracle import assert_matches_sql, rows_of, tables
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tessera.plans import ratings as R

RATING_SCHEMA = "user_id bigint, film_id bigint, rating int, ts bigint, received_at timestamp"


@pytest.mark.parametrize(
    "job, sql",
    [
        (R.ratings_per_member, R.RATINGS_PER_MEMBER_SQL),
        (R.top_films_with_titles, R.TOP_FILMS_WITH_TITLES_SQL),
        (R.occupation_rating_stats, R.OCCUPATION_RATING_STATS_SQL),
        (R.ratings_per_member_histogram, R.RATINGS_PER_MEMBER_HISTOGRAM_SQL),
        (R.join_ratings_to_films, R.JOIN_RATINGS_TO_FILMS_SQL),
        (R.rating_summary, R.RATING_SUMMARY_SQL),
        (R.lookup_member_ratings, R.LOOKUP_MEMBER_RATINGS_SQL),
        (R.top_rated_by_member, R.TOP_RATED_BY_MEMBER_SQL),
        (R.orphan_ratings, R.ORPHAN_RATINGS_SQL),
        (R.film_rating_stats, R.FILM_RATING_STATS_SQL),
        (R.rating_validation, R.RATING_VALIDATION_SQL),
        (R.rating_upsert, R.RATING_UPSERT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_jobs_match_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_title_lookup_for_member_present_at_larger_scale(spark):
    data_dir = tables("sf0.1")
    assert_matches_sql(R.lookup_titles_for_member(spark, data_dir), data_dir, R.LOOKUP_TITLES_FOR_MEMBER_SQL)


T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def merged(spark, events, table):
    """The table after a merge, which must always be the newest event of every pair."""
    ratings = spark.read.schema(RATING_SCHEMA).parquet(str(events))
    got = R.merge_current_ratings(spark, ratings, str(table))
    assert sorted(rows_of(got)) == sorted(rows_of(R.current_ratings(ratings).select(got.columns)))
    return sorted((r.user_id, r.film_id, r.rating, r.ts, r.n_deliveries) for r in got.collect())


def add_events(spark, rows, folder):
    spark.createDataFrame(rows, RATING_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def test_upsert_of_added_touched_replaced_and_removed_files(spark, tmp_path):
    # Made-up events; the second delivery holds a late one and one without a rating.
    events, table = tmp_path / "events", tmp_path / "current"
    add_events(spark, [(1, 10, 3, 100, T0), (1, 10, 3, 100, T0), (2, 20, 4, 50, T0)], events)
    (first,) = events.glob("*.parquet")
    assert merged(spark, events, table) == [(1, 10, 3, 100, 2), (2, 20, 4, 50, 1)]
    add_events(spark, [(1, 10, 5, 200, T0), (2, 20, 1, 10, T0), (3, 30, None, 1, T0)], events)
    both = [(1, 10, 5, 200, 3), (2, 20, 4, 50, 2)]
    assert merged(spark, events, table) == both
    versions = len(list(table.glob("v=*")))
    assert merged(spark, events, table) == both and len(list(table.glob("v=*"))) == versions
    os.utime(first, (1, 1))
    assert merged(spark, events, table) == both
    other = tmp_path / "other"
    add_events(spark, [(7, 70, 1, 1, T0)], other)
    first.write_bytes(next(other.glob("*.parquet")).read_bytes())
    first.with_name(f".{first.name}.crc").unlink()
    assert merged(spark, events, table) == [(1, 10, 5, 200, 1), (2, 20, 1, 10, 1), (7, 70, 1, 1, 1)]
    first.unlink()
    assert merged(spark, events, table) == [(1, 10, 5, 200, 1), (2, 20, 1, 10, 1)]


@pytest.mark.parametrize("merges_before", [0, 1])
@pytest.mark.parametrize("stopped_at", ["insertInto", "parquet"])
def test_upsert_after_a_stop_at_either_write(spark, tmp_path, monkeypatch, merges_before, stopped_at):
    events, table = tmp_path / "events", tmp_path / "current"
    add_events(spark, [(1, 10, 3, 100, T0)], events)
    if merges_before:
        merged(spark, events, table)
        add_events(spark, [(1, 10, 4, 200, T0)], events)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DataFrameWriter, stopped_at, stop)
        merged(spark, events, table)
    assert merged(spark, events, table) == ([(1, 10, 4, 200, 2)] if merges_before else [(1, 10, 3, 100, 1)])


def test_upsert_of_no_events(spark, tmp_path):
    add_events(spark, [], tmp_path / "events")
    assert merged(spark, tmp_path / "events", tmp_path / "current") == []
    add_events(spark, [(1, 10, 3, 100, T0)], tmp_path / "events")
    assert merged(spark, tmp_path / "events", tmp_path / "current") == [(1, 10, 3, 100, 1)]


def test_upsert_bucket_count_grows_with_the_state(spark, tmp_path, monkeypatch):
    assert R.state_buckets(0) == 8
    assert R.state_buckets(8 * R.STATE_BUCKET_BYTES) == 8
    assert R.state_buckets(8 * R.STATE_BUCKET_BYTES + 1) == 16
    assert R.state_buckets(1, at_least=32) == 32
    events, table = tmp_path / "events", tmp_path / "current"
    add_events(spark, [(u, 1, 4, 10, T0) for u in range(50)], events)
    monkeypatch.setattr(R, "STATE_BUCKET_BYTES", -(-sum(f.stat().st_size for f in events.glob("*.parquet")) // 8))
    merged(spark, events, table)
    add_events(spark, [(u, 1, 2, 20, T0) for u in range(25, 75)], events)
    got = merged(spark, events, table)
    assert [(u, r, n) for u, _, r, _, n in got] == [(u, 4, 1) for u in range(25)] + [(u, 2, 2) for u in range(25, 50)] + [(u, 2, 1) for u in range(50, 75)]
    buckets = [spark.read.parquet(f"{table}/_files/v={v}").first().buckets for v in (1, 2)]
    assert buckets[0] == 8 and buckets[1] in (16, 32, 64, 128)


def test_validation_reasons_on_small_rows(spark, tmp_path):
    # Made-up rating events for the test, invalid on purpose.
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    ratings = spark.createDataFrame(
        [(1, 1, 3, 1, t), (1, 1, 3, 1, t), (1, 1, None, 2, t), (9, 1, 7, 3, t), (1, 9, 0, 4, t)], RATING_SCHEMA
    )
    members = spark.createDataFrame([(1,)], "user_id bigint")
    films = spark.createDataFrame([(1,)], "film_id bigint")
    got = sorted(((r.rating, r.ts, tuple(r.reasons), r.copies) for r in R.validate_ratings(ratings, members, films).collect()), key=str)
    assert got == sorted([
        (3, 1, (), 1),
        (3, 1, ("repeat",), 1),
        (None, 2, ("null_rating",), 1),
        (7, 3, ("bad_rating", "unknown_user"), 1),
        (0, 4, ("bad_rating", "unknown_film"), 1),
    ], key=str)


def test_validation_keeps_a_heavily_repeated_row_compact(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up repeated event for the test.
    ratings = spark.range(5000).selectExpr(
        "1L AS user_id", "1L AS film_id", "4 AS rating", "10L AS ts", f"TIMESTAMP '{t:%Y-%m-%d %H:%M:%S}' AS received_at"
    )
    members = spark.createDataFrame([(1,)], "user_id bigint")
    films = spark.createDataFrame([(1,)], "film_id bigint")
    got = sorted((tuple(r.reasons), r.copies) for r in R.validate_ratings(ratings, members, films).collect())
    assert got == [((), 1), (("repeat",), 4999)]


def test_top_rated_ranks_and_median_estimate(spark, data_dir):
    top = R.top_rated_by_member(spark, data_dir)
    assert top.agg(F.max("rank")).collect()[0][0] <= 33
    est = {r.film_id: (r.n, r.median_est) for r in R.film_median_rating_approx(spark, data_dir).collect()}
    ratings = spark.read.parquet(f"{data_dir}/film_ratings.parquet").where("rating is not null")
    per_film = ratings.groupBy("film_id").agg(F.sort_array(F.collect_list("rating")).alias("v")).collect()
    for r in per_film:
        n, m = est[r.film_id]
        assert n == len(r.v)
        ranks = [i + 1 for i, x in enumerate(r.v) if x == m]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1
