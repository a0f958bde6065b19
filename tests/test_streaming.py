import glob
import os
import shutil

import pytest
from oracle import assert_matches_sql, tables
from pyspark.sql import Window
from pyspark.sql import functions as F
from tessera.streaming import common, ratings, windows, words


def _split(spark, data_dir, table, order, parts, dest, whole=None):
    """Write the table as ``parts`` files in ``order``; rows sharing ``whole`` stay in one file."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    if whole:
        groups = df.select(whole).distinct().withColumn("_part", F.ntile(parts).over(Window.orderBy(whole)))
        tagged = df.join(groups, whole)
    else:
        tagged = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{dest}/part-{i:03d}")
    return df.schema


def _run_in_halves(spark, schema, src, out, start, parts):
    """Land the first half of the files, drain, land the rest, restart, then restart once more."""
    landing = f"{out}/landing"
    for i in range(1, parts + 1):
        (part_file,) = glob.glob(f"{src}/part-{i:03d}/*.parquet")
        if i == 1:
            os.makedirs(landing)
        shutil.copy(part_file, f"{landing}/part-{i:03d}.parquet")
        if i == parts // 2 or i == parts:
            _drain(start(common.folder_stream(spark, landing, schema, "*.parquet", max_files_per_trigger=1), out, False))
    _drain(start(common.folder_stream(spark, landing, schema, "*.parquet", max_files_per_trigger=1), out, False))


def _drain(started):
    for query in started if isinstance(started, list) else [started]:
        common.run(query, False)


def test_word_count_restart_and_straddling_seconds(spark, tmp_path):
    data_dir = tables("sf0.01")
    src = str(tmp_path / "src")
    schema = _split(spark, data_dir, "line_stream", ["arrived_at", "seq"], 6, src)
    out = str(tmp_path / "wc")
    _run_in_halves(spark, schema, src, out, words.word_count_stream, 6)
    assert_matches_sql(words.second_counts(spark, out), data_dir, words.STREAM_WORD_COUNT_SQL)
    assert_matches_sql(words.second_previews(spark, out), data_dir, words.STREAM_WORD_PREVIEW_SQL)


def test_totals_and_event_time_restart(spark, tmp_path):
    data_dir = tables("sf0.01")
    src = str(tmp_path / "src")
    schema = _split(spark, data_dir, "line_stream", ["arrived_at", "seq"], 4, src)
    out = str(tmp_path / "tot")
    _run_in_halves(spark, schema, src, out, words.word_totals_stream, 4)
    assert_matches_sql(words.current_totals(spark, out), data_dir, words.STREAM_WORD_TOTALS_SQL)
    out = str(tmp_path / "evt")
    _run_in_halves(spark, schema, src, out, words.event_time_stream, 4)
    both = words.closed_windows(spark, out).unionByName(words.open_windows(spark, out))
    assert_matches_sql(both, data_dir, words.STREAM_EVENT_TIME_WORD_COUNT_SQL)
    assert words.closed_windows(spark, out).count() > 0


@pytest.mark.parametrize("order", ["arrived_at", "-unix_micros(arrived_at)", "xxhash64(seq)"], ids=["in order", "newest first", "mixed"])
def test_windows_do_not_depend_on_the_order_of_files(spark, tmp_path, order):
    data_dir = tables("sf0.001")
    src = str(tmp_path / "src")
    schema = _split(spark, data_dir, "line_stream", [F.expr(order)], 4, src)
    for name, start, job, sql in [
        ("counts", words.event_time_stream, words.MINUTE_COUNTS, words.STREAM_EVENT_TIME_WORD_COUNT_SQL),
        ("trends", words.trending_stream, words.TRENDING, words.STREAM_TRENDING_WORDS_SQL),
    ]:
        out = str(tmp_path / name)
        _run_in_halves(spark, schema, src, out, start, 4)
        both = words.closed_windows(spark, out, job).unionByName(words.open_windows(spark, out, job))
        assert_matches_sql(both, data_dir, sql)
        assert words.closed_windows(spark, out, job).count() > 0


def test_a_batch_reads_only_the_hours_that_it_touches(spark, tmp_path, monkeypatch):
    # Invented lines, one per hour, each landing as a file of its own.
    landing, out, read = str(tmp_path / "landing"), str(tmp_path / "out"), []
    original = windows._read_hours
    monkeypatch.setattr(windows, "_read_hours", lambda spark, path, schema, hours: read.append(len(set(hours))) or original(spark, path, schema, hours))
    for hour in range(6):
        at = F.timestamp_seconds(F.lit(1_772_000_000 + 3600 * hour))
        rows = spark.range(1).select(F.col("id").alias("seq"), at.alias("sent_at"), at.alias("arrived_at"), F.lit("a b").alias("line"))
        rows.coalesce(1).write.mode("append").parquet(landing)
        _drain(words.event_time_stream(common.folder_stream(spark, landing, rows.schema, "*.parquet"), out))
    assert len(read) == 6 and max(read) <= 3
    assert words.closed_windows(spark, out).count() == 10 and words.open_windows(spark, out).count() == 2


def test_rating_streams_restart(spark, tmp_path):
    data_dir = tables("odd")
    src = str(tmp_path / "src")
    schema = _split(spark, data_dir, "film_ratings", ["received_at"], 4, src)
    out = str(tmp_path / "fc")
    _run_in_halves(spark, schema, src, out, ratings.film_counts_stream, 4)
    assert_matches_sql(ratings.current_film_counts(spark, out), data_dir, ratings.STREAM_FILM_RATING_COUNTS_SQL)
    out = str(tmp_path / "late")
    _run_in_halves(spark, schema, src, out, ratings.late_alerts_stream, 4)
    assert_matches_sql(
        ratings.alerts_so_far(spark, out).select(*ratings.RATING_COLUMNS, "delay_seconds"),
        data_dir,
        ratings.STREAM_LATE_RATING_ALERTS_SQL,
    )


def test_live_totals_follow_files_as_they_land(spark, tmp_path):
    data_dir = tables("sf0.01")
    src = str(tmp_path / "src")
    schema = _split(spark, data_dir, "line_stream", ["arrived_at", "seq"], 2, src)
    landing = tmp_path / "landing"
    landing.mkdir()
    out = str(tmp_path / "live")
    query = words.word_totals_stream(common.folder_stream(spark, str(landing), schema, "*.parquet"), out, live=True)
    try:
        for i in (1, 2):
            (part_file,) = glob.glob(f"{src}/part-{i:03d}/*.parquet")
            shutil.copy(part_file, landing / f"part-{i:03d}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(words.current_totals(spark, out), data_dir, words.STREAM_WORD_TOTALS_SQL)
