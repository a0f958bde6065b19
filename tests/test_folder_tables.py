"""Jobs over tables that are folders of part files, and inputs that once broke a job."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.escaped import split_escaped
from tessera.sources.uploads import load_uploads
from tessera.streaming import ratings as R
from tessera.streaming import words as W


def test_word_stream_reads_every_part_file(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/line_stream.parquet")
    lines.repartition(4).write.parquet(str(tmp_path / "line_stream.parquet"))
    want = W.stream_word_count(spark, small_dir).collect()
    assert want and sorted(W.stream_word_count(spark, str(tmp_path)).collect()) == sorted(want)


def test_late_alerts_survive_files_out_of_order(spark, tmp_path):
    """Made-up events, all more than a day late, in files whose arrival times run backwards."""
    for day in (9, 5, 7):
        row = spark.sql(f"select 1L user_id, {day}L film_id, 3 rating, 1735689600L ts, timestamp'2025-01-0{day} 00:00:00' received_at")
        row.coalesce(1).write.mode("append").parquet(str(tmp_path / "film_ratings.parquet"))
    assert {r.film_id for r in R.stream_late_rating_alerts(spark, str(tmp_path)).collect()} == {5, 7, 9}


@pytest.mark.parametrize("separator", [" ", "\u0085", "\r", "\n"])
def test_escaped_line_separators_keep_the_text_before_them(spark, separator):
    line = spark.createDataFrame([(f"ab\\{separator}c,d\\",)], "line string")
    assert line.select(split_escaped(F.col("line"))).first()[0] == [f"ab{separator}c", "d\\"]


def test_uploads_with_numeric_names_and_case_variants(spark, tmp_path):
    """Made-up uploads whose names look like equal numbers and whose headers differ in case alone."""
    files = {"up/012.csv": ["a,b", "1,2"], "up/12.csv": ["Id,id", "3,4"], "up/empty.csv": ["x,y"]}
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines, 1)]
    uploads = spark.createDataFrame(rows, "upload_path string, line_no long, line string")
    status = load_uploads(spark, uploads, "numbered", str(tmp_path / "numbered"))
    tables = {r.upload_path: r.table_name for r in status.collect()}
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    got = {path: [tuple(r) for r in session.table(f"numbered.`{name}`").collect()] for path, name in tables.items()}
    assert got == {"up/012.csv": [("1", "2")], "up/12.csv": [("3", "4")], "up/empty.csv": []}


def test_uploads_without_data_lines(spark, tmp_path):
    uploads = spark.createDataFrame([("up/only.csv", 1, "x,y")], "upload_path string, line_no long, line string")
    assert load_uploads(spark, uploads, "headers", str(tmp_path / "headers")).first().status == "loaded"
