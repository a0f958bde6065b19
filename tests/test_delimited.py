from oracle import rows_of
from pyspark.sql import functions as F

from tessera.sources.delimited import FILM_LAYOUT, MEMBER_LAYOUT, RATING_LAYOUT, accepted, load_records, parse_records, rejected_lines


def lines(spark, items):
    return spark.createDataFrame([(s,) for s in items], "line string")


def test_member_lines(spark):
    # Made-up record lines for the test, some malformed on purpose.
    df = lines(spark, ["1|24|M|student|00123", "2||F|x|y", "3|99999999999|F|x|y", "4|30|||", "5|30|M|a", "x|1|M|a|b", "6|7|M|a|T8H|extra"])
    parsed = parse_records(df, MEMBER_LAYOUT)
    assert sorted(rows_of(accepted(parsed, MEMBER_LAYOUT))) == [
        (1, 24, "M", "student", "00123"),
        (4, 30, "", "", ""),
        (6, 7, "M", "a", "T8H"),
    ]
    reasons = {r.line: r.reason for r in parsed.where(F.col("reason").isNotNull()).collect()}
    assert reasons == {
        "2||F|x|y": "bad_age",
        "3|99999999999|F|x|y": "bad_age",
        "5|30|M|a": "too_few_fields",
        "x|1|M|a|b": "bad_user_id",
    }


def test_film_lines_skip_field_four(spark):
    df = lines(spark, ["7|Title (1990)|01-Jan-1990|skipped|http://x", "8|T||", "z|T|d|v|l"])
    got = rows_of(accepted(parse_records(df, FILM_LAYOUT), FILM_LAYOUT))
    assert got == [(7, "Title (1990)", "01-Jan-1990", "http://x")]


def test_rating_lines_and_rejects_written(spark, tmp_path):
    df = lines(spark, ["1\t2\t4\t100", "1\t2\t\t100", "1\t2\t3.5\t100\tmore", "1 2 3 4", "1\t2\tfive\t3"])
    out = str(tmp_path / "ratings")
    got = sorted(rows_of(load_records(spark, df, RATING_LAYOUT, out)))
    assert got == [(1, 2, 3.5, 100), (1, 2, 4.0, 100)]
    assert sorted(r.line for r in rejected_lines(spark, out).collect()) == sorted(["1\t2\t\t100", "1 2 3 4", "1\t2\tfive\t3"])
