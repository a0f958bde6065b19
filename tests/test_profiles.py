import pytest
from oracle import assert_matches_sql, rows_of
from pyspark.sql import functions as F

from tessera.functions.years import release_year
from tessera.operators.aggregates import histogram, profile_table, stats_columns
from tessera.plans import members as M


def test_release_year_rules(spark):
    dates = ["07-Mar-1994", "1994", "unknown", "5-Jan-95", "", None, "01-Jan-1900", "abcd", "95", " 1994 ", "x-+123"]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "i int, d string")
    got = [r.y for r in df.orderBy("i").select(release_year(F.col("d")).alias("y")).collect()]
    assert got == [1994, 1994, 1900, 1900, 1900, 1900, 1900, 1900, 95, 994, 123]


def test_statistics_of_small_column(spark):
    df = spark.createDataFrame([(1,), (2,), (5,), (5,)], "x int")
    row = df.agg(*stats_columns("x"), F.stddev_samp("x").alias("s")).collect()[0]
    assert row.mean == 3.25 and row.median == 3.5
    assert abs(row.stddev_pop - 1.785357) < 1e-6 and abs(row.s - 2.061553) < 1e-6


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0,), (5,), (10,), (None,)], "x int")
    got = rows_of(histogram(df, "x", bins=2).orderBy("bin"))
    assert [(b, n) for b, _, _, n, _ in got] == [(1, 1), (2, 2)]
    const = spark.createDataFrame([(7,), (7,)], "x int")
    assert rows_of(histogram(const, "x")) == [(1, 7.0, 7.0, 2, None)]
    empty = spark.createDataFrame([(None,)], "x int")
    assert histogram(empty, "x").count() == 0


def test_null_counts_as_a_distinct_value(spark):
    df = spark.createDataFrame(
        [(1, 30, "M", "a", "1"), (1, 30, "M", "a", "1"), (2, None, None, None, "")],
        "user_id bigint, age int, gender string, occupation string, zip_code string",
    )
    row = M.summarize_members(df).collect()[0]
    assert tuple(row) == (3, 2, 2, 2, 2)


@pytest.mark.parametrize(
    "values",
    [[1, 2, 5, 5], [7], [3, 1, 2], [None, 4, None, 4, 4, 9], list(range(1000)) + [5] * 700, [None]],
)
def test_exact_median_matches_brute_force(spark, values):
    from tessera.operators.ranking import exact_median

    df = spark.createDataFrame([(v,) for v in values], "x int").repartition(7)
    got = exact_median(df, "x").collect()[0].median
    present = sorted(v for v in values if v is not None)
    if not present:
        assert got is None
        return
    n = len(present)
    want = (present[(n - 1) // 2] + present[n // 2]) / 2
    assert got == want


def test_distinct_values_are_counted_column_by_column(spark):
    rows = spark.range(50).selectExpr("id", "id % 7 as few", "if(id % 2 = 0, null, id) as odd")
    found = profile_table(rows, "numbers")
    assert {r.column_name: (r.position, r.n_rows, r.n_distinct) for r in found.collect()} == {"id": (1, 50, 50), "few": (2, 50, 7), "odd": (3, 50, 26)}
    # An Expand copies every row once per column and keeps the values of all columns in each task.
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
