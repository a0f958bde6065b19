from oracle import assert_matches_sql
from pyspark.sql import functions as F

from tessera.plans import sessions


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(sessions.viewer_sessions(spark, data_dir), data_dir, sessions.VIEWER_SESSIONS_SQL)


def test_sessions_over_midnight_and_repeated_deliveries(spark):
    day = 86_400
    times = [0, 1799, 3599, day - 1000, day + 700, day + 2000, 2 * day - 10, 2 * day + 10, 4 * day - 1800, 4 * day]
    rows = [(1, i % 3, 4, t, i) for i, t in enumerate(times)] + [(1, 0, 4, 0, 0)] * 3 + [(2, 5, None, 7, 1)]
    table = spark.createDataFrame(rows, "user_id long, film_id long, rating int, ts long, received_at int")
    want = [
        (1, 0, 1799, 2, 2),
        (1, 3599, 3599, 1, 1),
        (1, day - 1000, day + 2000, 3, 3),
        (1, 2 * day - 10, 2 * day + 10, 2, 2),
        (1, 4 * day - 1800, 4 * day - 1800, 1, 1),
        (1, 4 * day, 4 * day, 1, 1),
        (2, 7, 7, 1, 1),
    ]
    for order in (F.col("ts"), F.desc("ts"), F.rand(1)):
        assert sorted(map(tuple, sessions.sessions(table.orderBy(order)).collect())) == want


def test_sessions_of_several_days_and_missing_values(spark):
    day = 86_400
    nonstop = [(1, t // 1000 % 7, 4, t, 0) for t in range(-day, 2 * day, 1000)]
    rows = nonstop * 2 + [(2, None, 4, 50_000, 0), (2, None, 5, 50_001, 0), (2, 3, 5, 50_002, 0), (2, 3, 5, 50_002, None), (3, None, 4, day, 0)]
    rows += [(None, 1, 4, 50_000, 0), (2, 1, 4, None, 0), (2, 1, 4, None, 0)]
    table = spark.createDataFrame(rows, "user_id long, film_id long, rating int, ts long, received_at int")
    want = [(1, -day, nonstop[-1][3], len(nonstop), 7), (2, 50_000, 50_002, 4, 1), (3, day, day, 1, 0)]
    assert sorted(map(tuple, sessions.sessions(table).collect())) == want
    assert sessions.sessions(table.limit(0)).count() == 0


def test_every_rating_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(ts):
        read.add(1)
        return ts

    table = spark.range(500).selectExpr("id % 9 AS user_id", "id AS film_id", "id * 700 AS ts")
    found = sessions.sessions(table.withColumn("ts", F.udf(seen, "long").asNondeterministic()("ts"))).collect()
    assert sum(r.n_ratings for r in found) == read.value == 500
