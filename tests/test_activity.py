import datetime as dt

import pytest
from oracle import assert_matches_sql, rows_of

from tessera.plans import activity as A

RATING_SCHEMA = "user_id bigint, film_id bigint, rating int, ts bigint, received_at timestamp"


@pytest.mark.parametrize(
    "job, sql",
    [
        (A.rating_arrival_delay, A.RATING_ARRIVAL_DELAY_SQL),
        (A.rerated_pairs, A.RERATED_PAIRS_SQL),
        (A.film_rating_trend, A.FILM_RATING_TREND_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_jobs_match_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_rerating_and_utc_days(spark):
    day = 1767225600  # 2026-01-01 00:00:00 UTC
    t = dt.datetime(2026, 1, 1, 23, 59, 59, tzinfo=dt.timezone.utc)
    rows = [
        (1, 1, 3, day, t),
        (1, 1, 5, day + 10, t),
        (1, 1, 5, day + 10, t),
        (2, 1, 4, day, t),
        (2, 1, 4, day + 5, t),
        (3, 1, None, day, t),
    ]
    df = spark.createDataFrame(rows, RATING_SCHEMA)
    assert rows_of(A.rerated(df).select("user_id", "first_rating", "last_rating", "n_deliveries")) == [(1, 3, 5, 3)]
    delays = rows_of(A.arrival_delays(df))
    assert delays == [(dt.date(2026, 1, 1), 6, 0, pytest.approx((3 * 86399 + 2 * 86389 + 86394) / 6), 86399)]
