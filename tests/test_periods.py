from oracle import duck
from pyspark.sql import functions as F

from tessera.plans import periods


def test_figures_keep_their_bounds(spark, data_dir):
    _, bounds = duck(data_dir, periods.PERIOD_BOUNDS_SQL)
    found = {r.day: r for r in periods.purchase_period_figures(spark, data_dir).collect()}
    assert len(found) == len(bounds) > 0
    for day, n, revenue, users, low, high in bounds:
        row = found[day]
        assert (row.n_purchases, row.revenue) == (n, revenue)
        assert abs(row.n_users_est - users) <= 0.05 * users and low <= row.median_price_est <= high


def test_a_day_stored_again_replaces_only_itself(spark, tmp_path):
    # Invented purchases.
    def bought(rows):
        table = spark.createDataFrame(rows, "day int, user_name string, price double")
        return table.withColumn("price", F.col("price").cast("decimal(18,2)"))

    path = str(tmp_path / "days")
    periods.store_days(periods.summarize_days(bought([(1, "a", 1.0), (2, "a", 2.0), (2, "b", 3.0), (9, "c", 5.0)])), path)
    again = periods.summarize_days(bought([(2, "a", 7.0)]))
    periods.store_days(again, path)
    stored = spark.read.schema(again.schema).parquet(path)
    figures = {r.day: (r.n_purchases, float(r.revenue), r.n_users_est, r.median_price_est) for r in periods.period_figures(stored, 2).collect()}
    assert figures == {1: (1, 1.0, 1, 1.0), 2: (2, 8.0, 1, 1.0), 9: (1, 5.0, 1, 5.0)}
