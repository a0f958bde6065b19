import numpy as np
from oracle import tables

from tessera.plans import forecast
from tessera.runtime import read_table


def _exact(x, y, at, penalty=0.01):
    """Probabilities at ``at`` from Newton steps on the penalised mean log-loss."""
    scale = x.std(axis=0, ddof=1)
    keep = scale > 0
    z, target = x[:, keep] / scale[keep], at[:, keep] / scale[keep]
    middle = z.mean(axis=0)
    z, target = np.c_[np.ones(len(z)), z - middle], np.c_[np.ones(len(target)), target - middle]
    ridge = penalty * np.diag([0.0] + [1.0] * keep.sum())
    w = np.zeros(z.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z / len(z) + ridge, z.T @ (p - y) / len(z) + ridge @ w)
    return 1 / (1 + np.exp(-target @ w))


def _states(bought, day):
    known = bought[bought.day <= day]
    by_user = known.groupby("user_name")
    return by_user.agg(latest=("day", "max"), n=("price", "size"), revenue=("price", "sum")).assign(since=lambda s: day - s.latest)


def test_no_probability_without_both_outcomes(spark):
    schema = "user_name string, day int, price decimal(18,2)"
    assert forecast.return_forecast(spark.createDataFrame([], schema)).count() == 0
    only_new = spark.sql("SELECT 'a' AS user_name, 3 AS day, CAST(2 AS DECIMAL(18,2)) AS price")
    (row,) = forecast.return_forecast(only_new).collect()
    assert (row.days_since, row.n_purchases, row.probability) == (0, 1, None)
