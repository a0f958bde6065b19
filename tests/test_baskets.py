from collections import Counter, defaultdict

import numpy as np
from oracle import assert_matches_sql

from tessera.plans import baskets


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(baskets.products_bought_together(spark, data_dir), data_dir, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_parts_of_busy_customers_equal_counting_all_pairs(spark):
    rng = np.random.default_rng(8)
    # Invented purchases: customer 0 bought nearly everything, others a few products, some twice.
    rows = [("u0", f"p{i:03d}") for i in range(120)] + [(f"u{u}", f"p{p:03d}") for u in range(1, 60) for p in rng.zipf(1.5, 9) % 130]
    buyers = defaultdict(set)
    for user, product in rows:
        buyers[product].add(user)
    want = set()
    for a in buyers:
        common = [(-len(buyers[a] & buyers[b]), len(buyers[b]), b) for b in buyers if b != a and buyers[a] & buyers[b]]
        want |= {(a, i, b, -n, -n / len(buyers[a])) for i, (n, _, b) in enumerate(sorted(common)[:10], 1)}
    found = baskets.bought_together(spark.createDataFrame(rows, "user_name string, product string"), part_products=7)
    assert set(map(tuple, found.collect())) == want


def test_products_of_a_busy_customer_are_dealt_into_parts(spark):
    rows = [("busy", i) for i in range(1000)] + [("other", i) for i in range(3)]
    bought = spark.createDataFrame(rows, "user_name string, id long")
    found = baskets.common_buyers(bought, 100)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "(part#" in plan and found.count() == 1000 * 999 // 2
    counts = Counter(r.n_common for r in found.collect())
    assert counts == {1: 1000 * 999 // 2 - 3, 2: 3}


def test_no_purchases(spark):
    assert baskets.bought_together(spark.createDataFrame([], "user_name string, product string")).count() == 0
