"""Purchase figures over any period of days, from one small stored summary per day.

A day's summary holds exact counts and revenue and two sketches that can be merged:
one of the distinct customers, one of the prices. A period's figures come from the
summaries of its days alone, so the purchases are read once, however many periods
are asked for, and a day that is loaded again replaces only its own summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.purchases import CLASSIFIED_PURCHASE_LINES_SQL, REVENUE_TYPE, dated_purchases
from tessera.runtime import job_dir, read_table, table_path

#: Size of the customer sketch (2^14 buckets: a standard error below 1%).
USERS_LG_K = 14
#: Size of the price sketch (ranks within about 0.2%).
PRICES_K = 2048


def summarize_days(bought: DataFrame) -> DataFrame:
    """One row per day of ``bought`` (day, user_name, price): counts, revenue and sketches."""
    return bought.groupBy("day").agg(
        F.count("*").alias("n_purchases"),
        F.sum("price").cast(REVENUE_TYPE).alias("revenue"),
        F.hll_sketch_agg("user_name", USERS_LG_K).alias("users"),
        F.kll_sketch_agg_double(F.col("price").cast("double"), PRICES_K).alias("prices"),
    )


def store_days(summaries: DataFrame, path: str) -> None:
    """Write summaries into the table at ``path``, replacing those of the same days only."""
    by_day = summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
    by_day.parquet(path)


def period_figures(summaries: DataFrame, length: int = 28) -> DataFrame:
    """For every summarized day the figures of the ``length`` days that end with it.

    Estimates: distinct customers within about 2%, and a price whose rank is within 1% of the middle.
    """
    last = F.explode(F.sequence(F.col("day").cast("long"), F.col("day").cast("long") + (length - 1)))
    ends = summaries.select(F.col("day").cast("long").alias("last_day"))
    figures = (
        summaries.withColumn("last_day", last)
        .join(ends, "last_day", "left_semi")
        .groupBy("last_day")
        .agg(
            F.sum("n_purchases").alias("n_purchases"),
            F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users_est"),
            F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("prices", PRICES_K), F.lit(0.5)).alias("median_price_est"),
        )
    )
    return figures.select(F.col("last_day").cast("int").alias("day"), "n_purchases", "revenue", "n_users_est", "median_price_est")


def purchase_period_figures(spark: SparkSession, tables_dir: str, length: int = 28) -> DataFrame:
    """Customers, revenue and median price of the four weeks up to each day with purchases."""
    path = job_dir(spark, "purchase_days", table_path(tables_dir, "purchase_lines")) + "/days"
    summaries = summarize_days(dated_purchases(read_table(spark, tables_dir, "purchase_lines")))
    store_days(summaries, path)
    return period_figures(spark.read.schema(summaries.schema).parquet(path), length)


# Reference SQL (DuckDB dialect) over a view ``purchase_lines``: the exact figures and,
# for the estimates, the bounds that they must keep.
PERIOD_BOUNDS_SQL = CLASSIFIED_PURCHASE_LINES_SQL + """
, dated AS (
  SELECT TRY_CAST(regexp_extract(file_name, 'day=([0-9]+)', 1) AS INTEGER) AS day, user_name, price FROM valid
)
SELECT d.day, count(*) AS n_purchases, sum(price)::DECIMAL(38,2) AS revenue, count(DISTINCT user_name) AS n_users,
       quantile_disc(price, 0.49)::DOUBLE AS low_price, quantile_disc(price, 0.51)::DOUBLE AS high_price
FROM (SELECT DISTINCT day FROM dated WHERE day IS NOT NULL) d JOIN dated p ON p.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day
"""
