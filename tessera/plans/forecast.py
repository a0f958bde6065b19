"""Forecast of which customers will buy again within a week.

A customer is described by how recently, how often and for how much they have bought.
The model learns from the state of a week before the last day, where it is known who
came back, and is applied to the state of the last day.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.purchases import REVENUE_TYPE, dated_purchases
from tessera.runtime import read_table, work_root

FEATURES = ["days_since", "n_purchases", "revenue"]


def customer_states(bought: DataFrame, last_day: int, horizon: int) -> DataFrame:
    """Every customer's features on ``last_day`` and, as ``earlier``, those ``horizon`` days before.

    ``earlier`` is null for customers who had not bought by then; its ``label`` says whether
    they have bought since. Both states come from one aggregation of the purchases.
    """
    def features(day: int, known) -> list:
        return [
            (F.lit(day) - F.max(F.when(known, F.col("day")))).cast("int").alias("days_since"),
            F.count_if(known).alias("n_purchases"),
            F.sum(F.when(known, F.col("price"))).cast(REVENUE_TYPE).alias("revenue"),
        ]

    cut = last_day - horizon
    before = F.col("day") <= cut
    returned = F.max("day") > cut
    earlier = F.struct(*features(cut, before), returned.cast("double").alias("label"))
    return bought.groupBy("user_name").agg(
        *features(last_day, F.lit(True)), F.when(F.count_if(before) > 0, earlier).alias("earlier")
    )


def return_forecast(bought: DataFrame, horizon: int = 7, penalty: float = 0.01) -> DataFrame:
    """Every customer of ``bought`` (user_name, day, price) with the probability that they return.

    The probability is null where all customers of the training state, or none, came back.
    The penalty applies to weights of standardised features, half of it per squared weight.
    """
    work_root(bought.sparkSession)
    last_day = bought.agg(F.max("day")).first()[0]
    states = customer_states(bought, last_day or 0, horizon).checkpoint()
    train = states.where("earlier is not null").select("earlier.*")
    if train.select("label").distinct().count() < 2:
        return states.select("user_name", *FEATURES, F.lit(None).cast("double").alias("probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    numbers = {name: F.col(name).cast("double") for name in FEATURES}
    learner = LogisticRegression(regParam=penalty, elasticNetParam=0.0, standardization=True, maxIter=500, tol=1e-10)
    model = learner.fit(vectors.transform(train.withColumns(numbers)))
    scored = model.transform(vectors.transform(states.withColumn("exact_revenue", F.col("revenue")).withColumns(numbers)))
    return scored.select(
        "user_name", F.col("days_since").cast("int"), F.col("n_purchases").cast("bigint"), F.col("exact_revenue").alias("revenue"),
        vector_to_array("probability")[1].alias("probability"),
    )


def customer_return_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every customer to buy again within a week of the last day."""
    return return_forecast(dated_purchases(read_table(spark, tables_dir, "purchase_lines")))
