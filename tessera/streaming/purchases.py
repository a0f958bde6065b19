"""Keep the purchase report current while purchase files keep arriving.

Each file arrives whole and is read exactly once: the file source records
every processed file in its checkpoint, so after a restart a file already
seen is neither lost nor counted again.

One streaming aggregation keeps all running figures in Spark's state store:
every line counts towards the total, its product and its user. A batch passes on
only the figures that it changed, and these, with the report published before,
give the new report. So each file is parsed once, a report never mixes figures of
different batches, and the work of a batch depends on the batch, not on the history.

Every report is written under its batch id with dynamic partition overwrite, so a
replayed batch rewrites its own row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.purchases import REVENUE_TYPE, classify_purchase_lines
from tessera.runtime import job_dir, table_path
from tessera.streaming.common import read_batches, run, table_stream, with_trigger, write_batch

REPORT_SCHEMA = (
    "n_purchases bigint, n_users bigint, revenue decimal(38,2), top_product string, "
    "top_product_purchases bigint, n_rejected bigint"
)


def running_figures(classified: DataFrame) -> DataFrame:
    """Lines, purchases and revenue so far of the total, of every product and of every user.

    ``kind`` says which of them a row is about. ``is_new`` holds for rows first seen in the
    current batch: the current time is the same for all rows of a batch, also when it is replayed.
    """
    valid = F.col("reason").isNull()
    about = F.array(
        F.struct(F.lit("total").alias("kind"), F.lit(None).cast("string").alias("name")),
        F.when(valid, F.struct(F.lit("product").alias("kind"), F.col("product").alias("name"))),
        F.when(valid, F.struct(F.lit("user").alias("kind"), F.col("user_name").alias("name"))),
    )
    counted = classified.select(F.inline(F.filter(about, lambda a: a.isNotNull())), "price", valid.alias("valid"), F.current_timestamp().alias("at"))
    figures = counted.groupBy("kind", "name").agg(
        F.count("*").alias("n_lines"), F.count_if("valid").alias("n_purchases"), F.sum("price").cast(REVENUE_TYPE).alias("revenue"),
        F.min("at").alias("first_at"), F.max("at").alias("last_at"),
    )
    return figures.select("kind", "name", "n_lines", "n_purchases", "revenue", (F.col("first_at") == F.col("last_at")).alias("is_new"))


def updated_report(changed: DataFrame, previous: DataFrame) -> DataFrame:
    """The report after a batch, from the figures that it changed and the report before it (one row or none).

    Counts only grow, so the total with most lines is the latest one, and the former top
    product needs no removal where the batch has a higher count of it.
    """
    total, product = F.col("kind") == "total", F.col("kind") == "product"
    changes = changed.select(
        F.when(total, F.struct("n_lines", "n_purchases", "revenue")).alias("total"),
        F.when(product, F.struct((-F.col("n_purchases")).alias("order"), "name")).alias("top"),
        F.when((F.col("kind") == "user") & F.col("is_new"), 1).otherwise(0).cast("bigint").alias("users"),
    )
    before = previous.select(
        F.struct((F.col("n_purchases") + F.col("n_rejected")).alias("n_lines"), "n_purchases", "revenue").alias("total"),
        F.when(F.col("top_product_purchases") > 0, F.struct((-F.col("top_product_purchases")).alias("order"), F.col("top_product").alias("name"))).alias("top"),
        F.col("n_users").alias("users"),
    )
    latest = changes.unionByName(before).agg(F.max("total").alias("total"), F.min("top").alias("top"), F.sum("users").alias("n_users"))
    return latest.select(
        F.coalesce("total.n_purchases", F.lit(0)).cast("bigint").alias("n_purchases"),
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        F.coalesce("total.revenue", F.lit(Decimal("0.00"))).cast(REVENUE_TYPE).alias("revenue"),
        F.col("top.name").alias("top_product"),
        F.coalesce(-F.col("top.order"), F.lit(0)).cast("bigint").alias("top_product_purchases"),
        F.coalesce(F.col("total.n_lines") - F.col("total.n_purchases"), F.lit(0)).cast("bigint").alias("n_rejected"),
    )


def purchase_report_stream(lines: DataFrame, out_dir: str, live: bool = False) -> StreamingQuery:
    """Start (and, unless ``live``, drain) the query that publishes one report per batch."""
    reports = f"{out_dir}/reports"

    def publish(changed: DataFrame, batch_id: int) -> None:
        # Only the folder of the batch before is read, however many there are.
        previous = read_batches(changed.sparkSession, f"{reports}/batch_id={batch_id - 1}", REPORT_SCHEMA)
        write_batch(updated_report(changed, previous), batch_id, reports)

    writer = running_figures(classify_purchase_lines(lines)).writeStream.outputMode("update").foreachBatch(publish)
    return run(with_trigger(writer.option("checkpointLocation", f"{out_dir}/checkpoint"), live).start(), live)


def published_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current report: the one of the latest batch, or one of zeros before the first."""
    reports = read_batches(spark, f"{out_dir}/reports", REPORT_SCHEMA)
    latest = reports.agg(F.max_by(F.struct(*reports.columns), "batch_id").alias("report")).select("report.*").drop("batch_id")
    return latest.fillna(0).withColumn("revenue", F.coalesce("revenue", F.lit(Decimal("0.00"))).cast(REVENUE_TYPE))


def stream_purchase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase report kept current as purchase files arrive."""
    out = job_dir(spark, "purchase_report_stream", table_path(tables_dir, "purchase_lines"))
    purchase_report_stream(table_stream(spark, tables_dir, "purchase_lines"), out)
    return published_report(spark, out)
