"""Counting, distinct counting, summary statistics and histograms.

Each function returns a lazy DataFrame; statistics that belong to one table are
computed in one aggregation so the table is scanned once, except exact distinct counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_counts(df: DataFrame, col: str, value_col: str | None = None) -> DataFrame:
    """Rows per distinct value of ``col`` (null is its own value)."""
    out = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return out.withColumnRenamed(col, value_col) if value_col else out


def first_in_order(df: DataFrame, value: str, order: str, group: Sequence[str] = ()) -> DataFrame:
    """The ``value`` of the row with the smallest ``order`` (per group, or overall).

    An aggregate (``min_by``), so it needs no sort and no window.
    """
    return df.groupBy(*group).agg(F.min_by(value, order).alias(value))


def distinct_with_null(col: str | Column) -> Column:
    """Number of distinct values, counting null as one more value when present."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count_distinct(c) + F.max(c.isNull()).cast("bigint")


# HyperLogLog sketch size: 2^16 buckets, a relative standard error of about 0.4%.
HLL_LG_K = 16


def approx_distinct(col: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values, from a mergeable HLL sketch.

    Spark's DataSketches-based ``hll_sketch_agg`` keeps one compact binary
    sketch per partition and merges them, so the estimate costs one pass and
    no shuffle of the values themselves.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("bigint")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the integer and floating-point columns, in table order."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric)]


def stats_columns(col: str, prefix: str = "") -> list[Column]:
    """Count, range, mean, exact median and population deviation of one column.

    The exact median is Spark's ``percentile``, whose partial buffers hold one
    counter per distinct value, so low-cardinality columns (ratings, prices in
    cents) aggregate map-side without moving every row.
    """
    c = F.col(col)
    return [
        F.count(c).alias(f"{prefix}n"),
        F.min(c).alias(f"{prefix}min"),
        F.max(c).alias(f"{prefix}max"),
        F.avg(c).cast("double").alias(f"{prefix}mean"),
        F.percentile(c, 0.5).cast("double").alias(f"{prefix}median"),
        F.stddev_pop(c).cast("double").alias(f"{prefix}stddev_pop"),
    ]


def describe_numeric(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min and max of numeric columns, one row each.

    One aggregation computes all columns' statistics, then ``inline`` turns the
    single wide row into one row per column.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(c).alias("n"),
            F.avg(c).cast("double").alias("mean"),
            F.stddev_samp(c).cast("double").alias("stddev"),
            F.min(c).cast("double").alias("min"),
            F.max(c).cast("double").alias("max"),
        )
        for c in cols
    ]
    return df.agg(F.array(*structs).alias("s")).select(
        F.lit(table_name).alias("table_name"), F.inline("s")
    )


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Type, row count and exact distinct count (null counted) of every column.

    Every column is an aggregation of its own, which reads that column only: counted
    together, the distinct values of all columns would have to fit one task.
    """
    columns = [
        df.agg(F.count(F.lit(1)).alias("n_rows"), distinct_with_null(f.name).alias("n_distinct")).select(
            F.lit(table_name).alias("table_name"),
            "n_rows",
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            "n_distinct",
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return reduce(DataFrame.unionByName, columns)


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the non-null values of ``col``.

    With minimum a and maximum b a value x falls in bin
    ``floor(bins * (x - a) / (b - a)) + 1``, computed exactly (integer floor
    division for integer columns), the top edge folded into the last bin.
    Every bin is reported, empty ones with n = 0; density is
    ``n / (N * width)``. A constant column gives one bin with null density,
    and no values give no rows.

    Values are first combined into one row per distinct value, so binning
    moves at most one row per distinct value; the range and count are one
    scalar subquery shared by every expression that needs them.
    """
    integral = isinstance(
        df.schema[col].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    )
    value_type = "bigint" if integral else "decimal(38,10)"
    per_value = (
        df.select(F.col(col).cast(value_type).alias("x"))
        .where(F.col("x").isNotNull())
        .groupBy("x")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    stats = per_value.select(
        F.struct(F.sum("c").alias("total"), F.min("x").alias("a"), F.max("x").alias("b"))
    ).scalar()
    a, b, total = stats.getField("a"), stats.getField("b"), stats.getField("total")
    if integral:
        # Exact floor division of non-negative integers: (p - p mod q) / q.
        p = F.lit(bins).cast("bigint") * (F.col("x") - a)
        q = b - a
        raw_bin = ((p - F.pmod(p, q)) / q).cast("bigint") + 1
    else:
        raw_bin = F.floor(F.lit(bins) * (F.col("x") - a) / (b - a)) + 1
    counts = (
        per_value.select(
            F.when(a == b, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int").alias("bin"), "c"
        )
        .groupBy("bin")
        .agg(F.sum("c").alias("n"))
    )
    width = (b - a).cast("double") / bins
    frame = (
        df.sparkSession.range(1)
        .select(
            total.alias("total"),
            a.cast("double").alias("a"),
            width.alias("w"),
            F.explode(F.when(a == b, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
        )
        .where(F.col("total").isNotNull())
    )
    return (
        frame.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            (F.col("a") + (F.col("bin") - 1) * F.col("w")).alias("lo"),
            (F.col("a") + F.col("bin") * F.col("w")).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            F.when(F.col("w") > 0, F.coalesce(F.col("n"), F.lit(0)) / (F.col("total") * F.col("w")))
            .cast("double")
            .alias("density"),
        )
    )
