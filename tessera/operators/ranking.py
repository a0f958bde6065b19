"""Ranks and top-k lists, computed without pulling a whole table into one task.

* ``rank_rows`` numbers every row of a table in a total order. A plain
  ``row_number()`` over an unpartitioned window moves the whole table into a
  single task; instead we range-partition and sort, number rows inside each
  partition, and add each partition's offset. The offset table has one row per
  partition, so broadcasting it is always safe.
* ``top_k`` keeps the first k rows of a total order; Spark plans it as a
  distributed partial top-k (``TakeOrderedAndProject``).
* ``top_k_per_group`` keeps the first k rows per group; Spark inserts a
  map-side ``WindowGroupLimit`` so that a hot group is cut down to k rows per
  partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import work_root


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1, 2, 3, ... following ``order``, which must be total.

    The sorted, numbered rows are checkpointed once (to the shared checkpoint
    folder) so that the per-partition sizes and the numbering come from the same
    materialisation of the sort.
    """
    work_root(df.sparkSession)
    numbered = (
        df.orderBy(*order)
        .select(
            "*",
            F.spark_partition_id().alias("_rank_part"),
            F.monotonically_increasing_id().alias("_rank_mono"),
        )
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("_rank_part")
        .agg(F.count(F.lit(1)).alias("_rank_size"), F.min("_rank_mono").alias("_rank_first"))
        .select(
            "_rank_part",
            "_rank_first",
            F.coalesce(F.sum("_rank_size").over(before), F.lit(0)).alias("_rank_offset"),
        )
    )
    return (
        numbered.join(F.broadcast(offsets), "_rank_part")
        .withColumn(
            rank_col,
            F.col("_rank_offset") + (F.col("_rank_mono") - F.col("_rank_first")) + F.lit(1),
        )
        .drop("_rank_part", "_rank_mono", "_rank_first", "_rank_offset")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1 to k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group, numbered 1 to k within the group."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def sorted_value_counts(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col`` with their counts, range-sorted and checkpointed.

    Columns: ``_x`` (value), ``_c`` (count), ``_part`` (partition of the sort),
    ``_mono`` (increasing within a partition, in value order). Rows are
    combined per value map-side first, so the sort moves one row per distinct
    value; the checkpoint makes every later use read the same numbering.
    """
    work_root(df.sparkSession)
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    return (
        counts.orderBy(col)
        .select(
            F.col(col).alias("_x"),
            "_c",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
        .checkpoint(eager=True)
    )


def median_of_sorted(numbered: DataFrame) -> DataFrame:
    """One row, ``median``, from a ``sorted_value_counts`` table.

    The middle value, or the mean of the two middle values for an even count.
    A table of per-partition totals (one row per partition) locates the one or
    two partitions holding the middle ranks, and only those are scanned with a
    running sum, so no task holds more than one sorted partition.
    """
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = numbered.groupBy("_part").agg(F.sum("_c").alias("_size")).select(
        "_part", "_size", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    total = parts.select(F.sum("_size")).scalar()
    low = F.floor((total + 1) / 2)
    high = F.floor(total / 2) + 1

    def within(offset, size, rank):
        return (offset < rank) & (rank <= offset + size)

    targets = parts.where(
        within(F.col("_offset"), F.col("_size"), low) | within(F.col("_offset"), F.col("_size"), high)
    ).select("_part", "_offset")
    running = Window.partitionBy("_part").orderBy("_mono")
    candidates = numbered.join(F.broadcast(targets), "_part").withColumn(
        "_end", F.col("_offset") + F.sum("_c").over(running)
    )

    def value_at(rank):
        return F.max(F.when((F.col("_end") - F.col("_c") < rank) & (rank <= F.col("_end")), F.col("_x")))

    return candidates.agg(
        ((value_at(low).cast("double") + value_at(high).cast("double")) / 2).alias("median")
    ).select(F.coalesce("median", F.lit(None).cast("double")).alias("median"))


def exact_median(df: DataFrame, col: str) -> DataFrame:
    """One row, ``median``: the exact median of the non-null values of ``col``."""
    return median_of_sorted(sorted_value_counts(df, col))
