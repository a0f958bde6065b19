"""Products that the same customers buy.

Two products have a common buyer wherever one customer bought both, so the
number of meetings grows with the square of what a customer has bought. The
products of a customer who bought very much are therefore dealt into parts, each
of which meets all of them in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import rank_rows, top_k_per_group
from tessera.plans.purchases import CLASSIFIED_PURCHASE_LINES_SQL, purchases
from tessera.runtime import read_table, work_root

#: Products of one customer that meet all their others in one task.
PART_PRODUCTS = 500


def common_buyers(bought: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Number of common buyers, n_common, of every two products (a < b) that have any.

    ``bought`` has one row per customer ``user_name`` and product number ``id``.
    """
    parts = bought.groupBy("user_name").agg(F.ceil(F.count("*") / part_products).cast("int").alias("parts"))
    dealt = bought.join(parts, "user_name")
    one = dealt.select("user_name", F.col("id").alias("a"), F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"))
    every = dealt.select("user_name", F.col("id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return one.join(every, ["user_name", "part"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("n_common"))


def bought_together(bought: DataFrame, k: int = 10, part_products: int = PART_PRODUCTS) -> DataFrame:
    """For every product the ``k`` others that most of its buyers bought too.

    ``bought`` has user_name and product; repeated purchases don't matter. Ties go
    to the product with fewer buyers, then to the smaller name: products are
    numbered in that order, so that pairs are counted and ranked by number.
    """
    work_root(bought.sparkSession)
    pairs = bought.select("user_name", "product").distinct().checkpoint()
    counts = pairs.groupBy("product").agg(F.count("*").alias("buyers"))
    products = rank_rows(counts, [F.asc("buyers"), F.asc("product")], "id").checkpoint()
    common = common_buyers(pairs.join(products, "product").select("user_name", "id"), part_products).checkpoint()
    both = common.unionByName(common.select(F.col("b").alias("a"), F.col("a").alias("b"), "n_common"))
    best = top_k_per_group(both, ["a"], [F.desc("n_common"), F.asc("b")], k)
    named = best.join(products.withColumnRenamed("id", "a"), "a").join(products.select(F.col("id").alias("b"), F.col("product").alias("other_product")), "b")
    return named.select("product", F.col("rank").cast("int"), "other_product", "n_common", (F.col("n_common") / F.col("buyers")).alias("share"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who bought this also bought: ten other products for every product."""
    return bought_together(purchases(read_table(spark, tables_dir, "purchase_lines")))


# Reference SQL (DuckDB dialect) over a view ``purchase_lines``.
PRODUCTS_BOUGHT_TOGETHER_SQL = CLASSIFIED_PURCHASE_LINES_SQL + """
, bought AS (SELECT DISTINCT user_name, product FROM valid
), sizes AS (SELECT product, count(*) AS buyers FROM bought GROUP BY product
), common AS (
  SELECT a.product, b.product AS other_product, count(*) AS n_common
  FROM bought a JOIN bought b ON a.user_name = b.user_name AND a.product <> b.product GROUP BY ALL
), ranked AS (
  SELECT c.*, n_common / s.buyers AS share,
         row_number() OVER (PARTITION BY c.product ORDER BY n_common DESC, o.buyers, other_product) AS rank
  FROM common c JOIN sizes s USING (product) JOIN sizes o ON o.product = other_product
)
SELECT product, rank::INTEGER AS rank, other_product, n_common, share FROM ranked WHERE rank <= 10
"""
