"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.lines import sold_products
from orderlens.operators.ranking import frozen
from orderlens.sources.tables import OrderTables

#: So many products of a basket are paired with as many others in one group of rows.
BLOCK = 256


def basket_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """product_a, product_b (the larger id) for every two products of every basket.

    ``baskets`` holds distinct (order_id, product_id).  A basket's products are
    dealt to blocks of about ``block``.  Every ordered pair of blocks is a join
    key of its own, so a basket of any size spreads over many tasks, while one
    that fits a block, as nearly all do, is joined as it is.
    """
    of_basket = Window.partitionBy("order_id")
    sized = baskets.withColumn("_blocks", F.ceil(F.count(F.lit(1)).over(of_basket) / block).cast("int"))
    dealt = sized.withColumn("_own", F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = dealt.select("order_id", F.col("product_id").alias("product_a"), F.col("_own").alias("_row"), other.alias("_column"))
    right = dealt.select("order_id", F.col("product_id").alias("product_b"), other.alias("_row"), F.col("_own").alias("_column"))
    met = left.join(right, ["order_id", "_row", "_column"]).where(F.col("product_a") < F.col("product_b"))
    return met.select("product_a", "product_b")


def products_bought_together(t: OrderTables) -> DataFrame:
    """product_a, product_b, n_baskets, lift for every pair of products that shares a basket.

    A basket is the set of products on an order's counted lines.  lift is how
    much more often the two meet than they would by chance: n_baskets x all
    baskets / (baskets with a x baskets with b).  Every pair is kept, however
    rare.  Runs eagerly once: the baskets are frozen, as pairs and counts
    both read them.
    """
    baskets = frozen(sold_products(t).join(t.orders.select("order_id"), "order_id", "left_semi"))
    pairs = basket_pairs(baskets).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_baskets"))
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    n_all = baskets.select("order_id").distinct().count()
    counted = pairs.join(holding.toDF("product_a", "_n_a"), "product_a").join(holding.toDF("product_b", "_n_b"), "product_b")
    lift = F.col("n_baskets") * F.lit(float(n_all)) / (F.col("_n_a") * F.col("_n_b"))
    return counted.select("product_a", "product_b", "n_baskets", lift.alias("lift"))
