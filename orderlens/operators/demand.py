"""How many orders each product will get in the coming months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.lines import sold_products
from orderlens.operators.ranking import frozen
from orderlens.sources.tables import OrderTables

HORIZON = 92
#: Past periods, one horizon long each, that a product's own level is taken from.
PERIODS = 8


def product_demand_forecast(t: OrderTables, as_of: str, horizon: int = HORIZON) -> DataFrame:
    """product_id, expected_orders, actual_orders for every catalogue product.

    Single products sell too rarely to repeat their last quarter.  So each
    gets its share of the orders of the last PERIODS periods, and the total
    to share out is the last period's, moved by half of the same season's
    change a year earlier, as one year says little about a season.  Only orders up to ``as_of`` enter the forecast;
    actual_orders counts those of the ``horizon`` days after it.  Runs eagerly
    once: the counts per product are frozen, as their total is taken from them.
    """
    ago = F.datediff(F.lit(as_of).cast("date"), "order_date")
    oldest = max(horizon * PERIODS, 365 + horizon) - 1
    dated = t.orders.select("order_id", ago.alias("ago")).where(F.col("ago").between(-horizon, oldest))
    sold = sold_products(t).join(dated.dropDuplicates(["order_id"]), "order_id")

    def orders(first: int, last: int):
        """Orders placed from ``first`` to ``last`` days before the date."""
        return F.coalesce(F.count_if(F.col("ago").between(first, last)), F.lit(0))

    counts = sold.groupBy("product_id").agg(
        orders(-horizon, -1).alias("actual_orders"),
        orders(0, horizon * PERIODS - 1).alias("level"),
        orders(0, horizon - 1).alias("latest"),
        orders(365 - horizon, 364).alias("season"),
        orders(365, 364 + horizon).alias("before_season"),
    )
    counts = frozen(counts)
    # one row: the factor from a product's orders of all periods to those expected
    total = counts.agg(*(F.sum(c).cast("double").alias(c) for c in ("level", "latest", "season", "before_season")))
    change = F.coalesce(F.col("season") / F.nullif(F.col("before_season"), F.lit(0.0)), F.lit(1.0))
    factor = total.select(F.coalesce((1 + change) / 2 * F.col("latest") / F.nullif(F.col("level"), F.lit(0.0)), F.lit(0.0)))
    catalogue = t.products.select("product_id").dropDuplicates(["product_id"])
    known = catalogue.join(counts, "product_id", "left")
    return known.select(
        "product_id",
        (F.coalesce("level", F.lit(0)) * factor.scalar()).alias("expected_orders"),
        F.coalesce("actual_orders", F.lit(0)).alias("actual_orders"),
    )
