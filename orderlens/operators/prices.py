"""Revenue at the prices that were valid on the day of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import line_amount, money_sum, month_label
from orderlens.operators.lines import counted_lines
from orderlens.sources.tables import OrderTables


def price_periods(changes: DataFrame) -> DataFrame:
    """product_id, valid_from, valid_to (exclusive, NULL for the newest), sale_price.

    Changes without a price are ignored, so the price before them stays valid;
    repeated rows count once.
    """
    known = changes.where(F.col("price").isNotNull()).groupBy("product_id", "valid_from").agg(
        F.max("price").alias("sale_price")
    )
    of_product = Window.partitionBy("product_id").orderBy("valid_from")
    return known.withColumn("valid_to", F.lead("valid_from").over(of_product))


def monthly_revenue_at_sale_price(t: OrderTables, changes: DataFrame) -> DataFrame:
    """month, revenue_at_sale, revenue_at_catalogue, price_effect (the first less the second).

    A line's sale price is that of its product's latest change on or before
    the order date; without one, or without a date, it is the catalogue price.
    Units are summed per product and day before prices are looked up, so a
    product on a tenth of all lines brings one row per day to the join, and
    each of these rows finds at most one period.
    """
    daily = (
        counted_lines(t)
        .groupBy("product_id", "order_date", "price")
        .agg(F.sum("quantity").alias("units"))
        .alias("sold")
    )
    periods = price_periods(changes).alias("period")
    valid = (
        (F.col("sold.product_id") == F.col("period.product_id"))
        & (F.col("order_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to")))
    )
    priced = daily.join(periods, valid, "left")
    sale_price = F.coalesce("sale_price", "price")
    monthly = priced.groupBy(F.trunc("order_date", "month").alias("_month_start")).agg(
        money_sum(line_amount(sale_price, F.col("units"))).alias("revenue_at_sale"),
        money_sum(line_amount(F.col("price"), F.col("units"))).alias("revenue_at_catalogue"),
    )
    effect = (F.col("revenue_at_sale") - F.col("revenue_at_catalogue")).cast("decimal(24,2)")
    return monthly.orderBy(F.col("_month_start").asc_nulls_first()).select(
        month_label(F.col("_month_start")).alias("month"),
        "revenue_at_sale",
        "revenue_at_catalogue",
        effect.alias("price_effect"),
    )
