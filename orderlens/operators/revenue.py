"""Revenue over time: monthly totals, previous-month lag and growth.

Months are the order date's calendar month as 'yyyy-MM' text.  A NULL order
date forms its own NULL month, which sorts first.  Only months with counted
lines have a row; calendar gaps are not filled, so "previous month" means the
previous month that had sales.

Grouping happens on ``trunc(order_date, 'month')`` (a date, cheap to hash)
and the text label is formatted only on the aggregated rows.  The partial
aggregate runs before the shuffle, so each task sends one row per month.
The lag and growth windows then run over one row per month, a few hundred
rows at most, in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import exact_ratio, growth_percent, money_sum, month_label, percent_of
from orderlens.operators.lines import buyer_totals, counted_lines, counted_orders, order_totals
from orderlens.schemas import MONEY
from orderlens.sources.tables import OrderTables


def _month_start():
    return F.trunc(F.col("order_date"), "month").alias("_month_start")


def monthly_revenue(t: OrderTables) -> DataFrame:
    """month, revenue: summed amounts of counted lines per month, oldest first."""
    return (
        counted_lines(t)
        .groupBy(_month_start())
        .agg(money_sum(F.col("amount")).alias("revenue"))
        .orderBy(F.col("_month_start").asc_nulls_first())
        .select(month_label(F.col("_month_start")).alias("month"), "revenue")
    )


def monthly_revenue_of_cube(cube: DataFrame) -> DataFrame:
    """monthly_revenue rolled up from a revenue cube (see ``revenue_cube``)."""
    return (
        cube.groupBy("_month_start")
        .agg(money_sum(F.col("revenue")).alias("revenue"))
        .orderBy(F.col("_month_start").asc_nulls_first())
        .select(month_label(F.col("_month_start")).alias("month"), "revenue")
    )


def lag_of(monthly: DataFrame) -> DataFrame:
    """Add prev_month_revenue to a monthly revenue table."""
    return with_previous(monthly, [], "month", "revenue", "prev_month_revenue").orderBy(
        F.col("month").asc_nulls_first()
    )


def growth_of(lagged: DataFrame) -> DataFrame:
    """Add mom_growth_percent to a lagged monthly revenue table."""
    return lagged.withColumn("mom_growth_percent", growth_percent(F.col("revenue"), F.col("prev_month_revenue")))


def with_previous(df: DataFrame, partition_by: list[str], order_col: str, value: str, prev: str) -> DataFrame:
    """Add ``prev``: ``value`` of the previous row by ``order_col`` (NULL first)."""
    order = F.col(order_col).asc_nulls_first()
    w = Window.partitionBy(*partition_by).orderBy(order) if partition_by else Window.orderBy(order)
    return df.withColumn(prev, F.lag(value).over(w))


def monthly_revenue_lag(t: OrderTables) -> DataFrame:
    """month, revenue, prev_month_revenue (revenue of the previous row)."""
    return lag_of(monthly_revenue(t))


def mom_growth(t: OrderTables) -> DataFrame:
    """Monthly revenue with month-over-month growth in percent.

    mom_growth_percent = (revenue - prev) x 100 / prev, exact, rounded once
    to 2 decimals half away from zero; NULL when prev is NULL or zero.
    """
    return growth_of(monthly_revenue_lag(t))


def monthly_category_revenue(t: OrderTables) -> DataFrame:
    """month, category, revenue per month and category exactly as stored."""
    return (
        counted_lines(t)
        .groupBy(_month_start(), "category")
        .agg(money_sum(F.col("amount")).alias("revenue"))
        .select(month_label(F.col("_month_start")).alias("month"), "category", "revenue")
    )


def monthly_category_revenue_of_cube(cube: DataFrame) -> DataFrame:
    """monthly_category_revenue rolled up from a revenue cube (see ``revenue_cube``)."""
    rolled = cube.groupBy("_month_start", "category").agg(money_sum(F.col("revenue")).alias("revenue"))
    return rolled.select(month_label(F.col("_month_start")).alias("month"), "category", "revenue")


def category_mom_growth(t: OrderTables) -> DataFrame:
    """Month-over-month growth within each category.

    The window is partitioned by category and holds one row per month of
    that category, so no task sees more than the number of months.
    """
    df = with_previous(monthly_category_revenue(t), ["category"], "month", "revenue", "prev_month_revenue")
    return df.select(
        "category",
        "month",
        "revenue",
        "prev_month_revenue",
        growth_percent(F.col("revenue"), F.col("prev_month_revenue")).alias("mom_growth_percent"),
    )


def monthly_order_stats(t: OrderTables) -> DataFrame:
    """Per month: n_orders, n_buyers, n_lines, units and revenue of counted lines.

    Built on the per-order roll-up (aggregated on the join's own
    ``order_id`` partitioning), so the distinct order count is a plain count
    and the distinct buyer count runs over orders rather than lines.
    """
    return monthly_order_stats_of(order_totals(t))


def monthly_order_stats_of(orders: DataFrame) -> DataFrame:
    """monthly_order_stats from per-order totals."""
    return orders.groupBy(_month_start()).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("customer_id").alias("n_buyers"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("units").cast("bigint").alias("units"),
        money_sum(F.col("amount")).alias("revenue"),
    ).select(
        month_label(F.col("_month_start")).alias("month"),
        "n_orders",
        "n_buyers",
        "n_lines",
        "units",
        "revenue",
    )


def approx_monthly_buyers(t: OrderTables, log_entries: int = 14) -> DataFrame:
    """month, n_buyers_estimate: distinct buyers per month, approximately.

    One theta sketch of at most ``2**log_entries`` hashes per month, merged
    across tasks.  A month with fewer buyers than that is counted exactly;
    beyond, the standard error is about 0.8 %.
    """
    sketch = F.theta_sketch_agg("customer_id", log_entries)
    return (
        counted_orders(t)
        .groupBy(_month_start())
        .agg(F.theta_sketch_estimate(sketch).alias("n_buyers_estimate"))
        .select(month_label(F.col("_month_start")).alias("month"), "n_buyers_estimate")
    )


def category_share_by_month(t: OrderTables) -> DataFrame:
    """month, category, revenue, share_percent: each category's part of the month's revenue.

    Exact, rounded once to two decimals half away from zero; NULL when the
    category has no revenue or the month's revenue is NULL or zero.  The window
    holds one row per category of a month.
    """
    whole = F.sum("revenue").over(Window.partitionBy("month")).cast(MONEY)
    return monthly_category_revenue(t).select(
        "month", "category", "revenue", percent_of(F.col("revenue"), whole).alias("share_percent")
    )


def average_order_value_by_month(t: OrderTables) -> DataFrame:
    """Basket size against order volume, per month with counted lines.

    month, n_orders, n_buyers, revenue, avg_order_value (revenue per order)
    and revenue_per_buyer (revenue per distinct non-NULL buyer; NULL when
    every order is anonymous).  Both ratios are exact, rounded once to two
    decimals half away from zero.  Separates "bigger baskets" from "more
    orders" when revenue moves.
    """
    stats = monthly_order_stats(t)
    return stats.select(
        "month",
        "n_orders",
        "n_buyers",
        "revenue",
        exact_ratio(F.col("revenue"), F.col("n_orders")).alias("avg_order_value"),
        exact_ratio(F.col("revenue"), F.col("n_buyers")).alias("revenue_per_buyer"),
    )


def revenue_by_region(t: OrderTables) -> DataFrame:
    """level, state, city, n_customers, n_orders, revenue of registered customers.

    level is 'city' for a row per (state, city), 'state' for a row per state
    and 'total' for the row over everything; columns above the level are
    NULL.  Places are compared as stored, and a missing city or state is a
    place of its own, told apart from the subtotals by its level.

    Orders are first summed per customer, so distinct customers and orders
    are plain sums on every level and no distinct count is needed.
    """
    places = t.customers.select("customer_id", "state", "city").dropDuplicates(["customer_id"])
    level = F.element_at(F.array(F.lit("city"), F.lit("state"), F.lit("total")), F.grouping("city") + F.grouping("state") + 1)
    return (
        buyer_totals(t)
        .join(places, "customer_id")
        .rollup("state", "city")
        .agg(
            level.alias("level"),
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("frequency").alias("n_orders"),
            money_sum(F.col("monetary")).alias("revenue"),
        )
        .select("level", "state", "city", "n_customers", "n_orders", "revenue")
    )
