"""Customer value: lifetime spend, equal-count spend tiers and deciles.

Name-based reports group by ``customer_name`` exactly as stored, so
namesakes with different ids merge and a NULL name forms one group; the
``_by_id`` variants keep ids apart.  All of them start from one row per
buying customer (``customer_totals``), so the customers table is joined to
aggregated rows and a wholesale account with a large share of all orders is
pre-aggregated before any shuffle on the customer key.

Tiers are ``NTILE`` over all customers by spend, computed with
``global_ntiles`` (range partitions, no single-task window).  Ties in spend
are broken by the grouping key so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import exact_ratio, money_sum, month_label
from orderlens.operators.lines import (
    buyer_totals,
    counted_orders,
    customer_month_totals,
    customer_names,
    customer_totals,
)
from orderlens.operators.ranking import approx_tiles, frozen, global_ntiles, top_n_per_group
from orderlens.sources.tables import OrderTables

# Labels of the three spend tiers, tile 1 (highest spend) first.
VALUE_TIER_LABELS = ["High Value", "Mid Value", "Low Value"]

SPEND_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def _tier_label(tile: str) -> F.Column:
    expr = F.when(F.col(tile) == 1, F.lit(VALUE_TIER_LABELS[0]))
    for i, label in enumerate(VALUE_TIER_LABELS[1:], start=2):
        expr = expr.when(F.col(tile) == i, F.lit(label))
    return expr


def customer_lifetime_value_of(totals: DataFrame) -> DataFrame:
    """customer_lifetime_value from per-customer totals."""
    return (
        totals.groupBy("customer_name")
        .agg(money_sum(F.col("monetary")).alias("lifetime_value"))
        .orderBy(F.col("lifetime_value").desc_nulls_last())
    )


def customer_lifetime_value(t: OrderTables, by: str = "name") -> DataFrame:
    """customer_name, lifetime_value: all-time spend per name, highest first.

    ``by="id"`` keeps namesakes apart (see ``customer_lifetime_value_by_id``).
    """
    if by == "id":
        return customer_lifetime_value_by_id(t)
    return customer_lifetime_value_of(customer_totals(t))


def customer_lifetime_value_by_id(t: OrderTables) -> DataFrame:
    """customer_id, customer_name, lifetime_value per registered customer, highest first."""
    return (
        customer_totals(t)
        .select("customer_id", "customer_name", F.col("monetary").alias("lifetime_value"))
        .orderBy(F.col("lifetime_value").desc_nulls_last())
    )


def customer_value_tiers(t: OrderTables, by: str = "name") -> DataFrame:
    """customer_name, total_spent, customer_category: three equal-count tiers
    of name groups by spend (descending, NULL last, ties by name).

    ``by="id"`` tiers customer ids instead (see ``customer_value_tiers_by_id``).
    """
    if by == "id":
        return customer_value_tiers_by_id(t)
    return customer_value_tiers_of(customer_totals(t))


def customer_value_tiers_of(totals: DataFrame) -> DataFrame:
    """customer_value_tiers from per-customer totals."""
    spend = totals.groupBy("customer_name").agg(money_sum(F.col("monetary")).alias("total_spent"))
    order = [F.col("total_spent").desc_nulls_last(), F.col("customer_name").asc_nulls_first()]
    tiled = global_ntiles(spend, len(VALUE_TIER_LABELS), {"_tile": order})
    return tiled.select("customer_name", "total_spent", _tier_label("_tile").alias("customer_category"))


def customer_value_tiers_by_id(t: OrderTables) -> DataFrame:
    """customer_id, customer_name, total_spent, customer_category over ids
    (spend descending, NULL last, ties by id)."""
    spend = customer_totals(t).select("customer_id", "customer_name", F.col("monetary").alias("total_spent"))
    order = [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()]
    tiled = global_ntiles(spend, len(VALUE_TIER_LABELS), {"_tile": order})
    return tiled.select(
        "customer_id", "customer_name", "total_spent", _tier_label("_tile").alias("customer_category")
    )


def customer_spend_deciles(t: OrderTables, k: int = 10) -> DataFrame:
    """customer_id, monetary, decile: ``k`` equal-count spend tiles, 1 the top spenders."""
    spend = customer_totals(t).select("customer_id", "monetary")
    order = [F.col("monetary").desc_nulls_last(), F.col("customer_id").asc()]
    return global_ntiles(spend, k, {"decile": order}).select("customer_id", "monetary", "decile")


def customer_value_tier_summary(t: OrderTables) -> DataFrame:
    """customer_category, n_customers, total_spent, min_spent, max_spent per tier."""
    return (
        customer_value_tiers(t)
        .groupBy("customer_category")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            money_sum(F.col("total_spent")).alias("total_spent"),
            F.min("total_spent").alias("min_spent"),
            F.max("total_spent").alias("max_spent"),
        )
    )


def approx_customer_value_tiers(t: OrderTables, accuracy: int = 10000) -> DataFrame:
    """customer_name, total_spent, customer_category from approximate cut points.

    For customer bases too large to sort: cut values come from
    ``percentile_approx`` and each name group is compared with them, so
    equal spends share a tier and tiers never invert.
    """
    spend = (
        customer_totals(t)
        .groupBy("customer_name")
        .agg(money_sum(F.col("monetary")).alias("total_spent"))
    )
    tiled = approx_tiles(
        frozen(spend), len(VALUE_TIER_LABELS), [("total_spent", "_tile", True, False)], accuracy
    )
    return tiled.select("customer_name", "total_spent", _tier_label("_tile").alias("customer_category"))


def approx_spend_quantiles(t: OrderTables, quantiles=SPEND_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """q, spend: approximate quantiles of per-customer spend (NULLs left out).

    ``percentile_approx`` keeps a bounded-size summary per task and merges
    them, so the rank error is at most ``n / accuracy``; each returned spend
    is one of the customers' actual values.
    """
    spend = customer_totals(t).select("monetary")
    values = spend.agg(F.percentile_approx("monetary", list(quantiles), accuracy).alias("spend"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.select(F.posexplode(qs).alias("_i", "q"), "spend").select(
        "q", F.get(F.col("spend"), F.col("_i")).alias("spend")
    )


def shared_customer_names(t: OrderTables) -> DataFrame:
    """customer_name, n_customers: non-NULL names held by two or more customer rows."""
    return (
        t.customers.where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(F.count(F.lit(1)).alias("n_customers"))
        .where(F.col("n_customers") >= 2)
    )


def non_buying_customers(t: OrderTables) -> DataFrame:
    """customer_id, customer_name, signup_date of customers with no customer line."""
    buyers = buyer_totals(t).select("customer_id")
    return t.customers.join(buyers, "customer_id", "left_anti").select(
        "customer_id", "customer_name", "signup_date"
    )


def _customer_month_spend(t: OrderTables) -> DataFrame:
    return customer_month_totals(t).select(
        "customer_id",
        "customer_name",
        F.col("month_start").alias("_month_start"),
        "n_orders",
        F.col("amount").alias("spend"),
    )


def customer_monthly_spend(t: OrderTables) -> DataFrame:
    """customer_id, month, n_orders, spend per buying customer and month."""
    return _customer_month_spend(t).select(
        "customer_id", month_label(F.col("_month_start")).alias("month"), "n_orders", "spend"
    )


def top_customers_by_month(t: OrderTables, n: int = 3) -> DataFrame:
    """month, customer_id, customer_name, spend, top_rnk: each month's
    customers at the ``n`` highest spends, ties kept."""
    ranked = top_n_per_group(_customer_month_spend(t), ["_month_start"], "spend", n)
    return ranked.select(
        month_label(F.col("_month_start")).alias("month"), "customer_id", "customer_name", "spend", "top_rnk"
    )


def customer_cohort_retention(t: OrderTables) -> DataFrame:
    """How each first-purchase cohort keeps buying.

    A customer's cohort is the month of its first dated customer line.  One
    row per cohort and month offset (0 = the cohort month) in which at least
    one cohort member bought: cohort_month, months_since, cohort_size,
    n_active, retention_percent (n_active x 100 / cohort_size, exact, two
    decimals).  Lines with NULL dates are left out.

    Works on one row per customer and month: the cohort is a minimum over
    the customer's own months (a window holding at most one row per month,
    on rows already partitioned by customer), the counts are an aggregation
    with a partial step before its shuffle, and a cohort's size is its
    offset-0 count, read with a window over the few rows of each cohort.
    """
    active = (
        counted_orders(t)
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("_month_start"))
        .distinct()
        .join(customer_names(t).select("customer_id"), "customer_id", "left_semi")
        .withColumn("_cohort", F.min("_month_start").over(Window.partitionBy("customer_id")))
    )
    months = F.year("_month_start") * 12 + F.month("_month_start") - (F.year("_cohort") * 12 + F.month("_cohort"))
    per_offset = active.groupBy("_cohort", months.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_active")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("_cohort"))
    return per_offset.select(
        month_label(F.col("_cohort")).alias("cohort_month"),
        "months_since",
        size.alias("cohort_size"),
        "n_active",
        exact_ratio(F.col("n_active") * 100, size).alias("retention_percent"),
    )
