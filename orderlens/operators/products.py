"""Product and category rankings and catalogue checks.

Name-based reports group by ``(category, product_name)`` exactly as stored,
so catalogue ids that share both merge; the ``_by_id`` variant keeps ids
apart.  Rankings are dense ranks of revenue, descending, NULL revenue last;
ties share a rank, so a "top three" may hold more than three rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import money_sum, month_label
from orderlens.operators.lines import counted_lines, revenue_cube
from orderlens.operators.ranking import top_n_per_group
from orderlens.sources.tables import OrderTables


def _revenue_by(t: OrderTables, *keys) -> DataFrame:
    return counted_lines(t).groupBy(*keys).agg(money_sum(F.col("amount")).alias("revenue"))


def top_products_by_month_of_cube(cube: DataFrame, n: int = 3) -> DataFrame:
    """top_products_by_month from a revenue cube (one row per month and name)."""
    ranked = top_n_per_group(cube, ["_month_start"], "revenue", n)
    return ranked.select(
        month_label(F.col("_month_start")).alias("month"), "category", "product_name", "revenue", "top_rnk"
    )


def top_products_by_month(t: OrderTables, n: int = 3, by: str = "name") -> DataFrame:
    """month, category, product_name, revenue, top_rnk: each month's products
    at the ``n`` highest revenues, ranked across categories, ties kept.

    ``by="id"`` tells catalogue ids apart (see ``top_products_by_month_by_id``).
    """
    if by == "id":
        return top_products_by_month_by_id(t, n)
    return top_products_by_month_of_cube(revenue_cube(t), n)


def top_products_by_month_by_id(t: OrderTables, n: int = 3) -> DataFrame:
    """month, product_id, product_name, category, revenue, top_rnk: the
    monthly top ``n`` with products told apart by id."""
    monthly = _revenue_by(
        t, F.trunc("order_date", "month").alias("_month_start"), "product_id", "product_name", "category"
    )
    ranked = top_n_per_group(monthly, ["_month_start"], "revenue", n)
    return ranked.select(
        month_label(F.col("_month_start")).alias("month"),
        "product_id",
        "product_name",
        "category",
        "revenue",
        "top_rnk",
    )


def _all_time_of_cube(cube: DataFrame, *keys) -> DataFrame:
    return cube.groupBy(*keys).agg(money_sum(F.col("revenue")).alias("revenue"))


def top_products_of_cube(cube: DataFrame, n: int = 3) -> DataFrame:
    """top_products rolled up from a revenue cube."""
    return top_n_per_group(_all_time_of_cube(cube, "category", "product_name"), [], "revenue", n).select(
        "category", "product_name", "revenue", "top_rnk"
    )


def top_products(t: OrderTables, n: int = 3) -> DataFrame:
    """category, product_name, revenue, top_rnk: all-time top ``n`` revenue levels."""
    return top_n_per_group(_revenue_by(t, "category", "product_name"), [], "revenue", n).select(
        "category", "product_name", "revenue", "top_rnk"
    )


def top_products_by_category(t: OrderTables, n: int = 3) -> DataFrame:
    """category, product_name, revenue, top_rnk: top ``n`` within each category."""
    return top_n_per_group(_revenue_by(t, "category", "product_name"), ["category"], "revenue", n).select(
        "category", "product_name", "revenue", "top_rnk"
    )


def _rank_categories(by_category: DataFrame) -> DataFrame:
    w = Window.orderBy(F.col("revenue").desc_nulls_last())
    return by_category.select("category", "revenue", F.dense_rank().over(w).alias("top_rnk"))


def top_categories_of_cube(cube: DataFrame) -> DataFrame:
    """top_categories rolled up from a revenue cube."""
    return _rank_categories(_all_time_of_cube(cube, "category"))


def top_categories(t: OrderTables) -> DataFrame:
    """category, revenue, top_rnk: every category ranked by revenue.

    The rank runs over one row per category (a catalogue attribute with a
    handful of values), so the single-task window is bounded.
    """
    return _rank_categories(_revenue_by(t, "category"))


def shared_product_names(t: OrderTables) -> DataFrame:
    """product_name, category, n_products, min_price, max_price for each
    name-and-category pair listed under two or more product ids."""
    products = t.unique().products
    return (
        products.groupBy("product_name", "category")
        .agg(
            F.count_distinct("product_id").alias("n_products"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("n_products") >= 2)
    )


def unsold_products(t: OrderTables) -> DataFrame:
    """product_id, product_name, category, price of catalogue rows that no
    line of an existing order names (quantity and price do not matter).

    The sold ids are collapsed with a distinct (partially aggregated before
    the shuffle, so each task sends at most one row per product) before the
    anti-join against the catalogue.
    """
    sold = (
        t.order_items.select("order_id", "product_id")
        .join(t.orders.select("order_id"), "order_id", "left_semi")
        .select("product_id")
        .distinct()
    )
    return t.products.join(sold, "product_id", "left_anti").select(
        "product_id", "product_name", "category", "price"
    )
