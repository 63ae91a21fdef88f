"""Runnable reports: each takes a Spark session and the folder holding the
order tables as Parquet, and returns the report as a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the report logic
lives in ``orderlens.operators``.  Reports that depend on a report date use
``REPORT_DATE`` unless another date is passed, so every run over the same
tables gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import (
    baskets,
    batches,
    churn,
    customers,
    demand,
    lines,
    prices,
    products,
    quality,
    returning,
    revenue,
    rfm,
    same_customers,
)
from orderlens.sources.tables import read_insert_batches, read_price_changes, read_tables

# Default report date: the day the stored order exports are reported at.
REPORT_DATE = "2025-01-01"
# Churn is predicted from this day, so that the outcome of the following
# quarter is in the exports and the prediction can be checked.
PREDICTION_DATE = "2024-06-30"
# The last day of the regular order exports; later orders come in batches.
EXPORT_DATE = "2024-09-30"


def sales_lines(spark: SparkSession, path: str) -> DataFrame:
    """Counted lines with the order month ('yyyy-MM', NULL for a NULL date)."""
    return lines.sales_lines(read_tables(spark, path))


def monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    """month, revenue: summed amounts of counted lines per month, oldest first."""
    return revenue.monthly_revenue(read_tables(spark, path))


def monthly_revenue_lag(spark: SparkSession, path: str) -> DataFrame:
    """month, revenue, prev_month_revenue (revenue of the previous row)."""
    return revenue.monthly_revenue_lag(read_tables(spark, path))


def mom_growth(spark: SparkSession, path: str) -> DataFrame:
    """Monthly revenue with month-over-month growth in percent."""
    return revenue.mom_growth(read_tables(spark, path))


def monthly_revenue_at_sale_price(spark: SparkSession, path: str) -> DataFrame:
    """Monthly revenue at the prices of the order days, beside that at catalogue prices."""
    return prices.monthly_revenue_at_sale_price(read_tables(spark, path), read_price_changes(spark, path))


def revenue_change_drivers(spark: SparkSession, path: str) -> DataFrame:
    """What new, returning, growing, shrinking and lost customers did to each month's revenue."""
    return returning.revenue_change_drivers(read_tables(spark, path))


def revenue_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Buying customers, orders and revenue per city and state, with subtotals and a total."""
    return revenue.revenue_by_region(read_tables(spark, path))


def monthly_category_revenue(spark: SparkSession, path: str) -> DataFrame:
    """month, category, revenue per month and category exactly as stored."""
    return revenue.monthly_category_revenue(read_tables(spark, path))


def category_mom_growth(spark: SparkSession, path: str) -> DataFrame:
    """Month-over-month growth within each category."""
    return revenue.category_mom_growth(read_tables(spark, path))


def category_share_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Each category's share of the month's revenue in percent."""
    return revenue.category_share_by_month(read_tables(spark, path))


def monthly_order_stats(spark: SparkSession, path: str) -> DataFrame:
    """Per month: n_orders, n_buyers, n_lines, units and revenue of counted lines."""
    return revenue.monthly_order_stats(read_tables(spark, path))


def average_order_value_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Basket size against order volume, per month with counted lines."""
    return revenue.average_order_value_by_month(read_tables(spark, path))


def customer_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """How each first-purchase cohort keeps buying."""
    return customers.customer_cohort_retention(read_tables(spark, path))


def approx_monthly_buyers(spark: SparkSession, path: str) -> DataFrame:
    """month, n_buyers_estimate: distinct buyers per month, approximately."""
    return revenue.approx_monthly_buyers(read_tables(spark, path))


def top_products_by_month(spark: SparkSession, path: str, n: int = 3) -> DataFrame:
    """month, category, product_name, revenue, top_rnk: each month's products at the ``n`` highest
    revenues, ranked across categories, ties kept."""
    return products.top_products_by_month(read_tables(spark, path), n)


def top_products_by_month_by_id(spark: SparkSession, path: str, n: int = 3) -> DataFrame:
    """month, product_id, product_name, category, revenue, top_rnk: the monthly top ``n`` with products
    told apart by id."""
    return products.top_products_by_month_by_id(read_tables(spark, path), n)


def top_products(spark: SparkSession, path: str, n: int = 3) -> DataFrame:
    """category, product_name, revenue, top_rnk: all-time top ``n`` revenue levels."""
    return products.top_products(read_tables(spark, path), n)


def top_products_by_category(spark: SparkSession, path: str, n: int = 3) -> DataFrame:
    """category, product_name, revenue, top_rnk: top ``n`` within each category."""
    return products.top_products_by_category(read_tables(spark, path), n)


def top_categories(spark: SparkSession, path: str) -> DataFrame:
    """category, revenue, top_rnk: every category ranked by revenue."""
    return products.top_categories(read_tables(spark, path))


def shared_product_names(spark: SparkSession, path: str) -> DataFrame:
    """product_name, category, n_products, min_price, max_price for each name-and-category pair listed
    under two or more product ids."""
    return products.shared_product_names(read_tables(spark, path))


def product_demand_forecast(spark: SparkSession, path: str, as_of: str = PREDICTION_DATE) -> DataFrame:
    """Orders expected for every product in the quarter after ``as_of``, and those that came."""
    return demand.product_demand_forecast(read_tables(spark, path), as_of)


def products_bought_together(spark: SparkSession, path: str) -> DataFrame:
    """Every pair of products that shares an order, and how much more often than by chance."""
    return baskets.products_bought_together(read_tables(spark, path))


def unsold_products(spark: SparkSession, path: str) -> DataFrame:
    """product_id, product_name, category, price of catalogue rows that no line of an existing order
    names (quantity and price do not matter)."""
    return products.unsold_products(read_tables(spark, path))


def customer_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    """customer_name, lifetime_value: all-time spend per name, highest first."""
    return customers.customer_lifetime_value(read_tables(spark, path))


def customer_lifetime_value_by_id(spark: SparkSession, path: str) -> DataFrame:
    """customer_id, customer_name, lifetime_value per registered customer, highest first."""
    return customers.customer_lifetime_value_by_id(read_tables(spark, path))


def customer_value_tiers(spark: SparkSession, path: str) -> DataFrame:
    """customer_name, total_spent, customer_category: three equal-count tiers of name groups by spend
    (descending, NULL last, ties by name)."""
    return customers.customer_value_tiers(read_tables(spark, path))


def customer_value_tiers_by_id(spark: SparkSession, path: str) -> DataFrame:
    """customer_id, customer_name, total_spent, customer_category over ids (spend descending, NULL
    last, ties by id)."""
    return customers.customer_value_tiers_by_id(read_tables(spark, path))


def customer_spend_deciles(spark: SparkSession, path: str) -> DataFrame:
    """customer_id, monetary, decile: ten equal-count spend tiles, 1 the top spenders."""
    return customers.customer_spend_deciles(read_tables(spark, path))


def customer_value_tier_summary(spark: SparkSession, path: str) -> DataFrame:
    """customer_category, n_customers, total_spent, min_spent, max_spent per tier."""
    return customers.customer_value_tier_summary(read_tables(spark, path))


def approx_customer_value_tiers(spark: SparkSession, path: str) -> DataFrame:
    """customer_name, total_spent, customer_category from approximate cut points."""
    return customers.approx_customer_value_tiers(read_tables(spark, path))


def approx_spend_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """q, spend: approximate quantiles of per-customer spend (NULLs left out)."""
    return customers.approx_spend_quantiles(read_tables(spark, path))


def shared_customer_names(spark: SparkSession, path: str) -> DataFrame:
    """customer_name, n_customers: non-NULL names held by two or more customer rows."""
    return customers.shared_customer_names(read_tables(spark, path))


def likely_same_customers(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of customers of one city whose names differ by two edits at most."""
    return same_customers.likely_same_customers(read_tables(spark, path).customers)


def non_buying_customers(spark: SparkSession, path: str) -> DataFrame:
    """customer_id, customer_name, signup_date of customers with no customer line."""
    return customers.non_buying_customers(read_tables(spark, path))


def churn_prediction(spark: SparkSession, path: str, as_of: str = PREDICTION_DATE) -> DataFrame:
    """The learnt chance that each customer stops buying after ``as_of``, and whether they did."""
    return churn.churn_prediction(read_tables(spark, path), as_of)


def customer_buying_spells(spark: SparkSession, path: str) -> DataFrame:
    """Every customer's runs of order dates without a gap of more than 60 days."""
    return returning.customer_buying_spells(read_tables(spark, path))


def time_to_next_purchase(spark: SparkSession, path: str, as_of: str = EXPORT_DATE) -> DataFrame:
    """Share of buyers who have not returned for a second purchase after each number of days."""
    return returning.time_to_next_purchase(read_tables(spark, path), as_of)


def customer_monthly_spend(spark: SparkSession, path: str) -> DataFrame:
    """customer_id, month, n_orders, spend per buying customer and month."""
    return customers.customer_monthly_spend(read_tables(spark, path))


def top_customers_by_month(spark: SparkSession, path: str, n: int = 3) -> DataFrame:
    """month, customer_id, customer_name, spend, top_rnk: each month's customers at the ``n`` highest
    spends, ties kept."""
    return customers.top_customers_by_month(read_tables(spark, path), n)


def rfm_base(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    """customer_id, customer_name, recency, frequency, monetary as of ``as_of`` (a date, 'yyyy-MM-dd'
    text, or None for today)."""
    return rfm.rfm_base(read_tables(spark, path), as_of)


def repeat_purchase_gap(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Each customer's usual gap between orders against the time since the last one."""
    return rfm.repeat_purchase_gap(read_tables(spark, path), as_of)


def rfm_scores(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    """rfm_base columns plus r_score, f_score, m_score quartiles (1 best on all three)."""
    return rfm.rfm_scores(read_tables(spark, path), as_of)


def rfm_segments(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    """rfm_scores columns plus customer_segment under the literal label rules."""
    return rfm.rfm_segments(read_tables(spark, path), as_of)


def rfm_segments_aligned(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    """RFM segments with label rules that read score 1 as best throughout."""
    return rfm.rfm_segments_aligned(read_tables(spark, path), as_of)


def churn_risk_customers(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Customers labelled at risk, highest spend first (same under both rule sets)."""
    return rfm.churn_risk_customers(read_tables(spark, path), as_of)


def rfm_segment_summary(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    """customer_segment, n_customers, total_monetary, avg_recency, avg_frequency."""
    return rfm.rfm_segment_summary(read_tables(spark, path), as_of)


def rfm_score_grid(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    """r_score, f_score, m_score, n_customers, total_monetary per occurring triple."""
    return rfm.rfm_score_grid(read_tables(spark, path), as_of)


def segment_revenue_share(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    """What each RFM segment is worth: its customers' share of recent revenue."""
    return rfm.segment_revenue_share(read_tables(spark, path), as_of)


def approx_rfm_scores(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    """rfm_base columns plus quartile scores from approximate cut points."""
    return rfm.approx_rfm_scores(read_tables(spark, path), as_of)


def rfm_monthly_snapshots(
    spark: SparkSession, path: str, first: str = "2021-01-31", last: str = "2024-12-31"
) -> DataFrame:
    """RFM segments as they stood at each month end from ``first`` to ``last``."""
    return rfm.rfm_monthly_snapshots(read_tables(spark, path), first, last)


def rfm_segment_transitions(
    spark: SparkSession, path: str, start: str = "2024-06-30", end: str = "2024-12-31"
) -> DataFrame:
    """from_segment, to_segment, n_customers: segment moves from ``start`` to ``end``."""
    return rfm.rfm_segment_transitions(read_tables(spark, path), start, end)


def unpriced_lines(spark: SparkSession, path: str) -> DataFrame:
    """order_item_id, order_id, product_id, price, quantity, reason for counted lines whose amount is
    unknown or zero, or whose quantity is negative."""
    return quality.unpriced_lines(read_tables(spark, path))


def future_dated_orders(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    """order_id, customer_id, order_date, days_ahead, n_lines of orders dated after ``as_of``; n_lines
    counts distinct lines naming a known product."""
    return quality.future_dated_orders(read_tables(spark, path), as_of)


def orders_without_lines(spark: SparkSession, path: str) -> DataFrame:
    """order_id, customer_id, order_date of distinct orders with no line at all."""
    return quality.orders_without_lines(read_tables(spark, path))


def primary_key_violations(spark: SparkSession, path: str) -> DataFrame:
    """table_name, key_value, n_rows, n_distinct_rows over the four tables."""
    return quality.primary_key_violations(read_tables(spark, path))


def foreign_key_violations(spark: SparkSession, path: str) -> DataFrame:
    """relation, child_key, fk_value, n_rows: references with no parent row."""
    return quality.foreign_key_violations(read_tables(spark, path))


def table_type_violations(spark: SparkSession, path: str) -> DataFrame:
    """table_name, key_value, column_name, reason, n_chars for stored text values longer than the
    column limit (code points, spaces included)."""
    return quality.table_type_violations(read_tables(spark, path))


def revenue_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """One row of revenue totals from four reports, plus the revenue of orders with no registered
    customer."""
    return quality.revenue_reconciliation(read_tables(spark, path))


def _batches(spark: SparkSession, path: str) -> DataFrame:
    return read_insert_batches(spark, path)


def batch_type_violations(spark: SparkSession, path: str) -> DataFrame:
    """batch_id, seq, target, column_name, reason: one row per tuple and failing field, or one 'arity'
    row for a tuple with the wrong field count."""
    return batches.batch_type_violations(_batches(spark, path))


def batch_key_violations(spark: SparkSession, path: str) -> DataFrame:
    """batch_id, target, key_value, n_batch_rows, n_table_rows for batch keys that are NULL, repeated
    within their batch, or already in the target table as given (each batch judged alone)."""
    return batches.batch_key_violations(read_tables(spark, path), _batches(spark, path))


def parse_customer_batches(spark: SparkSession, path: str) -> DataFrame:
    """Customer tuples of the insert batches as typed customer rows, with a valid flag."""
    return batches.parse_customer_batches(_batches(spark, path))


def parse_product_batches(spark: SparkSession, path: str) -> DataFrame:
    """Product tuples of the insert batches as typed catalogue rows, with a valid flag."""
    return batches.parse_product_batches(_batches(spark, path))


def parse_order_batches(spark: SparkSession, path: str) -> DataFrame:
    """Order tuples of the insert batches as typed order header rows, with a valid flag."""
    return batches.parse_order_batches(_batches(spark, path))


def parse_order_item_batches(spark: SparkSession, path: str) -> DataFrame:
    """Order-line tuples of the insert batches as typed order_items rows, with a valid flag."""
    return batches.parse_order_item_batches(_batches(spark, path))
