"""Properties: exact tiling equals Spark's own ntile, growth rounding equals
decimal arithmetic, results do not depend on partitioning, and the revenue
totals of different reports reconcile."""

import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions.money import exact_ratio, growth_percent
from orderlens.operators import customers, quality, revenue, rfm
from orderlens.operators.ranking import global_ntile, window_ntile
from orderlens.sources import read_tables

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-3, 3)), max_size=60),
    k=st.integers(1, 7),
    ranges=st.integers(1, 6),
    descending=st.booleans(),
)
def test_global_ntile_equals_ntile(spark, values, k, ranges, descending):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v int")
    v = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_first()
    order = [v, F.col("id").asc()]
    a = {r.id: r.t for r in global_ntile(df, k, order, "t", num_ranges=ranges).collect()}
    b = {r.id: r.t for r in window_ntile(df, k, order, "t").collect()}
    assert a == b


@SLOW
@given(
    rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), max_size=60),
    ranges=st.integers(1, 5),
)
def test_grouped_global_ntile_equals_ntile(spark, rows, ranges):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g int, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    a = {r.id: r.t for r in global_ntile(df, 4, order, "t", partition_by=["g"], num_ranges=ranges).collect()}
    b = {r.id: r.t for r in window_ntile(df, 4, order, "t", partition_by=["g"]).collect()}
    assert a == b


def half_away(x: Decimal) -> Decimal:
    return x.copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(x) if x else Decimal("0.00")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    pairs=st.lists(
        st.tuples(st.integers(-10**12, 10**12), st.integers(-10**12, 10**12).filter(lambda p: p != 0)),
        min_size=1,
        max_size=200,
    )
)
def test_growth_and_ratio_round_half_away(spark, pairs):
    df = spark.createDataFrame(
        [(Decimal(c) / 100, Decimal(p) / 100, abs(p)) for c, p in pairs], "c decimal(24,2), p decimal(24,2), n long"
    )
    got = df.select(
        growth_percent(F.col("c"), F.col("p")).alias("g"), exact_ratio(F.col("c"), F.col("n")).alias("r")
    ).collect()
    for (c, p), row in zip(pairs, got):
        assert row.g == half_away((Decimal(c) - Decimal(p)) * 100 / Decimal(p))
        assert row.r == half_away((Decimal(c) / 100) / abs(p))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    t = read_tables(spark, small_dir)
    shuffled = t.__class__(*(t.table(n).repartition(7) for n in ("customers", "products", "orders", "order_items")))
    for report in (revenue.mom_growth, customers.customer_value_tiers):
        assert rows(report(t)) == rows(report(shuffled))
    assert rows(rfm.rfm_segments(t, "2025-01-01")) == rows(rfm.rfm_segments(shuffled, "2025-01-01"))


def test_revenue_totals_reconcile(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    r = quality.revenue_reconciliation(t).collect()[0]
    assert r.total_monthly == r.total_by_category == r.total_by_id + r.anonymous_revenue
    assert r.total_by_name == r.total_by_id


def test_scores_do_not_depend_on_report_date(spark, small_dir):
    t = read_tables(spark, small_dir)
    a = rows(rfm.rfm_scores(t, "2025-01-01").select("customer_id", "r_score", "f_score", "m_score"))
    b = rows(rfm.rfm_scores(t, "2030-06-30").select("customer_id", "r_score", "f_score", "m_score"))
    assert a == b


def test_snapshots_at_dates_equal_monthly_snapshots(spark, small_dir):
    t = read_tables(spark, small_dir)
    monthly = rfm.rfm_monthly_snapshots(t, "2024-05-31", "2024-06-30")
    at = rfm.rfm_snapshots_at(t, ["2024-05-31", "2024-06-30"])
    assert rows(at) == rows(monthly)
