"""Plan shape: no Python in the hot path, no cartesian products, top-n
limited before the shuffle, and no single-task window over customers."""

import pytest

from builders import make_tables
from orderlens.operators import churn, customers, lines, products, quality, revenue, rfm
from orderlens.plans import jobs
from orderlens.sources import read_tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return read_tables(spark, small_dir)


def test_reports_stay_in_the_jvm(tables):
    for df in [
        revenue.mom_growth(tables),
        products.top_products_by_month(tables),
        customers.customer_value_tiers(tables),
        rfm.rfm_segments(tables, "2025-01-01"),
    ]:
        text = plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in text


def test_top_n_is_limited_before_the_shuffle(tables):
    assert "WindowGroupLimit" in plan(products.top_products_by_month(tables))
    assert "WindowGroupLimit" in plan(products.top_products(tables))


def test_tiling_has_no_single_partition_window_over_customers(tables):
    text = plan(rfm.rfm_scores(tables, "2025-01-01"))
    assert "ntile" not in text.lower()
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the per-range counts (one row per range) meet in one task.
            assert "HashAggregate(keys=[_range" in lines[i + 1], lines[i + 1]


def test_scans_read_only_needed_columns(tables):
    text = revenue.monthly_revenue(tables)._jdf.queryExecution().executedPlan().toString()
    assert "customer_name" not in text and "signup_date" not in text


def test_product_names_are_not_shuffled_with_the_lines(tables):
    for df in (lines.sales_lines(tables), lines.revenue_cube(tables)):
        text = df._jdf.queryExecution().optimizedPlan().toString()
        last_join = next(line for line in text.splitlines() if "Join Inner" in line)
        assert "product_id" in last_join and "order_id" not in last_join


@pytest.mark.parametrize(
    "report",
    [
        churn.purchases,
        revenue.approx_monthly_buyers,
        customers.customer_cohort_retention,
        rfm.repeat_purchase_gap,
        lines.sold_products,
    ],
)
def test_reports_without_amounts_read_only_the_references_of_lines(tables, report):
    text = plan(report(tables))
    assert "order_item_id" not in text and "quantity" not in text


def test_unpriced_lines_are_judged_before_copies_are_removed(tables):
    text = quality.unpriced_lines(tables)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    copies = next(i for i, line in enumerate(text) if "Aggregate [order_item_id" in line)
    assert any("Join Inner" in line and "product_id" in line for line in text[copies:])


def test_orders_without_lines_removes_copies_last(tables):
    text = quality.orders_without_lines(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Aggregate [") == 1 and text.index("Aggregate [") < text.index("Join LeftAnti")


def test_line_copies_are_found_by_their_id(spark):
    rows = [(1, 1, 1, 2), (1, 1, 1, 2), (1, 1, 1, 3), (2, 1, 1, 2), (None, 1, 1, 2), (None, 1, 1, 2), (3, None, None, None)]
    items = make_tables(spark, [], [], [], rows).order_items
    found = lines.without_copies(items)
    assert sorted(map(str, found.collect())) == sorted(map(str, items.distinct().collect()))


def test_buyer_totals_take_lines_without_copies(tables):
    found = lines.buyer_totals(tables, lines.without_copies(tables.order_items))
    assert sorted(found.collect()) == sorted(lines.buyer_totals(tables).collect())


def test_only_rows_with_shared_keys_are_compared(spark):
    rows = [(1, 1, 1, 2), (1, 1, 1, 2), (1, 1, 1, 3), (2, 1, 1, 2), (None, 1, 1, 2), (4, None, 1, 1), (4, None, 1, 1)]
    items = make_tables(spark, [], [], [], rows).order_items
    alone, others = lines.by_shared_id(items, "order_item_id")
    assert [tuple(r) for r in alone.collect()] == [(2, 1, 1, 2)]
    assert others.count() == 6
    found = quality.key_violations(items, "order_item_id")
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 3, 2), (4, 2, 1), (None, 1, 1)]
    text = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in text[text.index("Aggregate [order_item_id") :]


def test_views_are_scored_once(spark, small_dir, monkeypatch):
    calls = []
    score = rfm.rfm_scores_of
    monkeypatch.setattr(rfm, "rfm_scores_of", lambda base: calls.append(1) or score(base))
    jobs.register_views(spark, small_dir)
    assert len(calls) == 1
