"""Every report with reference SQL returns exactly the SQL's rows."""

import os

import pytest

from oracle import compare, duck, reference_sql
from orderlens.plans import history, jobs, reports
from orderlens.streaming import batches as streams
from orderlens.streaming import complete

SQL = reference_sql()
MODULES = [reports, jobs, history, streams, complete]


def runnable(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_small_tables(spark, small_dir, name):
    same, got, want, cols = compare(runnable(name)(spark, small_dir), duck(small_dir), SQL[name])
    assert same, (name, cols, list((got - want).items())[:3], list((want - got).items())[:3])


ODD_SUBSET = [
    "sales_lines",
    "mom_growth",
    "top_products_by_month",
    "customer_value_tiers",
    "rfm_segments",
    "monthly_order_stats",
    "primary_key_violations",
    "batch_type_violations",
    "batch_key_violations",
    "parse_order_batches",
    "load_order_tables",
    "monthly_revenue_at_sale_price",
    "products_bought_together",
    "revenue_by_region",
    "stream_complete_batches",
]
