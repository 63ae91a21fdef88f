"""Stored monthly reports follow the tables, and only changed months are rewritten."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.operators import products, revenue
from orderlens.operators.lines import sales_lines
from orderlens.plans import refresh, store
from orderlens.sources.tables import read_insert_batches, read_tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def check_reports(spark, root):
    now = store.read_store(spark, root)
    for name in refresh.REPORTS:
        module = products if name.startswith("top") else revenue
        assert bag(refresh.read_report(spark, root, name)) == bag(getattr(module, name)(now)), name


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reports_follow_the_tables(spark, data_dir, scratch, tables):
    folder = os.path.join(data_dir, tables)
    got = refresh.refresh_monthly_reports(spark, folder, scratch)
    check_reports(spark, scratch)
    given, final = read_tables(spark, folder), store.read_store(spark, scratch)
    gained = Counter(r.month for r in sales_lines(final).collect())
    gained.subtract(r.month for r in sales_lines(given).collect())
    before, after = ({r.month: r.revenue for r in revenue.monthly_revenue(t).collect()} for t in (given, final))
    want = Counter((m, n, before.get(m), after.get(m)) for m, n in gained.items() if n)
    assert want and bag(got) == want
    files = {name: sorted(os.listdir(store.derived_dir(scratch, name))) for name in refresh.REPORTS}
    assert bag(refresh.refresh_monthly_reports(spark, folder, scratch)) == want
    assert files == {name: sorted(os.listdir(store.derived_dir(scratch, name))) for name in refresh.REPORTS}


def test_batches_in_parts_with_a_stop(spark, small_dir, scratch):
    """A run that stops before its log is complete leaves the reports as they were."""
    batches = read_insert_batches(spark, small_dir)
    arrivals = sorted({r.received_at for r in batches.select("received_at").collect()})
    middle = arrivals[len(arrivals) // 2]
    refresh.start_reports(spark, scratch, small_dir)
    refresh.refresh_reports(spark, scratch, batches.where(F.col("received_at") < middle))
    check_reports(spark, scratch)
    before = {name: bag(refresh.read_report(spark, scratch, name)) for name in refresh.REPORTS}
    refresh.refresh_reports(spark, scratch, batches)
    last = store.committed_runs(spark, scratch)[-1]
    os.remove(f"{store.log_dir(scratch)}/_run={last}/_SUCCESS")
    assert before == {name: bag(refresh.read_report(spark, scratch, name)) for name in refresh.REPORTS}
    refresh.refresh_reports(spark, scratch, batches)
    check_reports(spark, scratch)
    assert before != {name: bag(refresh.read_report(spark, scratch, name)) for name in refresh.REPORTS}


def test_changed_months_are_not_worked_out_anew(spark, small_dir, scratch, monkeypatch):
    refresh.start_reports(spark, scratch, small_dir)
    monkeypatch.setattr(refresh, "monthly_reports", None)
    refresh.refresh_reports(spark, scratch, read_insert_batches(spark, small_dir))
    assert refresh.read_report(spark, scratch, "monthly_revenue").count() > 0
