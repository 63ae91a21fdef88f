"""Jobs write what the reports compute, replace their own output on rerun,
and leave other output alone."""

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import customers, lines, products, revenue, rfm
from orderlens.plans import jobs
from orderlens.sources import read_tables

AS_OF = "2025-01-01"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_sales_report_job_writes_every_report(spark, small_dir, scratch):
    counts = {r.report_name: r.n_rows for r in jobs.sales_report_job(spark, small_dir, scratch, AS_OF).collect()}
    t = read_tables(spark, small_dir)
    expected = {
        "monthly_revenue": revenue.monthly_revenue(t),
        "mom_growth": revenue.mom_growth(t),
        "top_products_by_month": products.top_products_by_month(t),
        "top_products": products.top_products(t),
        "top_categories": products.top_categories(t),
        "customer_lifetime_value": customers.customer_lifetime_value(t),
        "customer_value_tiers": customers.customer_value_tiers(t),
        "rfm_segments": rfm.rfm_segments(t, AS_OF),
        "churn_risk_customers": rfm.churn_risk_customers(t, AS_OF),
    }
    assert len(counts) == 12
    for name, df in expected.items():
        written = spark.read.parquet(f"{scratch}/{name}")
        assert rows(written) == rows(df), name
        assert counts[name] == df.count()
    again = {r.report_name: r.n_rows for r in jobs.sales_report_job(spark, small_dir, scratch, AS_OF).collect()}
    assert again == counts


def test_load_order_tables_law(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    summary = {r.table_name: r for r in jobs.load_order_tables(spark, folder, scratch).collect()}
    for name, s in summary.items():
        assert s.rows_read == s.repeats_dropped + s.rows_quarantined + s.rows_loaded
    loaded = {name: jobs.read_loaded(spark, scratch, name) for name in schemas.TABLE_SCHEMAS}
    for name, df in loaded.items():
        assert df.schema == schemas.TABLE_SCHEMAS[name]
    raw_loaded = spark.read.parquet(f"{scratch}/order_items/_dest=loaded")
    assert [f.name for f in raw_loaded.schema.fields if not f.name.startswith("_")] == [
        f.name for f in schemas.ORDER_ITEMS.fields
    ]
    for name, df in loaded.items():
        key = schemas.PRIMARY_KEYS[name]
        assert df.where(F.col(key).isNull()).count() == 0
        assert df.groupBy(key).count().where("count > 1").count() == 0
    for child, fk, parent, pk in schemas.FOREIGN_KEYS:
        orphans = loaded[child].where(F.col(fk).isNotNull()).join(
            loaded[parent].select(F.col(pk).alias(fk)), fk, "left_anti"
        )
        assert orphans.count() == 0
    quarantine = jobs.read_quarantine(spark, scratch)
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_key", "duplicate_key", "too_long", "orphan"}
    assert quarantine.count() == sum(s.rows_quarantined for s in summary.values())


def test_loading_compares_only_rows_that_share_an_id(spark, small_dir, scratch, monkeypatch):
    split, compared = lines.by_shared_id, []
    monkeypatch.setattr(lines, "by_shared_id", lambda rows, key: compared.append(split(rows, key)) or compared[-1])
    jobs.load_order_tables(spark, small_dir, scratch)
    assert len(compared) == len(schemas.TABLE_SCHEMAS)
    alone, others = compared[-1]
    assert 0 < others.count() < alone.count() / 10


def test_segmentation_job_replaces_only_its_date(spark, small_dir, scratch):
    n_first = jobs.rfm_segmentation_job(spark, small_dir, scratch, "2024-06-30").count()
    n_second = jobs.rfm_segmentation_job(spark, small_dir, scratch, AS_OF).count()
    n_again = jobs.rfm_segmentation_job(spark, small_dir, scratch, AS_OF).count()
    stored = spark.read.parquet(f"{scratch}/rfm_segments")
    assert stored.where(F.col("as_of") == "2024-06-30").count() == n_first
    assert n_again == n_second == stored.where(F.col("as_of") == AS_OF).count()


def test_churn_export_writes_files(spark, small_dir, scratch):
    out = f"{scratch}/export"
    exported = jobs.churn_risk_export(spark, small_dir, out, AS_OF)
    files = glob.glob(f"{out}/*.csv")
    assert files
    back = spark.read.option("header", True).csv(out)
    assert back.count() == exported.count()
    assert set(r.customer_segment for r in back.collect()) <= {"At Risk Customers"}


def test_register_views(spark, small_dir):
    counts = {r.name: r.n_rows for r in jobs.register_views(spark, small_dir, AS_OF).collect()}
    assert set(counts) == {
        "customers", "products", "orders", "order_items",
        "monthly_sale", "rfm_base", "rfm_scores", "customer_rfm_segments",
    }
    got = spark.sql("SELECT customer_segment, COUNT(*) AS n FROM customer_rfm_segments GROUP BY 1").collect()
    assert sum(r.n for r in got) == counts["customer_rfm_segments"]


def test_load_refuses_mismatched_files(spark, small_dir, scratch):
    import shutil

    import pytest

    folder = f"{scratch}/tables"
    os.makedirs(folder)
    for name in ("customers", "order_headers", "order_items"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    spark.read.parquet(f"{small_dir}/products.parquet").withColumnRenamed("price", "unit_price").write.mode(
        "overwrite"
    ).parquet(f"{folder}/products_renamed")
    # Swap in a catalogue file whose price column has another name.
    part = next(p for p in os.listdir(f"{folder}/products_renamed") if p.endswith(".parquet"))
    shutil.copyfile(f"{folder}/products_renamed/{part}", f"{folder}/products.parquet")
    with pytest.raises(ValueError, match="expected"):
        jobs.load_order_tables(spark, folder, f"{scratch}/out")


def test_command_line_runner(spark, small_dir, scratch):
    from orderlens.__main__ import main

    assert main(["mom_growth", "--tables", small_dir, "--out", f"{scratch}/mom"]) == 0
    written = spark.read.parquet(f"{scratch}/mom")
    assert rows(written) == rows(revenue.mom_growth(read_tables(spark, small_dir)))
    assert main(["rfm_segmentation_job", "--tables", small_dir, "--out", f"{scratch}/seg", "--as-of", "2024-12-31"]) == 0
    stored = spark.read.parquet(f"{scratch}/seg/rfm_segments")
    assert [r.as_of.isoformat() for r in stored.select("as_of").distinct().collect()] == ["2024-12-31"]
