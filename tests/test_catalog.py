"""Catalog tables: saved with their schemas; bad batches write nothing."""

import uuid

from builders import SEED_CUSTOMERS, SEED_ITEMS, SEED_ORDERS, SEED_PRODUCTS, make_tables
from orderlens.operators import revenue
from orderlens.plans import jobs
from orderlens.plans.catalog import append_rows, read_catalog_tables, save_tables
from orderlens.sources.tables import from_rows


def test_save_and_append(spark):
    db = f"orders_{uuid.uuid4().hex[:8]}"
    seed = make_tables(spark, SEED_CUSTOMERS, SEED_PRODUCTS, SEED_ORDERS, SEED_ITEMS)
    save_tables(spark, seed, db)
    stored = read_catalog_tables(spark, db)
    assert [r.revenue for r in revenue.monthly_revenue(stored).collect()] == [
        r.revenue for r in revenue.monthly_revenue(seed).collect()
    ]
    # A repeated key, a NULL key and an orphan order: nothing is written.
    bad = from_rows(spark, "order_items", [(7, 505, 1, 1), (None, 505, 1, 1), (20, 9999, 1, 1)])
    found = {(r.rule, r.key_value) for r in append_rows(spark, db, "order_items", bad).collect()}
    assert found == {("duplicate_key", 7), ("null_key", None), ("orphan", 20)}
    assert spark.table(f"{db}.order_items").count() == len(SEED_ITEMS)
    half = spark.createDataFrame([(20, 505, 1, 1.5)], "order_item_id long, order_id long, product_id long, quantity double")
    assert [tuple(r) for r in append_rows(spark, db, "order_items", half).collect()] == [("unparsable", 20, 1)]
    assert spark.table(f"{db}.order_items").count() == len(SEED_ITEMS)
    good = from_rows(spark, "order_items", [(21, 505, 2, 2)])
    assert append_rows(spark, db, "order_items", good).count() == 0
    assert spark.table(f"{db}.order_items").count() == len(SEED_ITEMS) + 1


def test_saved_tables_are_replaced_and_described(spark, small_dir, tmp_path):
    db = f"orders_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        found = jobs.save_tables(spark, small_dir, out=str(tmp_path), database=db).collect()
        spark.sql(f"DROP TABLE {db}.customers")
    headers = spark.read.parquet(f"{small_dir}/order_headers.parquet")
    assert [(r.position, r.column_name, r.data_type, r.n_rows) for r in found if r.table_name == "orders"] == [
        (1, "order_id", "bigint", headers.count()),
        (2, "customer_id", "bigint", headers.count()),
        (3, "order_date", "date", headers.count()),
    ]
    assert len(found) == 16
