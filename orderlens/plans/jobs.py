"""Batch jobs that read the order tables and write results.

Each job takes the Spark session, the folder holding the order tables and,
optionally, an output root (see ``orderlens.plans.store``).  It returns a
DataFrame that describes what it wrote, read back from the written output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.functions.fields import TARGETS
from orderlens.operators import append, customers, lines, products, revenue, rfm
from orderlens.operators.ranking import frozen
from orderlens.plans import catalog, store
from orderlens.plans.reports import REPORT_DATE
from orderlens.sources.tables import OrderTables, conform, read_insert_batches, read_tables, table_path

LOAD_ORDER = ["customers", "products", "orders", "order_items"]
# Parent of each reference checked when loading: (child column, parent table).
LOAD_REFERENCES = {
    "orders": [("customer_id", "customers")],
    "order_items": [("order_id", "orders"), ("product_id", "products")],
}


def _read_checked(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table file and refuse it unless its columns match the schema."""
    df = spark.read.parquet(table_path(path, name))
    expected = [(f.name, f.dataType) for f in schemas.TABLE_SCHEMAS[name].fields]
    found = [(f.name, f.dataType) for f in df.schema.fields]
    if found != expected:
        raise ValueError(f"{table_path(path, name)} has columns {found}, expected {expected}")
    return df


def _read_judged(spark: SparkSession, out: str, table: str) -> DataFrame:
    """What ``load_order_tables`` wrote of a table: its columns, _dest and _reason."""
    tags = [T.StructField(name, T.StringType()) for name in ("_dest", "_reason")]
    schema = T.StructType([*schemas.TABLE_SCHEMAS[table].fields, *tags])
    return spark.read.schema(schema).parquet(f"{out}/{schemas.TABLE_FILES[table]}")


def read_loaded(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A table loaded by ``load_order_tables``, under its fixed schema."""
    written = _read_judged(spark, out, table)
    return conform(written.where(F.col("_dest") == "loaded"), schemas.TABLE_SCHEMAS[table])


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rows quarantined by ``load_order_tables``: table_name, key_value,
    reason and the row itself as JSON."""
    frames = []
    for name in LOAD_ORDER:
        file_name = schemas.TABLE_FILES[name]
        written = _read_judged(spark, out, name).where(F.col("_dest") == "quarantine")
        columns = [f.name for f in schemas.TABLE_SCHEMAS[name].fields]
        frames.append(
            written.select(
                F.lit(file_name).alias("table_name"),
                F.col(schemas.PRIMARY_KEYS[name]).alias("key_value"),
                F.col("_reason").alias("reason"),
                F.to_json(F.struct(*columns)).alias("row"),
            )
        )
    result = frames[0]
    for more in frames[1:]:
        result = result.unionByName(more)
    return result


def load_order_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load the four tables with keys, text lengths and references enforced.

    Exact repeated rows collapse to one; each remaining row is quarantined
    for the first failing reason ('null_key', 'duplicate_key' -- every row
    sharing the key goes --, 'too_long', 'orphan' against the parent's
    loaded rows) and the rest are loaded.  Tables load in dependency order so
    a line of a quarantined order is an orphan.

    Each table is judged and written in one pass, partitioned by
    destination and reason: ``<out>/<table>/_dest=loaded`` holds the loaded
    rows under the fixed schema and ``_dest=quarantine/_reason=<reason>``
    the rejected ones (see ``read_loaded`` and ``read_quarantine``).  Only
    keys are shuffled to find shared keys and missing parents; these few are
    then sent to the rows.  A rerun replaces the previous
    load.  Returns table_name, rows_read, repeats_dropped, rows_quarantined,
    rows_loaded, counted from what was written.
    """
    out = out or store.default_root(spark, "load_order_tables", path)
    summaries = []
    for name in LOAD_ORDER:
        key = schemas.PRIMARY_KEYS[name]
        file_name = schemas.TABLE_FILES[name]
        raw = _read_checked(spark, path, name)
        alone, others = lines.by_shared_id(raw, key)
        others = others.distinct()
        holders = others.groupBy(key).agg(F.count(F.lit(1)).alias("_holders"))
        checked = alone.withColumn("_holders", F.lit(1).cast("long")).unionByName(others.join(holders, key, "left"))
        too_long = F.lit(False)
        for c in schemas.TEXT_COLUMNS.get(name, []):
            too_long = too_long | F.coalesce(F.length(c) > schemas.MAX_TEXT_CHARS, F.lit(False))
        orphan = F.lit(False)
        for col, parent in LOAD_REFERENCES.get(name, []):
            parent_keys = read_loaded(spark, out, parent).select(F.col(schemas.PRIMARY_KEYS[parent]).alias(col))
            named = raw.select(col).where(F.col(col).isNotNull())
            missing = frozen(named.join(parent_keys, col, "left_anti").distinct())
            checked = checked.join(missing.withColumn(f"_no_{col}", F.lit(True)), col, "left")
            orphan = orphan | F.col(f"_no_{col}").isNotNull()
        reason = (
            F.when(F.col(key).isNull(), "null_key")
            .when(F.col("_holders") > 1, "duplicate_key")
            .when(too_long, "too_long")
            .when(orphan, "orphan")
        )
        judged = checked.select(
            *raw.columns,
            F.when(reason.isNull(), "loaded").otherwise("quarantine").alias("_dest"),
            reason.alias("_reason"),
        )
        # One pass writes both destinations.  Destination and reason are
        # folder names, so every data file holds exactly the table's columns.
        judged.write.mode("overwrite").partitionBy("_dest", "_reason").parquet(f"{out}/{file_name}")
        written = _read_judged(spark, out, name)
        tags = raw.select(F.lit("read").alias("_k")).unionByName(written.select(F.col("_dest").alias("_k")))
        n = {k: F.coalesce(F.sum((F.col("_k") == k).cast("long")), F.lit(0)) for k in ("read", "loaded", "quarantine")}
        summaries.append(
            tags.agg(
                F.lit(file_name).alias("table_name"),
                n["read"].alias("rows_read"),
                (n["read"] - n["loaded"] - n["quarantine"]).alias("repeats_dropped"),
                n["quarantine"].alias("rows_quarantined"),
                n["loaded"].alias("rows_loaded"),
            )
        )
    summary = summaries[0]
    for more in summaries[1:]:
        summary = summary.unionByName(more)
    summary.write.mode("overwrite").parquet(f"{out}/load_summary")
    return spark.read.parquet(f"{out}/load_summary")


def apply_batches(spark: SparkSession, root: str, batches: DataFrame, run_id: str, derive=None) -> None:
    """Judge and apply the not-yet-applied batches of ``batches`` as run ``run_id``.

    Batches already in the committed log are skipped, so a redelivered batch
    and a resumed run apply nothing twice; replaying a committed run id does
    nothing.  A tuple that was not there when its batch was judged cannot
    join it any more: it is kept, see ``store.read_late_tuples``.
    ``derive(before, added, work)``, when given, returns derived results
    (name -> DataFrame) to store with the run, computed from the tables
    before the run and the rows it adds; ``work`` is a folder for its
    intermediate tables.
    """
    if run_id in store.committed_runs(spark, root):
        return
    done = store.read_log(spark, root).select("batch_id")
    pending = batches.join(done, "batch_id", "left_anti")
    late = batches.join(done, "batch_id", "left_semi")
    for known in (store.read_judged_tuples(spark, root), store.read_late_tuples(spark, root)):
        late = late.join(known.select("batch_id", "seq"), ["batch_id", "seq"], "left_anti")
    late.select(schemas.INSERT_BATCHES.names).write.mode("overwrite").parquet(f"{store.late_dir(root)}/_run={run_id}")
    pending.select("batch_id", "seq").write.mode("overwrite").parquet(f"{store.tuples_dir(root)}/_run={run_id}")
    current = store.read_store(spark, root)
    work = store.new_work_dir(root)
    keys = append.StoredKeys(current, lambda asked: store.write_back(asked, f"{work}/asked_keys"))
    outcomes, accepted = append.judge_batches(current, pending, keys)
    accepted = accepted.checkpoint(eager=True)
    added = store.write_rows(spark, root, run_id, {target: append.typed_rows(accepted, target) for target in TARGETS})
    derived = derive(current, added, work) if derive else {}
    store.commit_run(root, run_id, outcomes, derived)
    store.remove(spark, work)


def append_insert_batches(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply the insert batches under ``path`` to its order tables.

    The output root records ``path`` as its base tables (nothing is copied)
    and holds the appended rows of every run; ``orderlens.plans.store.read_store``
    reads the tables as they stand.  Each call applies the batches not yet in
    the batch log, all-or-nothing, in arrival order, and returns the whole
    log: batch_id, target, n_rows, accepted, n_bad_rows.
    """
    root = out or store.default_root(spark, "append_insert_batches", path)
    store.seed_tables(spark, path, root)
    apply_batches(spark, root, read_insert_batches(spark, path), f"job-{uuid.uuid4().hex}")
    return store.read_log(spark, root).select(*append.OUTCOME_COLUMNS)


def save_tables(spark: SparkSession, path: str, out: str | None = None, database: str = "order_tables") -> DataFrame:
    """Store the four order tables in a catalog database, so that other sessions query them by name.

    Rows are stored as given, under fixed types; a rerun replaces the tables.
    Returns the stored columns with their types and counts.
    """
    catalog.save_tables(spark, read_tables(spark, path), database, out or store.default_root(spark, "save_tables", path))
    return catalog.describe_tables(spark, database)


def report_set(t: OrderTables, as_of: str) -> dict[str, DataFrame]:
    """The reports of the full sales analysis, by name, over one read.

    The order lines, headers and catalogue are read once, in the single
    aggregation that yields the revenue cube and the per-order totals
    (written once); the customers table is read once to name the per-customer
    totals (written once).  Every report is derived from those two frozen,
    small tables, so all reports see the same rows and no input is copied.
    """
    cube, orders = lines.sales_facts(t)
    totals = frozen(lines.customer_totals_of(orders, t.customers))
    monthly = revenue.monthly_revenue_of_cube(cube)
    lagged = revenue.lag_of(monthly)
    base = rfm.rfm_base_of(totals, as_of)
    scores = rfm.rfm_scores_of(base)
    segments = rfm.rfm_segments_of(scores)
    return {
        "monthly_revenue": monthly,
        "monthly_revenue_lag": lagged,
        "mom_growth": revenue.growth_of(lagged),
        "top_products_by_month": products.top_products_by_month_of_cube(cube),
        "customer_lifetime_value": customers.customer_lifetime_value_of(totals),
        "customer_value_tiers": customers.customer_value_tiers_of(totals),
        "rfm_base": base,
        "rfm_scores": scores,
        "rfm_segments": segments,
        "top_products": products.top_products_of_cube(cube),
        "top_categories": products.top_categories_of_cube(cube),
        "churn_risk_customers": rfm.churn_risk_of(segments),
    }


def sales_report_job(spark: SparkSession, path: str, out: str | None = None, as_of: str = REPORT_DATE) -> DataFrame:
    """Run every report over one read of the tables and write each to
    ``out/<report_name>`` (replacing an earlier run).

    Returns report_name, n_rows, counted from the written reports.
    """
    out = out or store.default_root(spark, "sales_report_job", path)
    counts = []
    for name, df in report_set(read_tables(spark, path), as_of).items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append(
            spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("report_name"), "n_rows"
            )
        )
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def rfm_segmentation_job(
    spark: SparkSession, path: str, out: str | None = None, as_of: str = REPORT_DATE
) -> DataFrame:
    """Store the RFM segments of ``as_of`` as that date's snapshot.

    The segment table is partitioned by as_of; only the as_of partition is
    replaced on a rerun (dynamic partition overwrite), other dates stay.
    Returns the stored rows of that date.
    """
    out = out or store.default_root(spark, "rfm_segmentation_job", path)
    table = f"{out}/rfm_segments"
    segments = rfm.rfm_segments(read_tables(spark, path), as_of)
    rows = segments.select(F.lit(as_of).cast("date").alias("as_of"), "*")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(table)
    stored = spark.read.parquet(table).where(F.col("as_of") == F.lit(as_of).cast("date"))
    return stored.select(
        F.col("as_of").cast("date").alias("as_of"),
        *[c for c in rows.columns if c != "as_of"],
    )


def churn_risk_export(spark: SparkSession, path: str, out: str | None = None, as_of: str = REPORT_DATE) -> DataFrame:
    """Write the at-risk customer list as CSV files to ``out`` (replacing an
    earlier export) and return the exported rows, highest spend first."""
    out = out or store.default_root(spark, "churn_risk_export", path)
    at_risk = rfm.churn_risk_customers(read_tables(spark, path), as_of).checkpoint(eager=True)
    at_risk.write.mode("overwrite").options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(out)
    return at_risk.orderBy(F.col("monetary").desc_nulls_last())


def register_views(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Register the four tables and four analysis views for ad hoc SQL.

    Names: customers, products, orders, order_items (as stored), monthly_sale,
    rfm_base, rfm_scores, customer_rfm_segments.  The two scored views are
    snapshots (their tiling is computed when registered, from one copy of
    rfm_base).  Returns name, n_rows per registered name.
    """
    t = read_tables(spark, path)
    base = frozen(rfm.rfm_base(t, as_of))
    scores = frozen(rfm.rfm_scores_of(base))
    views = {
        "customers": t.customers,
        "products": t.products,
        "orders": t.orders,
        "order_items": t.order_items,
        "monthly_sale": revenue.monthly_revenue(t),
        "rfm_base": rfm.rfm_base(t, as_of),
        "rfm_scores": scores,
        "customer_rfm_segments": rfm.rfm_segments_of(scores),
    }
    counts = []
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        # the copy has the rows that the view would work out again
        n_rows = (base if name == "rfm_base" else spark.table(name)).agg(F.count(F.lit(1)).alias("n_rows"))
        counts.append(n_rows.select(F.lit(name).alias("name"), "n_rows"))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


__all__ = [
    "append_insert_batches",
    "apply_batches",
    "churn_risk_export",
    "load_order_tables",
    "register_views",
    "rfm_segmentation_job",
    "sales_report_job",
]
