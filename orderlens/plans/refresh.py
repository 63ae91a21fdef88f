"""Monthly reports that are stored once and then rewritten for changed months only.

The reports are derived results of the appendable tables (``orderlens.plans.store``): the base
version covers all months, and each run that applies batches adds a version of the months in which
it made lines count.  A reader takes each month's newest version.  The batch log is written after
the reports, so batches and reports change together or, after a stop, not at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.money import money_sum, month_label
from orderlens.operators import products, revenue
from orderlens.operators.lines import CUBE_KEYS, counted_orders, sales_facts
from orderlens.plans import jobs, store
from orderlens.sources.tables import OrderTables, read_insert_batches
from orderlens.streaming.batches import cube_delta, delta_lines

REPORTS = ["monthly_revenue", "monthly_order_stats", "monthly_category_revenue", "top_products_by_month"]
GAINS = "monthly_gains"
CUBE = "revenue_cube"


def monthly_reports(t: OrderTables) -> dict[str, DataFrame]:
    """The four stored reports and the revenue cube, by name, from one pass over the lines."""
    cube, orders = sales_facts(t)
    return {CUBE: cube, "monthly_order_stats": revenue.monthly_order_stats_of(orders), **_cube_reports(cube)}


def _cube_reports(cube: DataFrame) -> dict[str, DataFrame]:
    """The stored reports that follow from the revenue cube."""
    return {
        "monthly_revenue": revenue.monthly_revenue_of_cube(cube),
        "monthly_category_revenue": revenue.monthly_category_revenue_of_cube(cube),
        "top_products_by_month": products.top_products_by_month_of_cube(cube),
    }


def _counted_before(before: OrderTables, new_orders: DataFrame) -> DataFrame:
    """Orders that counted before the run, of the buyers and months of ``new_orders``; of guest
    orders only those that are among ``new_orders`` themselves."""
    month = F.trunc("order_date", "month")
    buyers = new_orders.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("_buyer"), month.alias("_month")
    )
    known = before.orders.where(F.col("customer_id").isNotNull())
    same_buyer = known.join(buyers, (F.col("customer_id") == F.col("_buyer")) & month.eqNullSafe(F.col("_month")), "left_semi")
    guests = new_orders.where(F.col("customer_id").isNull()).select("order_id")
    same_guest = before.orders.where(F.col("customer_id").isNull()).join(guests, "order_id", "left_semi")
    return counted_orders(before.with_table("orders", same_buyer.unionByName(same_guest)))


def _added_stats(stored: DataFrame, before: OrderTables, new_lines: DataFrame, work: str) -> DataFrame:
    """monthly_order_stats of the months of ``new_lines``, which are added to the ``stored`` report."""
    orders = new_lines.groupBy("order_id", "customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"), money_sum(F.col("amount")).alias("amount")
    )
    orders = store.write_back(orders, f"{work}/new_orders")
    counted = store.write_back(_counted_before(before, orders), f"{work}/counted_before")
    added = revenue.monthly_order_stats_of(orders)
    # orders and buyers that the month had already are not added again
    month = month_label(F.col("order_date")).alias("month")
    known_orders = orders.join(counted.select("order_id"), "order_id", "left_semi").groupBy(month).agg(
        F.count(F.lit(1)).alias("n_orders")
    )
    buyers = orders.select("customer_id", month).distinct().where(F.col("customer_id").isNotNull())
    known = counted.select(F.col("customer_id").alias("_buyer"), month.alias("_month"))
    known_buyers = buyers.join(
        known, (F.col("customer_id") == F.col("_buyer")) & F.col("month").eqNullSafe(F.col("_month")), "left_semi"
    ).groupBy("month").agg(F.count(F.lit(1)).alias("n_buyers"))
    months = added.select(F.col("month").alias("_month"))
    parts = [
        added,
        stored.join(months, F.col("month").eqNullSafe(F.col("_month")), "left_semi"),
        known_orders.select("month", (-F.col("n_orders")).alias("n_orders")),
        known_buyers.select("month", (-F.col("n_buyers")).alias("n_buyers")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    counts = [F.sum(name).cast("bigint").alias(name) for name in ("n_orders", "n_buyers", "n_lines", "units")]
    return rows.groupBy("month").agg(*counts, money_sum(F.col("revenue")).alias("revenue"))


def _versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Runs whose version of a derived result counts, in order."""
    counted = {store.BASE_RUN, *store.committed_runs(spark, root)}
    return [run for run in store.finished_runs(spark, store.derived_dir(root, name)) if run in counted]


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored report as it stands: each month from the last run that changed it."""
    folder = store.derived_dir(root, name)
    columns = spark.read.parquet(f"{folder}/_run={store.BASE_RUN}").schema.fields
    schema = T.StructType([*columns, T.StructField("_run", T.StringType())])
    rows = store.read_runs(spark, folder, _versions(spark, root, name), schema)
    newest = F.max("_run").over(Window.partitionBy("month"))
    return rows.withColumn("_newest", newest).where("_run = _newest").drop("_run", "_newest")


def _read_cube(spark: SparkSession, root: str) -> DataFrame:
    """The stored parts of the revenue cube, one of each run, to be summed."""
    folder = store.derived_dir(root, CUBE)
    columns = spark.read.parquet(f"{folder}/_run={store.BASE_RUN}").schema.fields
    schema = T.StructType([*columns, T.StructField("_run", T.StringType())])
    return store.read_runs(spark, folder, _versions(spark, root, CUBE), schema).drop("_run")


def start_reports(spark: SparkSession, root: str, path: str) -> None:
    """Store the reports over the tables under ``path`` as they are given, once."""
    store.seed_tables(spark, path, root)
    if not all(store.is_complete(spark, f"{store.derived_dir(root, name)}/_run={store.BASE_RUN}") for name in [*REPORTS, CUBE]):
        for name, report in monthly_reports(store.read_source(spark, root)).items():
            store.seed_derived(spark, root, name, report)


def refresh_reports(spark: SparkSession, root: str, batches: DataFrame) -> None:
    """Apply the waiting ones of ``batches`` and store the reports of the months they change."""

    def derive(before: OrderTables, added: OrderTables, work: str) -> dict[str, DataFrame]:
        new_lines = delta_lines(before, added, work)
        gains = new_lines.groupBy(F.trunc("order_date", "month").alias("month_start"))
        gains = store.write_back(gains.agg(F.count(F.lit(1)).alias("n_new_lines")), f"{work}/gains")
        if gains.isEmpty():
            return {}
        new_cube = store.write_back(cube_delta(new_lines), f"{work}/new_cube")
        months = gains.select("month_start")
        cube = _read_cube(spark, root).unionByName(new_cube)
        cube = cube.join(months, F.col("_month_start").eqNullSafe(F.col("month_start")), "left_semi")
        cube = store.write_back(cube.groupBy(*CUBE_KEYS).agg(money_sum(F.col("revenue")).alias("revenue")), f"{work}/cube")
        stats = _added_stats(read_report(spark, root, "monthly_order_stats"), before, new_lines, work)
        return {**_cube_reports(cube), "monthly_order_stats": stats, CUBE: new_cube, GAINS: gains}

    # numbered, so that the newest version of a month is the one with the greatest run id
    number = len(store.committed_runs(spark, root))
    jobs.apply_batches(spark, root, batches, f"refresh-{number:012d}", derive)


def refresh_monthly_reports(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply the insert batches under ``path`` and bring the stored monthly reports up to date.

    Batches are accepted or refused as in ``append_insert_batches``; ``read_report`` gives the
    reports.  Returns one row per month that changed since the reports were first stored: month,
    n_new_lines (lines that count now and didn't then, because they, their order or their product
    are new), revenue_before and revenue_after.
    """
    root = out or store.default_root(spark, "refresh_monthly_reports", path)
    start_reports(spark, root, path)
    refresh_reports(spark, root, read_insert_batches(spark, path))

    gains = store.read_runs(
        spark, store.derived_dir(root, GAINS), _versions(spark, root, GAINS), "month_start date, n_new_lines bigint, _run string"
    )
    gained = gains.groupBy(month_label(F.col("month_start")).alias("month")).agg(F.sum("n_new_lines").alias("n_new_lines"))
    first = spark.read.parquet(f"{store.derived_dir(root, 'monthly_revenue')}/_run={store.BASE_RUN}")
    before = first.select(F.col("month").alias("month_before"), F.col("revenue").alias("revenue_before"))
    after = read_report(spark, root, "monthly_revenue").select(
        F.col("month").alias("month_after"), F.col("revenue").alias("revenue_after")
    )
    return (
        gained.join(before, F.col("month").eqNullSafe(F.col("month_before")), "left")
        .join(after, F.col("month").eqNullSafe(F.col("month_after")), "left")
        .select("month", "n_new_lines", "revenue_before", "revenue_after")
    )
