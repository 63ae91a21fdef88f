"""Insert batches as a stream: validation and all-or-nothing application.

The feed is a folder of Parquet files named ``insert_batches*.parquet``,
read with Structured Streaming's file source; each file that lands is picked
up once.  Runs use ``trigger(availableNow=True)``, which processes everything
present and stops, so a scheduler can run the stream as a periodic job; a
long-running deployment uses a processing-time trigger instead.  Progress is
kept in a checkpoint folder, so a stopped stream resumes where it left off.

Every micro-batch is handed to ``foreachBatch``.  Application reuses the
batch job's rules and storage: each micro-batch is one run whose id is its
epoch, the batch log is the commit record, so a replayed epoch is a no-op
and a redelivered batch (already logged) is skipped.  Derived results are
versioned per run next to the log:

* ``revenue_cube``: revenue per (month, category, product_name), updated
  incrementally from the rows a run adds (see ``cube_delta``) and the source
  of the streaming monthly revenue and monthly top products;
* ``buyer_totals`` and ``rfm_segments``: per-buyer totals updated
  incrementally the same way, then re-tiled over all customers per run,
  because every customer's score is relative to all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.fields import TARGETS, tuple_is_valid, typed_fields
from orderlens.functions.money import money_sum, month_label
from orderlens.operators import append, rfm
from orderlens.operators.lines import CUBE_KEYS, buyer_totals, counted_lines, revenue_cube, without_copies
from orderlens.operators.batches import batch_type_violations
from orderlens.operators.ranking import top_n_per_group
from orderlens.plans import jobs, store
from orderlens.plans.reports import REPORT_DATE
from orderlens.sources.tables import OrderTables

FEED_FILES = "insert_batches*.parquet"


def read_feed(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the insert-batch files of ``folder`` in arrival order, at most
    ``files_per_trigger`` files per micro-batch when given.

    The file source normally skips files much older than the newest one it
    has seen; here no file is too old, so a file that lands late with an
    old timestamp is still read.
    """
    reader = (
        spark.readStream.schema(schemas.INSERT_BATCHES)
        .option("maxFileAge", "36500d")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{FEED_FILES}")


def delta_lines(before: OrderTables, added: OrderTables, work: str) -> DataFrame:
    """Counted lines that appear when ``added`` is appended to ``before``.

    Accepted rows carry new keys, so the new counted lines are the added ones
    and the old ones that waited for a new order or product.  Old lines,
    orders and products are narrowed by semi-joins with the run's rows.
    Those are few, and Spark knows it because they were read from files, so
    it broadcasts them and shuffles no history.  The result is stored under
    ``work`` for the same reason.
    """
    waited = [
        before.order_items.join(keys.select(key), key, "left_semi")
        for keys, key in ((added.orders, "order_id"), (added.products, "product_id"))
    ]
    lines = store.write_back(waited[0].unionByName(waited[1]).unionByName(added.order_items), f"{work}/touched_lines")
    found = OrderTables(
        before.customers,
        before.products.unionByName(added.products).join(lines.select("product_id"), "product_id", "left_semi"),
        before.orders.unionByName(added.orders).join(lines.select("order_id"), "order_id", "left_semi"),
        lines,
    )
    return store.write_back(counted_lines(found), f"{work}/new_lines")


def cube_delta(new_lines: DataFrame) -> DataFrame:
    """Revenue cube of newly counted lines."""
    return new_lines.groupBy(F.trunc("order_date", "month").alias("_month_start"), "category", "product_name").agg(
        money_sum(F.col("amount")).alias("revenue")
    )


def buyer_delta(before: OrderTables, new_lines: DataFrame) -> DataFrame:
    """Per-buyer change from newly counted lines: customer_id,
    last_order_date, frequency (orders counted for the first time), monetary.

    An order already counted before the run (an old order whose new line is
    the only change) adds spend but not frequency; those orders are found by
    narrowing the old lines to the run's order ids first.
    """
    orders = new_lines.groupBy("order_id", "customer_id", "order_date").agg(money_sum(F.col("amount")).alias("amount"))
    touched = orders.select("order_id").distinct()
    old_lines = before.order_items.join(touched, "order_id", "left_semi")
    counted_before = (
        old_lines.join(before.products.select("product_id"), "product_id", "left_semi")
        .join(before.orders.select("order_id"), "order_id", "left_semi")
        .select("order_id")
        .distinct()
        .select("order_id", F.lit(True).alias("_seen"))
    )
    flagged = orders.join(counted_before, "order_id", "left")
    return (
        flagged.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.sum(F.when(F.col("_seen").isNull(), 1).otherwise(0)).cast("bigint").alias("frequency"),
            money_sum(F.col("amount")).alias("monetary"),
        )
    )


def merge_buyers(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Add per-buyer changes to per-buyer totals."""
    return (
        previous.unionByName(delta)
        .groupBy("customer_id")
        .agg(
            F.max("last_order_date").alias("last_order_date"),
            F.sum("frequency").cast("bigint").alias("frequency"),
            money_sum(F.col("monetary")).alias("monetary"),
        )
    )


def _run_stream(spark: SparkSession, path: str, root: str, derive=None, files_per_trigger=None) -> None:
    store.seed_tables(spark, path, root)
    superseded: list[str] = []

    def process(batch: DataFrame, epoch_id: int) -> None:
        before = store.committed_runs(spark, root)
        run_id = f"epoch-{epoch_id:012d}"
        jobs.apply_batches(spark, root, batch, run_id, derive)
        # results are kept whole per run; of those written here, only the newest two stay
        if run_id not in before:
            superseded.append(run_id)
        if derive and len(superseded) > 2:
            store.remove_derived(spark, root, superseded.pop(0))

    query = (
        read_feed(spark, path, files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_insert_batches(
    spark: SparkSession, path: str, out: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Apply the feed under ``path`` to a copy of its tables as a stream.

    Returns the batch log: batch_id, target, n_rows, accepted, n_bad_rows.
    """
    root = out or store.default_root(spark, "stream_insert_batches", path)
    _run_stream(spark, path, root, files_per_trigger=files_per_trigger)
    return store.read_log(spark, root).select(*append.OUTCOME_COLUMNS)


def _cube_stream(spark: SparkSession, path: str, root: str, files_per_trigger=None) -> DataFrame:
    store.seed_tables(spark, path, root)
    store.seed_derived(spark, root, "revenue_cube", revenue_cube(store.read_store(spark, root)))

    def derive(before: OrderTables, added: OrderTables, work: str) -> dict[str, DataFrame]:
        previous = store.read_derived(spark, root, "revenue_cube")
        cube = previous.unionByName(cube_delta(delta_lines(before, added, work))).groupBy(*CUBE_KEYS).agg(
            money_sum(F.col("revenue")).alias("revenue")
        )
        return {"revenue_cube": cube}

    _run_stream(spark, path, root, derive, files_per_trigger)
    return store.read_derived(spark, root, "revenue_cube")


def stream_monthly_revenue(
    spark: SparkSession, path: str, out: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Monthly revenue kept current while the feed streams in: month, revenue."""
    root = out or store.default_root(spark, "stream_monthly_revenue", path)
    cube = _cube_stream(spark, path, root, files_per_trigger)
    return (
        cube.groupBy("_month_start")
        .agg(money_sum(F.col("revenue")).alias("revenue"))
        .orderBy(F.col("_month_start").asc_nulls_first())
        .select(month_label(F.col("_month_start")).alias("month"), "revenue")
    )


def stream_top_products_by_month(
    spark: SparkSession, path: str, out: str | None = None, n: int = 3, files_per_trigger: int | None = None
) -> DataFrame:
    """Each month's top products kept current while the feed streams in."""
    root = out or store.default_root(spark, "stream_top_products_by_month", path)
    cube = _cube_stream(spark, path, root, files_per_trigger)
    ranked = top_n_per_group(cube, ["_month_start"], "revenue", n)
    return ranked.select(
        month_label(F.col("_month_start")).alias("month"), "category", "product_name", "revenue", "top_rnk"
    )


def stream_rfm_segments(
    spark: SparkSession,
    path: str,
    out: str | None = None,
    as_of: str = REPORT_DATE,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """RFM segments refreshed after every run that accepts rows.

    Per-buyer totals are kept incrementally (a run adds the change its newly
    counted lines bring, see ``buyer_delta``), so a run never re-joins the
    line history; the scores are then re-tiled over the customers, because
    each customer's score is relative to all others.
    """
    root = out or store.default_root(spark, "stream_rfm_segments", path)
    store.seed_tables(spark, path, root)

    def segments(buyers: DataFrame, customers: DataFrame) -> DataFrame:
        names = customers.select("customer_id", "customer_name").dropDuplicates(["customer_id"])
        totals = buyers.join(names, "customer_id").select(
            "customer_id", "customer_name", "last_order_date", "frequency", "monetary"
        )
        return rfm.rfm_segments_of(rfm.rfm_scores_of(rfm.rfm_base_of(totals, as_of)))

    start = store.read_store(spark, root)
    store.seed_derived(spark, root, "buyer_totals", buyer_totals(start, without_copies(start.order_items)))
    store.seed_derived(
        spark, root, "rfm_segments", segments(store.read_derived(spark, root, "buyer_totals"), start.customers)
    )

    def derive(before: OrderTables, added: OrderTables, work: str) -> dict[str, DataFrame]:
        previous = store.read_derived(spark, root, "buyer_totals")
        delta = buyer_delta(before, delta_lines(before, added, work))
        buyers = merge_buyers(previous, delta).checkpoint(eager=True)
        customers = before.customers.unionByName(added.customers)
        return {"buyer_totals": buyers, "rfm_segments": segments(buyers, customers)}

    _run_stream(spark, path, root, derive, files_per_trigger)
    return store.read_derived(spark, root, "rfm_segments")


def stream_batch_validation(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Validate feed tuples as they arrive.

    A redelivered (batch_id, seq) counts once.  The stream keeps
    every (batch_id, seq) it has seen in its state store, so no tuple is
    lost however late it arrives.  The state grows with the number of
    tuples and requires a disk-backed state store at scale.  Each
    micro-batch writes its valid tuples, typed, to ``out/valid/<target>``
    and its bad tuples, as delivered, with reasons to ``out/quarantine``, both under the
    epoch's own folder so a replayed epoch rewrites rather than repeats.
    Returns the quarantine: batch_id, seq, target, column_name, reason.
    """
    root = out or store.default_root(spark, "stream_batch_validation", path)
    feed = read_feed(spark, path)
    tuples = feed.dropDuplicates(["batch_id", "seq"])

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.checkpoint(eager=True)
        epoch = f"_epoch={epoch_id:012d}"
        batch_type_violations(batch, keep=["received_at", "fields"]).write.mode("overwrite").parquet(f"{root}/quarantine/{epoch}")
        for target in TARGETS:
            rows = batch.where((F.col("target") == target) & tuple_is_valid(F.col("fields"), target))
            rows.select("batch_id", "seq", "received_at", *typed_fields(F.col("fields"), target)).write.mode(
                "overwrite"
            ).parquet(f"{root}/valid/{schemas.TABLE_FILES[target]}/{epoch}")

    query = (
        tuples.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = "batch_id bigint, seq int, target string, column_name string, reason string, _epoch string"
    if not store.path_exists(spark, f"{root}/quarantine"):
        return spark.createDataFrame([], schema).drop("_epoch")
    return spark.read.schema(schema).parquet(f"{root}/quarantine").drop("_epoch")
