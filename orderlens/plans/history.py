"""Names and addresses of customers with the time they were valid.

The history is a stored table.  Its first run holds one open period per row of the customers
table.  Each later run stores the statements it brings (customer tuples of insert batches) and
the whole, newly derived history of the customers they name; the reader takes each customer's
newest version.  So a statement that arrives late still lands where it belongs, and the rows of
all other customers stay as they are.  Periods are written last and make a run count, see
``orderlens.plans.store``.  One job at a time may write to a history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.batches import parse_customer_batches
from orderlens.plans import store
from orderlens.sources.tables import read_insert_batches, read_table

DETAILS = ["customer_name", "city", "state"]
_CUSTOMER = "customer_id bigint, customer_name string, city string, state string"
STATEMENTS = f"{_CUSTOMER}, received_at timestamp, batch_id bigint, seq int, _run string"
PERIODS = f"{_CUSTOMER}, valid_from timestamp, valid_to timestamp, _run string"


def periods_of(statements: DataFrame) -> DataFrame:
    """The periods that ``statements`` make of each customer's details.

    Reads customer_id, the details, received_at (NULL for what was known from the start),
    batch_id and seq.  Of several statements at one time, the last by batch_id, then seq, counts.
    A statement that changes nothing opens no period; NULL equals NULL.
    """
    told = statements.groupBy("customer_id", "received_at").agg(
        F.max_by(F.struct(*DETAILS), F.struct("batch_id", "seq")).alias("_now")
    )
    in_time = Window.partitionBy("customer_id").orderBy(F.col("received_at").asc_nulls_first())
    opened = told.withColumn("_before", F.lag("_now").over(in_time)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    return opened.select(
        "customer_id",
        *[F.col(f"_now.{name}").alias(name) for name in DETAILS],
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_time).alias("valid_to"),
    )


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All periods of the history stored under ``root``."""
    folder = f"{root}/periods"
    versions = store.read_runs(spark, folder, store.finished_runs(spark, folder), PERIODS)
    newest = F.max("_run").over(Window.partitionBy("customer_id"))
    return versions.withColumn("_newest", newest).where("_run = _newest").drop("_run", "_newest")


def _run_id(number: int) -> str:
    return f"{number:012d}"


def start_history(spark: SparkSession, root: str, customers: DataFrame) -> None:
    """Open the first period of every customer, once."""
    path = f"{root}/periods/_run={_run_id(0)}"
    if not store.is_complete(spark, path):
        always = F.lit(None).cast("timestamp")
        rows = customers.dropDuplicates(["customer_id"]).select(
            "customer_id", *DETAILS, always.alias("valid_from"), always.alias("valid_to")
        )
        rows.write.mode("overwrite").parquet(path)


def extend_history(spark: SparkSession, root: str, batches: DataFrame) -> None:
    """Close and open periods by the valid customer tuples of ``batches``.

    Tuples known from earlier runs are skipped, so a rerun changes nothing.  Those without a
    customer_id name nobody, and those without an arrival time have no place: both are left out.
    """
    runs = store.finished_runs(spark, f"{root}/periods")
    run = _run_id(int(runs[-1]) + 1)
    known = store.read_runs(spark, f"{root}/statements", runs[1:], STATEMENTS).drop("_run")
    told = parse_customer_batches(batches).where("valid and customer_id is not null and received_at is not null")
    told = told.join(known.select("batch_id", "seq"), ["batch_id", "seq"], "left_anti").select(known.columns)
    told = store.write_back(told, f"{root}/statements/_run={run}")
    if told.isEmpty():
        return
    first = store.read_runs(spark, f"{root}/periods", runs[:1], PERIODS).select(
        "customer_id",
        *DETAILS,
        F.col("valid_from").alias("received_at"),
        F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(None).cast("int").alias("seq"),
    )
    # a run names few customers, which Spark knows from their file: it sends them to the stored rows
    earlier = first.unionByName(known).join(told.select("customer_id"), "customer_id", "left_semi")
    periods_of(earlier.unionByName(told)).write.mode("overwrite").parquet(f"{root}/periods/_run={run}")


def customer_history(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Bring the stored history up to date with the insert batches under ``path``.

    A valid customer tuple states its customer's name, city and state from its arrival on, even
    if its batch was refused.  Returns one row per period: customer_id, customer_name, city,
    state, valid_from (NULL for what the customers table held at the start), valid_to (NULL
    while current).
    """
    root = out or store.default_root(spark, "customer_history", path)
    start_history(spark, root, read_table(spark, path, "customers"))
    extend_history(spark, root, read_insert_batches(spark, path))
    return read_history(spark, root)
