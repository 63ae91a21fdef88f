"""Release insert batches once every tuple that their sender declared has arrived.

Two feeds are read as one stream: the tuples, and the manifests that declare how many tuples a
batch has.  Spark's keyed state drops what was delivered before.  Each micro-batch then stores

* ``arrived``: its new tuples and manifests,
* ``released``: the tuples of all batches that are complete now and were not, with those that
  waited since earlier runs, and new tuples of batches released before,
* ``ledger``: one row per batch it touched, with what it adds to that batch's counts.

The ledger is written last and makes the run count, see ``orderlens.plans.store``.  Nothing
stored is ever rewritten, so a stop at any point costs one micro-batch at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.plans import store
from orderlens.streaming.batches import read_feed

MANIFEST_FILES = "batch_manifests*.parquet"
RUN = T.StructField("_run", T.StringType())
ARRIVED = T.StructType([*schemas.INSERT_BATCHES.fields, T.StructField("n_tuples", T.IntegerType()), RUN])
RELEASED = T.StructType([*schemas.INSERT_BATCHES.fields, RUN])
LEDGER = "batch_id bigint, n_declared int, n_received bigint, _run string"


def read_manifests(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the manifest files of ``folder``, however old they are."""
    reader = spark.readStream.schema(schemas.BATCH_MANIFESTS).option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{MANIFEST_FILES}")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """batch_id, n_declared (NULL without a manifest), n_received of every batch seen so far."""
    entries = store.read_runs(spark, f"{root}/ledger", store.finished_runs(spark, f"{root}/ledger"), LEDGER)
    return _totals(entries)


def read_released(spark: SparkSession, root: str) -> DataFrame:
    """All released tuples, each once, with the run that released them (``_run``)."""
    return store.read_runs(spark, f"{root}/released", store.finished_runs(spark, f"{root}/ledger"), RELEASED)


def _totals(entries: DataFrame) -> DataFrame:
    return entries.groupBy("batch_id").agg(
        F.max("n_declared").alias("n_declared"), F.coalesce(F.sum("n_received"), F.lit(0)).alias("n_received")
    )


def _is_complete() -> F.Column:
    return F.coalesce(F.col("n_received") >= F.col("n_declared"), F.lit(False))


def release_complete(spark: SparkSession, root: str, arrivals: DataFrame, run_id: str) -> None:
    """Store new ``arrivals`` as run ``run_id`` and release what has become complete.

    Replaying a finished run does nothing; replaying an unfinished one replaces its output.
    """
    runs = store.finished_runs(spark, f"{root}/ledger")
    if run_id in runs:
        return
    new = store.write_back(arrivals.select(ARRIVED.names[:-1]), f"{root}/arrived/_run={run_id}")
    changes = new.groupBy("batch_id").agg(F.max("n_tuples").alias("n_declared"), F.count("seq").alias("n_received"))
    work = store.new_work_dir(root)
    changes = store.write_back(changes, f"{work}/changes")

    # few batches change in a run, so their ids are sent to the ledger and to the waiting tuples
    touched = changes.select("batch_id")
    before = read_ledger(spark, root).join(touched, "batch_id", "left_semi")
    ready = _totals(before.unionByName(changes)).where(_is_complete()).select("batch_id")
    opened = store.write_back(ready.join(before.where(_is_complete()), "batch_id", "left_anti"), f"{work}/opened")
    ready = store.write_back(ready, f"{work}/ready")
    waited = store.read_runs(spark, f"{root}/arrived", runs, ARRIVED).join(opened, "batch_id", "left_semi")
    released = new.join(ready, "batch_id", "left_semi").unionByName(waited.drop("_run"))
    tuples = released.where(F.col("seq").isNotNull()).select(schemas.INSERT_BATCHES.names)
    tuples.write.mode("overwrite").parquet(f"{root}/released/_run={run_id}")
    changes.write.mode("overwrite").parquet(f"{root}/ledger/_run={run_id}")
    store.remove(spark, work)


def stream_complete_batches(
    spark: SparkSession, path: str, out: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Release complete batches of the feed under ``path`` and tell which ones are still waiting.

    A batch is complete once it has a manifest and at least as many distinct tuples as that
    declares; then all its tuples are released, later ones too.  Tuples and manifests may arrive
    in any order and any number of times.  Returns one row per batch seen in either feed:
    batch_id, n_declared (NULL without a manifest), n_received, and status: 'undeclared',
    'incomplete' or 'complete'.  ``read_released`` gives the released tuples.

    The state keeps every (batch_id, seq), as a tuple may be delivered again at any time; use a
    disk-backed state store for large feeds.
    """
    root = out or store.default_root(spark, "stream_complete_batches", path)
    tuples = read_feed(spark, path, files_per_trigger).withColumn("n_tuples", F.lit(None).cast("int"))
    manifests = read_manifests(spark, path, files_per_trigger).select(
        "batch_id",
        "received_at",
        F.lit(None).cast("string").alias("target"),
        F.lit(None).cast("int").alias("seq"),
        F.lit(None).cast("array<string>").alias("fields"),
        "n_tuples",
    )
    # a manifest has no seq, so its repeats are those of the key (batch_id, NULL)
    arrivals = tuples.unionByName(manifests).dropDuplicates(["batch_id", "seq"])
    query = (
        arrivals.writeStream.foreachBatch(
            lambda batch, epoch_id: release_complete(spark, root, batch, f"epoch-{epoch_id:012d}")
        )
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    status = (
        F.when(F.col("n_declared").isNull(), "undeclared").when(_is_complete(), "complete").otherwise("incomplete")
    )
    return read_ledger(spark, root).select("batch_id", "n_declared", "n_received", status.alias("status"))
