"""Tuples and bad tuples of the insert feed per hour, counted while it streams in.

An hour stays open until a tuple has been read that arrived two hours after its end.  Each
micro-batch stores

* ``open``: the tuples of all hours that are still open, by key, so that repeats count once,
* ``closed``: the counts of the hours that it closed,
* ``late``: its tuples of hours closed before, as delivered,
* ``clock``: the latest arrival time read so far.

The clock is written last and makes the run count, see ``orderlens.plans.store``.  Only the last
version of the open tuples is read and a stream deletes those that it has replaced, so what is
kept of the tuples grows with a few hours of the feed, not with its age.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.operators.batches import unique_tuples, violations_column
from orderlens.plans import store
from orderlens.streaming.batches import read_feed

HOURS_AFTER_END = 2
OPEN = "batch_id bigint, seq int, hour timestamp, target string, is_bad boolean, _run string"
CLOSED = "hour timestamp, target string, n_tuples bigint, n_bad bigint, _run string"
LATE = T.StructType([*schemas.INSERT_BATCHES.fields, T.StructField("_run", T.StringType())])


def _is_closed(clock) -> Column:
    """Whether ``hour`` is closed once a tuple of the time ``clock`` has been read."""
    closes = F.col("hour") + F.make_dt_interval(hours=F.lit(1 + HOURS_AFTER_END))
    return F.coalesce(closes <= F.lit(clock).cast("timestamp"), F.lit(False))


def _count(tuples: DataFrame) -> DataFrame:
    return tuples.groupBy("hour", "target").agg(
        F.count(F.lit(1)).alias("n_tuples"), F.count_if("is_bad").alias("n_bad")
    )


def _read_clock(spark: SparkSession, root: str, runs: list[str]):
    """The latest arrival time read by the finished runs, None before the first."""
    return store.read_runs(spark, f"{root}/clock", runs[-1:], "clock timestamp, _run string").agg(F.max("clock")).first()[0]


def count_arrivals(spark: SparkSession, root: str, arrivals: DataFrame, run_id: str) -> None:
    """Count new ``arrivals`` as run ``run_id``; replaying a finished run does nothing."""
    runs = store.finished_runs(spark, f"{root}/clock")
    if run_id in runs:
        return
    work = store.new_work_dir(root)
    is_bad = F.coalesce(F.size(violations_column()) > 0, F.lit(False))
    new = arrivals.select(
        *schemas.INSERT_BATCHES.names, F.date_trunc("hour", "received_at").alias("hour"), is_bad.alias("is_bad")
    )
    new = store.write_back(new, f"{work}/arrivals")
    before = _read_clock(spark, root, runs)
    clock = new.agg(F.greatest(F.max("received_at"), F.lit(before).cast("timestamp")).alias("clock"))
    clock = store.write_back(clock, f"{work}/clock")

    is_late = _is_closed(before) | F.col("hour").isNull()
    late = unique_tuples(new.where(is_late)).select(schemas.INSERT_BATCHES.names)
    late.write.mode("overwrite").parquet(f"{root}/late/_run={run_id}")
    waiting = store.read_runs(spark, f"{root}/open", runs[-1:], OPEN).drop("_run")
    waiting = unique_tuples(waiting.unionByName(new.where(~is_late).select(waiting.columns)))
    waiting = store.write_back(waiting, f"{work}/waiting")
    closes = _is_closed(clock.first()["clock"])
    _count(waiting.where(closes)).write.mode("overwrite").parquet(f"{root}/closed/_run={run_id}")
    waiting.where(~closes).write.mode("overwrite").parquet(f"{root}/open/_run={run_id}")
    clock.write.mode("overwrite").parquet(f"{root}/clock/_run={run_id}")
    store.remove(spark, work)


def read_rates(spark: SparkSession, root: str) -> DataFrame:
    """hour, target, n_tuples, n_bad of all hours so far, closed and open."""
    runs = store.finished_runs(spark, f"{root}/clock")
    closed = store.read_runs(spark, f"{root}/closed", runs, CLOSED).drop("_run")
    return closed.unionByName(_count(store.read_runs(spark, f"{root}/open", runs[-1:], OPEN)))


def read_late(spark: SparkSession, root: str) -> DataFrame:
    """Tuples that came after their hour was closed or have no arrival time, each once, with a run
    that met them (``_run``).  They are in no count, unless an earlier copy of them is: what a
    closed hour held is forgotten, so a copy delivered after that is late as well."""
    runs = store.finished_runs(spark, f"{root}/clock")
    return unique_tuples(store.read_runs(spark, f"{root}/late", runs, LATE))


def stream_feed_rates(
    spark: SparkSession, path: str, out: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Count the feed under ``path`` per clock hour of arrival and target table.

    Returns hour, target, n_tuples (distinct (batch_id, seq)) and n_bad (those of them with a
    value or field count that doesn't fit the target), for every hour with a tuple, the last ones
    included.  ``read_late`` gives the tuples that came too late to be counted.
    """
    root = out or store.default_root(spark, "stream_feed_rates", path)
    written: list[str] = []

    def process(batch: DataFrame, epoch_id: int) -> None:
        run_id = f"epoch-{epoch_id:012d}"
        if run_id not in store.finished_runs(spark, f"{root}/clock"):
            count_arrivals(spark, root, batch, run_id)
            written.append(run_id)
        if len(written) > 1:
            store.remove(spark, f"{root}/open/_run={written.pop(0)}")

    query = (
        read_feed(spark, path, files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_rates(spark, root)
