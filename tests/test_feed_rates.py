"""Hourly counts of the feed: whatever comes in time is counted once, the rest is kept as late."""

import datetime
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators.batches import batch_type_violations
from orderlens.sources.tables import read_insert_batches
from orderlens.streaming import rates


def at(hour, minute=0):
    return datetime.datetime(2024, 10, 1, hour, minute)


def tuples(spark, rows):
    return spark.createDataFrame([(b, t, "customers", s, f) for b, t, s, f in rows], schemas.INSERT_BATCHES)


GOOD, BAD = ["1", "Ada", None, None, None], ["x", "Ada", None, None, "never"]


def counts(spark, root):
    rows = rates.read_rates(spark, root).collect()
    assert len(rows) == len({(r.hour, r.target) for r in rows})
    return {r.hour.hour: (r.n_tuples, r.n_bad) for r in rows}


def test_hours_close_two_hours_after_their_end(spark, scratch):
    """Made-up deliveries, worked out by hand."""
    rates.count_arrivals(spark, scratch, tuples(spark, [(1, at(8, 59), 1, GOOD), (1, at(8, 59), 2, BAD), (1, at(8, 59), 2, BAD)]), "a")
    rates.count_arrivals(spark, scratch, tuples(spark, [(2, at(10, 59), 1, GOOD), (1, at(8, 59), 1, GOOD)]), "b")
    rates.count_arrivals(spark, scratch, tuples(spark, [(3, at(8, 0), 1, GOOD), (4, at(11), 1, BAD)]), "c")
    assert counts(spark, scratch) == {8: (3, 1), 10: (1, 0), 11: (1, 1)}
    for _ in range(2):
        rates.count_arrivals(spark, scratch, tuples(spark, [(5, at(8, 30), 1, GOOD), (5, at(9), 2, GOOD)]), "d")
    assert counts(spark, scratch) == {8: (3, 1), 9: (1, 0), 10: (1, 0), 11: (1, 1)}
    assert [(r.batch_id, r.seq) for r in rates.read_late(spark, scratch).collect()] == [(5, 1)]
    os.remove(f"{scratch}/clock/_run=d/_SUCCESS")
    assert counts(spark, scratch) == {8: (3, 1), 10: (1, 0), 11: (1, 1)}
    rates.count_arrivals(spark, scratch, tuples(spark, []), "e")
    assert counts(spark, scratch) == {8: (3, 1), 10: (1, 0), 11: (1, 1)}


def expected(feed):
    bad = {(r.batch_id, r.seq) for r in batch_type_violations(feed).collect()}
    out = Counter()
    for key, target, hour in {((r.batch_id, r.seq), r.target, r.received_at.replace(minute=0, second=0, microsecond=0)) for r in feed.collect()}:
        out[hour, target, "all"] += 1
        out[hour, target, "bad"] += key in bad
    return out


@pytest.mark.parametrize("shuffled", [False, True])
def test_restarts_lose_nothing(spark, small_dir, scratch, shuffled):
    """The feed arrives in eight files, with a restart after each second one."""
    feed = read_insert_batches(spark, small_dir)
    rows = sorted(feed.collect(), key=lambda r: (r.received_at, r.batch_id, r.seq))
    if shuffled:
        random.Random(1).shuffle(rows)
    size = -(-len(rows) // 8)
    folder, root = f"{scratch}/feed", f"{scratch}/out"
    os.makedirs(folder)
    for i in range(8):
        staged = f"{scratch}/staged-{i}"
        spark.createDataFrame(rows[i * size : (i + 1) * size], schemas.INSERT_BATCHES).coalesce(1).write.parquet(staged)
        part = next(p for p in os.listdir(staged) if p.endswith(".parquet"))
        os.rename(f"{staged}/{part}", f"{folder}/insert_batches-{i}.parquet")
        if i % 2:
            got = rates.stream_feed_rates(spark, folder, root, files_per_trigger=1)
    late = rates.read_late(spark, root)
    want = expected(feed)
    if shuffled:
        total = feed.select("batch_id", "seq").distinct().count()
        counted = got.agg(F.sum("n_tuples")).first()[0]
        assert late.count() > 0 and counted <= total <= counted + late.count()
        return
    assert late.isEmpty()
    found = Counter()
    for r in got.collect():
        found[r.hour, r.target, "all"] += r.n_tuples
        found[r.hour, r.target, "bad"] += r.n_bad
    assert found == want
    assert len([run for run in os.listdir(f"{root}/open") if run.startswith("_run=")]) < 8
