"""Batches are released once, and only when complete, however their tuples arrive."""

import datetime
import os
import random
from collections import Counter

import pytest
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.plans import store
from orderlens.streaming import complete

AT = datetime.datetime(2024, 10, 1, 12)
# Made-up feed: batch 1 is complete, 2 lacks a tuple, 3 has no manifest, 4 never sent a tuple,
# and 5 declares one tuple too few.
TUPLES = [(b, AT, "customers", seq, [str(seq), None]) for b, n in ((1, 3), (2, 1), (3, 2), (5, 3)) for seq in range(1, n + 1)]
MANIFESTS = [(1, AT, 3), (2, AT, 2), (4, AT, 1), (5, AT, 2)]
WANT = {1: (3, 3, "complete"), 2: (2, 1, "incomplete"), 3: (None, 2, "undeclared"), 4: (1, 0, "incomplete"), 5: (2, 3, "complete")}


def land(spark, folder, name, rows, schema):
    """Put rows into a feed folder as one file, as a sender would."""
    staged = f"{folder}-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    part = next(p for p in os.listdir(staged) if p.endswith(".parquet"))
    os.rename(f"{staged}/{part}", f"{folder}/{name}.parquet")


def released(spark, root):
    return Counter((r.batch_id, r.seq, tuple(r.fields)) for r in complete.read_released(spark, root).collect())


@pytest.mark.parametrize("seed", [0, 1])
def test_any_order_split_and_stop(spark, scratch, seed):
    """Deliveries are shuffled, repeated and split over files, with a restart after each."""
    folder, root = f"{scratch}/feed", f"{scratch}/out"
    os.makedirs(folder)
    draw = random.Random(seed)
    deliveries = [(row, True) for row in TUPLES + draw.sample(TUPLES, 4)] + [(row, False) for row in MANIFESTS + MANIFESTS[:2]]
    draw.shuffle(deliveries)
    seen = set()
    for i in range(0, len(deliveries), 7):
        part = deliveries[i : i + 7]
        for is_tuple, name, schema in ((True, "insert_batches", schemas.INSERT_BATCHES), (False, "batch_manifests", schemas.BATCH_MANIFESTS)):
            land(spark, folder, f"{name}-{i:03d}", [row for row, kind in part if kind == is_tuple], schema)
        seen |= {(row[0], row[3] if kind else None) for row, kind in part}
        got = {r.batch_id: (r.n_declared, r.n_received, r.status) for r in complete.stream_complete_batches(spark, folder, root).collect()}
        ready = {b for b, (_, _, status) in got.items() if status == "complete"}
        assert released(spark, root) == Counter((b, s, tuple(f)) for b, _, _, s, f in TUPLES if b in ready and (b, s) in seen)
    assert got == WANT


def test_stop_before_the_ledger_repeats_nothing(spark, scratch):
    types = T.StructType(complete.ARRIVED.fields[:-1])
    first = spark.createDataFrame([(*TUPLES[0], None), (*TUPLES[1], None)], types)
    second = spark.createDataFrame([(*TUPLES[2], None), (1, AT, None, None, None, 3)], types)
    complete.release_complete(spark, scratch, first, "a")
    for _ in range(2):
        complete.release_complete(spark, scratch, second, "b")
        os.remove(f"{scratch}/ledger/_run=b/_SUCCESS")
        assert released(spark, scratch) == Counter()
    complete.release_complete(spark, scratch, second, "b")
    complete.release_complete(spark, scratch, second, "b")
    assert released(spark, scratch) == Counter((b, s, tuple(f)) for b, _, _, s, f in TUPLES[:3])
    assert store.finished_runs(spark, f"{scratch}/ledger") == ["a", "b"]
