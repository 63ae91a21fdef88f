"""Batch application matches a one-batch-at-a-time reference, as a job and
as a stream, and survives reruns."""

import datetime
import os
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from builders import make_tables
from sequential import judge, judge_folder
from orderlens import schemas
from orderlens.operators import append, products, revenue, rfm
from orderlens.operators.batches import batch_type_violations
from orderlens.plans import jobs
from orderlens.sources import read_insert_batches, read_tables
from orderlens.streaming import batches as streams


def outcomes(df):
    return {r.batch_id: (r.target, r.n_rows, r.accepted, r.n_bad_rows) for r in df.collect()}


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def feed_rows():
    # Made-up batches: later batches depend on earlier ones.
    t0 = datetime.datetime(2024, 10, 1)
    at = [t0 + datetime.timedelta(hours=h) for h in range(8)]
    return [
        (1, at[0], "customers", 1, ["100", "New", None, "MP", "2024-10-01"]),
        (2, at[1], "orders", 1, ["500", "100", "2024-10-02"]),
        (3, at[2], "order_items", 1, ["900", "500", "10", "2"]),
        (4, at[3], "customers", 1, ["100", "Again", None, None, None]),
        (5, at[4], "orders", 1, ["501", "101", "2024-10-03"]),
        (6, at[5], "customers", 1, ["101", "Late", None, None, None]),
        (7, at[6], "orders", 1, ["502", "101", "2024-10-04"]),
        (7, at[6], "orders", 2, ["503", "101", "2024-10-04"]),
        (7, at[6], "orders", 2, ["503", "101", "2024-10-04"]),
        (8, at[7], "orders", 1, ["504", "1", "2024-10-05"]),
        (8, at[7], "orders", 2, ["504", "1", "2024-10-06"]),
    ]


def test_dependent_batches_against_sequential_reference(spark):
    t = make_tables(
        spark, [(1, "Old", None, None, None)], [(10, "P", "C", 5)], [(400, 1, "2024-01-01")], [(1, 400, 10, 1)]
    )
    schema = "batch_id long, received_at timestamp, target string, seq int, fields array<string>"
    feed = spark.createDataFrame(feed_rows(), schema)
    expected = judge(
        {"customers": {1}, "products": {10}, "orders": {400}, "order_items": {1}},
        pd.DataFrame(feed_rows(), columns=["batch_id", "received_at", "target", "seq", "fields"]),
    )
    got = outcomes(append.batch_outcomes(t, feed))
    assert got == expected
    assert [b for b, v in sorted(got.items()) if v[2]] == [1, 2, 3, 6, 7]


def test_repeated_key_of_unfit_tuple_counts(spark):
    # Made-up batch: two tuples share key 7, and one of them has another unfit field.
    t = make_tables(spark, [], [(10, "P", "C", 5)], [(400, 1, "2024-01-01")], [])
    at = datetime.datetime(2024, 10, 1)
    feed = [(1, at, "order_items", 1, ["7", "400", "10", "two"]), (1, at, "order_items", 2, ["7", "400", "10", "2"])]
    schema = "batch_id long, received_at timestamp, target string, seq int, fields array<string>"
    assert outcomes(append.batch_outcomes(t, spark.createDataFrame(feed, schema))) == {1: ("order_items", 2, False, 2)}


def test_tuples_after_their_batch_are_kept_apart(spark, scratch):
    from orderlens.plans import store

    # Made-up feed: the second delivery repeats a tuple of batch 1 and adds another to it.
    t = make_tables(spark, [(1, "Old", None, None, None)], [(10, "P", "C", 5)], [(400, 1, "2024-01-01")], [])
    land_tables(t, f"{scratch}/tables")
    root = f"{scratch}/out"
    store.seed_tables(spark, f"{scratch}/tables", root)
    at = datetime.datetime(2024, 10, 1)
    first = (1, at, "customers", 1, ["2", "New", None, None, None])
    second = (1, at, "customers", 2, ["3", "Late", None, None, None])
    schema = "batch_id long, received_at timestamp, target string, seq int, fields array<string>"
    for run, feed in (("a", [first]), ("b", [first, second]), ("c", [first, second])):
        jobs.apply_batches(spark, root, spark.createDataFrame(feed, schema), run)
    assert outcomes(store.read_log(spark, root).drop("_run")) == {1: ("customers", 1, True, 0)}
    assert [(r.batch_id, r.seq, r.fields, r._run) for r in store.read_late_tuples(spark, root).collect()] == [
        (1, 2, ["3", "Late", None, None, None], "b")
    ]


def test_real_feed_matches_sequential_reference(spark, small_dir):
    expected = judge_folder(small_dir)
    got = outcomes(append.batch_outcomes(read_tables(spark, small_dir), read_insert_batches(spark, small_dir)))
    assert got == expected


def test_append_job_applies_once_and_resumes(spark, small_dir, scratch):
    expected = judge_folder(small_dir)
    assert outcomes(jobs.append_insert_batches(spark, small_dir, scratch)) == expected
    assert outcomes(jobs.append_insert_batches(spark, small_dir, scratch)) == expected
    from orderlens.plans import store

    stored = store.read_store(spark, scratch)
    applied = append.applied_tables(read_tables(spark, small_dir), read_insert_batches(spark, small_dir))
    for name in ("customers", "orders", "order_items"):
        assert rows(stored.table(name)) == rows(applied.table(name))


def test_streams_equal_batch_results(spark, small_dir, scratch):
    t = read_tables(spark, small_dir)
    feed = read_insert_batches(spark, small_dir)
    applied = append.applied_tables(t, feed)
    expected = judge_folder(small_dir)
    assert outcomes(streams.stream_insert_batches(spark, small_dir, f"{scratch}/apply")) == expected
    checks = [
        (streams.stream_monthly_revenue, revenue.monthly_revenue(applied)),
        (streams.stream_top_products_by_month, products.top_products_by_month(applied)),
        (streams.stream_rfm_segments, rfm.rfm_segments(applied, "2025-01-01")),
        (streams.stream_batch_validation, batch_type_violations(feed)),
    ]
    for i, (job, want) in enumerate(checks):
        out = f"{scratch}/s{i}"
        assert rows(job(spark, small_dir, out)) == rows(want), job.__name__
        assert rows(job(spark, small_dir, out)) == rows(want), job.__name__ + " rerun"


def split_feed(spark, source, folder, parts=4):
    """Copy the tables of ``source`` and its feed, split into ``parts`` files
    in arrival order, into ``folder``; file modification times follow the
    arrival order so the stream picks them up in that order."""
    import time

    import pyarrow.parquet as pq

    for name in ("customers", "products", "order_headers", "order_items"):
        pq.write_table(pq.read_table(f"{source}/{name}.parquet"), f"{folder}/{name}.parquet")
    feed = pq.read_table(f"{source}/insert_batches.parquet").to_pandas()
    order = feed.groupby("batch_id").received_at.min().sort_values(kind="stable")
    batch_ids = list(order.index)
    size = -(-len(batch_ids) // parts)
    for i in range(parts):
        chunk = feed[feed.batch_id.isin(batch_ids[i * size : (i + 1) * size])]
        path = f"{folder}/insert_batches-{i:03d}.parquet"
        chunk.to_parquet(path, index=False)
        stamp = time.time() - 1000 + i * 10
        os.utime(path, (stamp, stamp))


def test_streams_over_several_runs(spark, small_dir, scratch):
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    split_feed(spark, small_dir, folder)
    t = read_tables(spark, folder)
    feed = spark.read.parquet(f"{folder}/insert_batches-*.parquet")
    applied = append.applied_tables(t, feed)
    got = outcomes(streams.stream_insert_batches(spark, folder, f"{scratch}/apply", files_per_trigger=1))
    assert got == outcomes(append.batch_outcomes(t, feed))
    log = spark.read.parquet(f"{scratch}/apply/batch_log").select("_run").distinct().count()
    assert log > 1
    assert rows(streams.stream_monthly_revenue(spark, folder, f"{scratch}/rev", files_per_trigger=1)) == rows(
        revenue.monthly_revenue(applied)
    )
    assert rows(streams.stream_rfm_segments(spark, folder, f"{scratch}/rfm", files_per_trigger=1)) == rows(
        rfm.rfm_segments(applied, "2025-01-01")
    )


def test_validation_stream_resumes_without_repeats(spark, scratch):
    import datetime as dt

    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = f"{scratch}/feed"
    os.makedirs(folder)
    at = dt.datetime(2024, 10, 1, 12, 0, 0)
    # Made-up feed: batch 1 arrives in the first file, and the second file
    # redelivers one of its tuples next to a new batch.
    first = [
        (1, at, "order_items", 1, ["10", "20", "30", "2"]),
        (1, at, "order_items", 2, ["11", "20", "30", "two"]),
    ]
    second = [
        (1, at, "order_items", 2, ["11", "20", "30", "two"]),
        (2, at + dt.timedelta(hours=1), "customers", 1, ["5", "Ann", None, None, "2024-02-30"]),
    ]
    columns = ["batch_id", "received_at", "target", "seq", "fields"]

    schema = pa.schema(
        [
            ("batch_id", pa.int64()),
            ("received_at", pa.timestamp("us")),
            ("target", pa.string()),
            ("seq", pa.int32()),
            ("fields", pa.list_(pa.string())),
        ]
    )

    def land(rows, name):
        table = pa.Table.from_pandas(pd.DataFrame(rows, columns=columns), schema=schema, preserve_index=False)
        pq.write_table(table, f"{folder}/{name}")

    out = f"{scratch}/validation"
    land(first, "insert_batches-001.parquet")
    after_first = rows(streams.stream_batch_validation(spark, folder, out))
    assert after_first == Counter({(1, 2, "order_items", "quantity", "unparsable"): 1})
    land(second, "insert_batches-002.parquet")
    after_second = rows(streams.stream_batch_validation(spark, folder, out))
    assert after_second == Counter(
        {
            (1, 2, "order_items", "quantity", "unparsable"): 1,
            (2, 1, "customers", "signup_date", "unparsable"): 1,
        }
    )
    kept = spark.read.parquet(f"{out}/quarantine").where("batch_id = 1").first()
    assert (kept.fields, kept.received_at) == (["11", "20", "30", "two"], at)
    valid = spark.read.parquet(f"{out}/valid/order_items")
    assert [tuple(r) for r in valid.select("batch_id", "seq", "quantity").collect()] == [(1, 1, 2)]
    # A tuple that arrives a month behind the newest one is still validated.
    land([(3, at - dt.timedelta(days=30), "orders", 1, ["7", "5", "31/10/2024"])], "insert_batches-003.parquet")
    after_late = rows(streams.stream_batch_validation(spark, folder, out))
    assert after_late[(3, 1, "orders", "order_date", "unparsable")] == 1
    assert sum(after_late.values()) == 3


def test_apply_stream_restarts_between_files(spark, small_dir, scratch):
    import shutil
    import time

    folder = f"{scratch}/tables"
    os.makedirs(folder)
    os.makedirs(f"{scratch}/parts")
    split_feed(spark, small_dir, f"{scratch}/parts", parts=2)
    for name in ("customers", "products", "order_headers", "order_items"):
        shutil.copy(f"{scratch}/parts/{name}.parquet", f"{folder}/{name}.parquet")
    out = f"{scratch}/apply"
    shutil.copy(f"{scratch}/parts/insert_batches-000.parquet", f"{folder}/insert_batches-000.parquet")
    streams.stream_insert_batches(spark, folder, out)
    time.sleep(1)
    shutil.copy(f"{scratch}/parts/insert_batches-001.parquet", f"{folder}/insert_batches-001.parquet")
    got = outcomes(streams.stream_insert_batches(spark, folder, out))
    t = read_tables(spark, folder)
    feed = spark.read.parquet(f"{folder}/insert_batches-*.parquet")
    assert got == outcomes(append.batch_outcomes(t, feed))
    from orderlens.plans import store

    stored = store.read_store(spark, out)
    applied = append.applied_tables(t, feed)
    for name in ("customers", "orders", "order_items"):
        assert rows(stored.table(name)) == rows(applied.table(name))


def test_old_feed_file_landing_late_is_read(spark, scratch):
    import datetime as dt
    import shutil
    import time

    folder = f"{scratch}/feed"
    os.makedirs(folder)
    at = dt.datetime(2024, 10, 1, 12, 0, 0)
    # Made-up feed files; the second lands later but carries an old timestamp.
    schema = "batch_id long, received_at timestamp, target string, seq int, fields array<string>"
    first = spark.createDataFrame([(1, at, "order_items", 1, ["1", "2", "3", "x"])], schema)
    second = spark.createDataFrame([(2, at, "order_items", 1, ["4", "5", "6", "y"])], schema)

    def land(df, name, age_days):
        tmp = f"{scratch}/tmp-{name}"
        df.coalesce(1).write.parquet(tmp)
        part = next(p for p in os.listdir(tmp) if p.endswith(".parquet"))
        path = f"{folder}/{name}"
        shutil.copy(f"{tmp}/{part}", path)
        stamp = time.time() - age_days * 86400
        os.utime(path, (stamp, stamp))

    out = f"{scratch}/validation"
    land(first, "insert_batches-001.parquet", 0)
    assert streams.stream_batch_validation(spark, folder, out).count() == 1
    land(second, "insert_batches-002.parquet", 30)
    assert streams.stream_batch_validation(spark, folder, out).count() == 2


def land_tables(t, folder):
    """Store a bundle as a folder of exported tables."""
    for name, file in schemas.TABLE_FILES.items():
        t.table(name).write.parquet(f"{folder}/{file}.parquet")


def test_run_without_its_marker_is_redone(spark, small_dir, scratch):
    """A stop between the files of the batch log and its marker loses and repeats nothing."""
    from orderlens.plans import store

    want = rows(streams.stream_monthly_revenue(spark, small_dir, scratch))
    log = outcomes(store.read_log(spark, scratch).drop("_run"))
    run = store.committed_runs(spark, scratch)[-1]
    os.remove(f"{scratch}/batch_log/_run={run}/_SUCCESS")
    epoch = max(int(name) for name in os.listdir(f"{scratch}/_checkpoint/commits") if name.isdigit())
    for name in (str(epoch), f".{epoch}.crc"):
        os.remove(f"{scratch}/_checkpoint/commits/{name}")
    assert store.read_log(spark, scratch).count() == 0
    assert rows(streams.stream_monthly_revenue(spark, small_dir, scratch)) == want
    assert outcomes(store.read_log(spark, scratch).drop("_run")) == log == judge_folder(small_dir)


def test_half_written_setup_is_redone(spark, small_dir, scratch):
    os.makedirs(f"{scratch}/_source")
    os.makedirs(f"{scratch}/batch_log/_run=job-0")
    os.makedirs(f"{scratch}/tables/orders/_run=job-0")
    assert outcomes(jobs.append_insert_batches(spark, small_dir, scratch)) == judge_folder(small_dir)


def test_small_runs_are_sent_to_the_history(spark, small_dir, scratch):
    """Neither the lookup of a run's keys nor the search for waiting lines shuffles the tables."""
    from orderlens.plans import store

    t = read_tables(spark, small_dir)
    added = store.write_back(t.orders.limit(20), f"{scratch}/orders")
    asked = append.StoredKeys(t, lambda df: store.write_back(df, f"{scratch}/asked")).present(
        added.select(F.lit("order_items").alias("table"), F.col("order_id").alias("key"))
    )
    for df in (asked, t.order_items.join(added.select("order_id"), "order_id", "left_semi")):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
