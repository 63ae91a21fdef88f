"""Ranking operators: top-n per group, exact tiles at scale, approximate tiles.

``NTILE(k) OVER (ORDER BY ...)`` with no partition is planned by Spark as one
task holding every row.  ``global_ntile`` computes the same tiles with the
work spread over range partitions:

1. Range-partition the rows on the full, tie-free ordering and sort within
   each range.  Because the tie-breaker is part of the range key, a value
   shared by a third of all rows still spreads over many ranges.
2. Tag each row with ``monotonically_increasing_id`` (range id in the upper
   bits, position within the range in the lower 33 bits) and write the rows
   as Parquet to the session's checkpoint folder.  Range bounds come from
   sampling, so the counting and the numbering below must read one frozen
   copy; a copy in the shared folder also survives the loss of an executor.
3. Count rows per range.  The counts table has one row per range (plus one
   per group boundary when tiling within groups), so it is small by
   construction; prefix sums over it give each range's offset.
4. A row's 1-based position is its range offset plus its index in the range,
   and its tile follows from the position and the group size.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1
#: Has Spark delete a query's shuffle files as soon as the query ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tile_of_position(position: Column, n: Column, k: int) -> Column:
    """Tile (1..k) of 1-based ``position`` among ``n`` rows split into ``k``.

    The first ``n mod k`` tiles hold ``ceil(n / k)`` rows and the rest
    ``floor(n / k)``; with ``n < k`` the tiles are 1..n.
    """
    q = F.floor(n / k)
    r = n % k
    cut = r * (q + 1)
    big_tiles = F.floor((position - 1) / (q + 1)) + 1
    small_tiles = r + F.floor((position - cut - 1) / F.when(q > 0, q)) + 1
    return F.when(position <= cut, big_tiles).otherwise(small_tiles).cast("int")


def checkpoint_dir_of(df: DataFrame) -> str:
    """The session's reliable checkpoint folder; raise when none is set."""
    directory = df.sparkSession.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "Exact tiling freezes its range-sorted input with a reliable checkpoint; "
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder."
        )
    return directory


def _write_copy(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` as written to a new folder under the checkpoint folder, and that folder.

    The columns are compressed, and the shuffle files of the write are deleted with it."""
    spark = df.sparkSession
    path = f"{checkpoint_dir_of(df)}/frozen-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path), path


def frozen(df: DataFrame) -> DataFrame:
    """``df`` computed once, for all that reads it later."""
    return _write_copy(df)[0]


def global_ntiles(
    df: DataFrame, k: int, orders: Mapping[str, Sequence[Column]], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add one ``global_ntile`` column for each name and order.

    Each tiling writes a copy of the rows, which the next one reads.  Copies that
    have been read are deleted, so two at most take up disk at a time."""
    # Range partitioning samples its input before the real pass; freeze the
    # input once so it is not computed twice.
    df, read = _write_copy(df)
    for name, order in orders.items():
        df, path = _tiled(df, k, order, name, partition_by)
        folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(read)
        folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        read = path
    return df


def global_ntile(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    name: str,
    partition_by: Sequence[str] = (),
    num_ranges: int | None = None,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Add column ``name`` = ``NTILE(k) OVER (PARTITION BY partition_by ORDER BY order)``.

    ``order`` must be a total order (end it with a unique key), which makes
    the result deterministic.  Runs eagerly: it freezes the sorted input.
    """
    return _tiled(df, k, order, name, partition_by, num_ranges, max_broadcast_rows)[0]


def _tiled(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    name: str,
    partition_by: Sequence[str] = (),
    num_ranges: int | None = None,
    max_broadcast_rows: int = 1_000_000,
) -> tuple[DataFrame, str]:
    """``global_ntile``, and the folder of the copy that it reads."""
    spark = df.sparkSession
    if num_ranges is None:
        setting = spark.conf.get("spark.sql.shuffle.partitions")
        num_ranges = int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    ranged, path = _write_copy(
        df.repartitionByRange(num_ranges, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright(F.col("_rid"), _INDEX_BITS))
        .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit(_INDEX_MASK)))
        .drop("_rid")
    )
    group = list(partition_by)
    counts = ranged.groupBy(*group, "_range").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group,
        "_range",
        "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*group)).alias("_n"),
    )
    if not group:
        # One row per range: bounded by num_ranges, safe to broadcast.
        offsets = F.broadcast(offsets)
    else:
        # At most one row per range plus one per group; broadcast it only
        # when its measured row count is small, else join by shuffle.
        offsets = frozen(offsets)
        if offsets.count() <= max_broadcast_rows:
            offsets = F.broadcast(offsets)
    joined = ranged.join(offsets, [*group, "_range"])
    position = F.col("_offset") + F.col("_idx") - F.col("_first") + 1
    return joined.withColumn(name, tile_of_position(position, F.col("_n"), k)).drop(
        "_range", "_idx", "_first", "_offset", "_n"
    ), path


def window_ntile(
    df: DataFrame, k: int, order: Sequence[Column], name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """The same tiles through Spark's own ``ntile`` window.

    Lazy, but without ``partition_by`` every row goes through one task: use
    it only for inputs known to be small.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn(name, F.ntile(k).over(w))


def top_n_per_group(df: DataFrame, group: Sequence[str], metric: str, n: int, name: str = "top_rnk") -> DataFrame:
    """Keep rows whose dense rank of ``metric`` (descending, NULL last) within
    ``group`` is at most ``n``; ties share a rank, so a group may keep more
    than ``n`` rows.

    Spark plans the rank filter as a partial ``WindowGroupLimit`` before the
    shuffle, so only candidate rows move; with an empty ``group`` the single
    final task sees at most the top ranks of each partition.
    """
    order = F.col(metric).desc_nulls_last()
    w = Window.partitionBy(*group).orderBy(order) if group else Window.orderBy(order)
    return df.withColumn(name, F.dense_rank().over(w)).where(F.col(name) <= n)


def tile_sizes(n: int, k: int) -> list[int]:
    """Row count of each of ``k`` tiles over ``n`` rows (first ``n mod k`` tiles are larger)."""
    q, r = divmod(n, k)
    return [q + 1 if j < r else q for j in range(k)]


def approx_tiles(df: DataFrame, k: int, specs, accuracy: int = 10000) -> DataFrame:
    """Add one tile column (1..k) per spec from approximate cut points.

    ``specs`` holds ``(metric, name, descending, nulls_first)`` tuples.  For
    each, every row with the same metric value gets the same tile and a
    better value never gets a worse tile.  The cut values are the metric
    values at the exact tile boundaries (positions in the metric order),
    found with ``percentile_approx``, so a row can only land one tile off
    when its exact position lies within ``n / accuracy`` of a boundary or it
    ties with such a row.  NULL metrics form a block at the front or the
    back and all take the middle one of the tiles that it spans.

    Cost: two aggregation passes over ``df`` for all specs together (row
    counts, then the cut values; each returns a fixed handful of numbers),
    then a per-row comparison.  No sort of ``df`` is needed.
    """
    counts = df.agg(F.count(F.lit(1)), *[F.count(F.col(m)) for m, _, _, _ in specs]).first()
    n = counts[0]
    plans = []
    wanted = []
    for (metric, name, descending, nulls_first), nn in zip(specs, counts[1:]):
        n_null = n - nn
        bounds = [sum(tile_sizes(n, k)[: j + 1]) for j in range(k - 1)]
        inner = [b - n_null if nulls_first else b for b in bounds]
        in_block = [j for j, p in enumerate(inner) if 1 <= p <= nn]
        fractions = [((nn - inner[j] + 1) if descending else inner[j]) / nn for j in in_block]
        plans.append((metric, name, descending, nulls_first, nn, bounds, inner, in_block))
        if in_block:
            wanted.append(F.percentile_approx(F.col(metric), fractions, accuracy).alias(name))
    found = df.agg(*wanted).first().asDict() if wanted else {}
    out = df
    for metric, name, descending, nulls_first, nn, bounds, inner, in_block in plans:
        cuts = dict(zip(in_block, found.get(name) or []))
        value = F.col(metric)
        # Tied values may span several tiles; they all get the middle one.
        passed = reached = F.lit(0)
        for j, p in enumerate(inner):
            if p < 1:
                passed, reached = passed + 1, reached + 1
            elif j in cuts:
                cut = F.lit(cuts[j])
                passed += F.when(value < cut if descending else value > cut, 1).otherwise(0)
                reached += F.when(value <= cut if descending else value >= cut, 1).otherwise(0)
        tile = 1 + F.floor((passed + reached) / 2)
        # NULLs tie with each other, too
        ends = (1, n - nn) if nulls_first else (nn + 1, n)
        null_tile = 1 + sum(b < end for b in bounds for end in ends) // 2
        out = out.withColumn(name, F.when(value.isNull(), F.lit(null_tile)).otherwise(tile).cast("int"))
    return out
