"""Insert batches: parsing tuples into typed rows and finding bad tuples.

An insert batch is a set of value tuples for one target table, delivered as
rows of (batch_id, received_at, target, seq, fields).  A (batch_id, seq)
delivered twice is a copy and counts once.  Every check here is a per-row
expression (no Python) plus, for the key checks, aggregations and a
semi-join against the target table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.fields import (
    TARGETS,
    field_reason,
    target_columns,
    tuple_is_valid,
    tuple_violations,
    typed_fields,
)
from orderlens.sources.tables import OrderTables


def unique_tuples(batches: DataFrame) -> DataFrame:
    """One row per (batch_id, seq); redelivered copies collapse."""
    return batches.dropDuplicates(["batch_id", "seq"])


def parse_batches(batches: DataFrame, target: str) -> DataFrame:
    """batch_id, seq, received_at, the target's columns typed, valid.

    A field that does not fit becomes NULL (an over-long string is kept as
    sent); a tuple with the wrong field count has every typed column NULL.
    valid is true only when the field count is right and every field fits.
    """
    rows = unique_tuples(batches.where(F.col("target") == target))
    return rows.select(
        "batch_id",
        "seq",
        "received_at",
        *typed_fields(F.col("fields"), target),
        tuple_is_valid(F.col("fields"), target).alias("valid"),
    )


def parse_customer_batches(batches: DataFrame) -> DataFrame:
    """Customer tuples as typed customer rows (see ``parse_batches``)."""
    return parse_batches(batches, "customers")


def parse_product_batches(batches: DataFrame) -> DataFrame:
    """Product tuples as typed catalogue rows (see ``parse_batches``)."""
    return parse_batches(batches, "products")


def parse_order_batches(batches: DataFrame) -> DataFrame:
    """Order tuples as typed order header rows (see ``parse_batches``)."""
    return parse_batches(batches, "orders")


def parse_order_item_batches(batches: DataFrame) -> DataFrame:
    """Order-line tuples as typed order_items rows (see ``parse_batches``)."""
    return parse_batches(batches, "order_items")


def violations_column():
    """(column_name, reason) array of a tuple, dispatched on its target."""
    expr = None
    for name in TARGETS:
        cond = F.col("target") == name
        v = tuple_violations(F.col("fields"), name)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr


def batch_type_violations(batches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """batch_id, seq, target, column_name, reason: one row per tuple and
    failing field, or one 'arity' row for a tuple with the wrong field count.

    Redelivered copies give identical violation rows, so the distinct runs on
    the (few) violation rows instead of deduplicating every tuple first.
    Columns of ``batches`` named in ``keep`` follow.
    """
    found = batches.select("batch_id", "seq", "target", *keep, F.explode(violations_column()).alias("_v"))
    return found.select(
        "batch_id", "seq", "target", F.col("_v.column_name").alias("column_name"), F.col("_v.reason").alias("reason"), *keep
    ).distinct()


def batch_keys(batches: DataFrame) -> DataFrame:
    """batch_id, seq, target, key_value for tuples with the right field count
    whose key is NULL or parses as a BIGINT (others cannot name a row)."""
    frames = []
    for target in TARGETS:
        columns = target_columns(target)
        key_text = F.get(F.col("fields"), 0)
        rows = batches.where(
            (F.col("target") == target)
            & (F.size("fields") == len(columns))
            & field_reason(key_text, columns[0].dataType).isNull()
        )
        frames.append(rows.select("batch_id", "seq", "target", key_text.cast("bigint").alias("key_value")))
    return reduce(DataFrame.unionByName, frames)


def batch_key_violations(t: OrderTables, batches: DataFrame) -> DataFrame:
    """batch_id, target, key_value, n_batch_rows, n_table_rows for batch keys
    that are NULL, repeated within their batch, or already in the target
    table as given (each batch judged alone).

    Table rows are counted only for keys some batch carries: each target
    table is semi-joined with the batch keys before it is aggregated.
    """
    keys = batch_keys(unique_tuples(batches))
    per_batch = keys.groupBy("batch_id", "target", "key_value").agg(F.count(F.lit(1)).alias("n_batch_rows"))
    table_counts = []
    for target in TARGETS:
        key = schemas.PRIMARY_KEYS[target]
        wanted = keys.where((F.col("target") == target) & F.col("key_value").isNotNull()).select(
            F.col("key_value").alias(key)
        ).distinct()
        stored = t.table(target).select(key).join(wanted, key, "left_semi")
        table_counts.append(
            stored.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_table_rows")).select(
                F.lit(target).alias("target"), "key_value", "n_table_rows"
            )
        )
    in_tables = reduce(DataFrame.unionByName, table_counts)
    joined = per_batch.join(in_tables, ["target", "key_value"], "left").select(
        "batch_id",
        "target",
        "key_value",
        "n_batch_rows",
        F.coalesce(F.col("n_table_rows"), F.lit(0)).cast("bigint").alias("n_table_rows"),
    )
    return joined.where(
        F.col("key_value").isNull() | (F.col("n_batch_rows") >= 2) | (F.col("n_table_rows") > 0)
    )
