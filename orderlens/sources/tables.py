"""Reading the four order tables under their fixed schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas


@dataclass(frozen=True)
class OrderTables:
    """The four order tables as DataFrames under the fixed schemas.

    ``orders`` holds the order headers.  The tables are taken as stored:
    exact repeated rows may be present and are collapsed by ``unique()``.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "OrderTables":
        return replace(self, **{name: df})

    def unique(self) -> "OrderTables":
        """Collapse exact repeated rows of every table.

        Order lines have no unique key, so they get a full distinct: the
        partial aggregate before the shuffle collapses copies within each
        task, so even a row repeated across a third of the input reaches the
        shuffle once per task.  The order headers, customers and products are
        keyed tables whose rows equal in the key are copies, so one row per
        key is kept; that distinct is partitioned on the key, which is the
        partitioning the following join needs anyway, so it adds no shuffle.
        (A key held by different rows breaks that promise;
        ``primary_key_violations`` reports it.)
        """
        return OrderTables(
            customers=self.customers.dropDuplicates(["customer_id"]),
            products=self.products.dropDuplicates(["product_id"]),
            orders=self.orders.dropDuplicates(["order_id"]),
            order_items=self.order_items.distinct(),
        )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` in order, cast to their types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(path: str, name: str) -> str:
    return os.path.join(path, schemas.TABLE_FILES[name] + ".parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one logical table (``customers``, ``products``, ``orders`` or
    ``order_items``) from the Parquet folder ``path``."""
    return conform(spark.read.parquet(table_path(path, name)), schemas.TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, path: str) -> OrderTables:
    """Scan the four order tables stored as Parquet under ``path``.

    Only the columns a report uses are read: the scans are lazy and Catalyst
    prunes columns and pushes filters into the Parquet reader.
    """
    return OrderTables(*(read_table(spark, path, name) for name in schemas.TABLE_SCHEMAS))


def from_rows(spark: SparkSession, table: str, rows) -> DataFrame:
    """Build one logical table from positional tuples in column order."""
    return spark.createDataFrame(list(rows), schemas.TABLE_SCHEMAS[table])


def tables_from_rows(spark: SparkSession, customers=(), products=(), orders=(), order_items=()) -> OrderTables:
    """Build the four-table bundle from positional tuples."""
    return OrderTables(
        customers=from_rows(spark, "customers", customers),
        products=from_rows(spark, "products", products),
        orders=from_rows(spark, "orders", orders),
        order_items=from_rows(spark, "order_items", order_items),
    )


def read_insert_batches(spark: SparkSession, path: str) -> DataFrame:
    """Scan the insert-batch feed stored as ``insert_batches.parquet`` under ``path``."""
    df = spark.read.parquet(os.path.join(path, "insert_batches.parquet"))
    return conform(df, schemas.INSERT_BATCHES)


def read_price_changes(spark: SparkSession, path: str) -> DataFrame:
    """Scan the dated prices stored as ``price_changes.parquet`` under ``path``."""
    return conform(spark.read.parquet(os.path.join(path, "price_changes.parquet")), schemas.PRICE_CHANGES)
