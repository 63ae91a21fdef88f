"""The order tables as managed tables of a catalog database.

``save_tables`` creates the database and its four typed tables from a
bundle; ``append_rows`` appends a DataFrame batch to one of them only when
the batch breaks no key, reference or text-length rule, so a bad batch
writes nothing.  Both use Spark's catalog (``CREATE DATABASE``,
``saveAsTable``, ``insertInto``), so the tables are visible to ad hoc SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators.quality import type_violations
from orderlens.sources.tables import OrderTables, conform


def table_name(database: str, table: str) -> str:
    """Qualified catalog name of a table."""
    return f"{database}.{table}"


def save_tables(spark: SparkSession, t: OrderTables, database: str, folder: str | None = None) -> None:
    """Create ``database`` if needed and write the four tables under their schemas, replacing
    earlier ones.  With ``folder``, their files go there instead of the warehouse."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, schema in schemas.TABLE_SCHEMAS.items():
        writer = conform(t.table(name), schema).write.mode("overwrite")
        if folder:
            writer = writer.option("path", f"{folder}/{name}")
        writer.saveAsTable(table_name(database, name))


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """table_name, position, column_name, data_type, n_rows, n_values (not NULL) of each stored column."""
    frames = []
    for name in schemas.TABLE_SCHEMAS:
        stored = spark.table(table_name(database, name))
        columns = [
            F.struct(
                F.lit(position).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count(field.name).alias("n_values"),
            )
            for position, field in enumerate(stored.schema, 1)
        ]
        frames.append(stored.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, frames)


def read_catalog_tables(spark: SparkSession, database: str) -> OrderTables:
    """The four tables of ``database`` as a bundle."""
    return OrderTables(
        *(conform(spark.table(table_name(database, name)), schema) for name, schema in schemas.TABLE_SCHEMAS.items())
    )


def batch_violations(spark: SparkSession, database: str, table: str, batch: DataFrame) -> DataFrame:
    """Rules the batch breaks against the stored table: rule, key_value, n_rows.

    'null_key' and 'duplicate_key' (a key of the batch held by two or more
    rows of stored and new rows together), 'orphan' (a non-NULL reference of
    the batch with no parent row), 'too_long' (text over the limit), and
    'unparsable' or 'out_of_range' (a value that its column cannot hold).
    Stored rows are only looked up by the batch's keys (semi-joins), so the
    check costs in proportion to the batch, not the table.
    """
    key = schemas.PRIMARY_KEYS[table]
    stored = spark.table(table_name(database, table))
    frames = [
        type_violations(batch, table).select(F.col("reason").alias("rule"), "key_value"),
        batch.where(F.col(key).isNull()).select(F.lit("null_key").alias("rule"), F.lit(None).cast("bigint").alias("key_value")),
    ]
    batch = batch.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.TABLE_SCHEMAS[table].fields])
    batch_keys = batch.select(key).where(F.col(key).isNotNull())
    together = stored.select(key).join(batch_keys.distinct(), key, "left_semi").unionByName(batch_keys)
    frames.append(
        together.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.lit("duplicate_key").alias("rule"), F.col(key).alias("key_value"))
    )
    for child, fk, parent, pk in schemas.FOREIGN_KEYS:
        if child != table:
            continue
        parents = spark.table(table_name(database, parent)).select(F.col(pk).alias(fk))
        orphans = batch.where(F.col(fk).isNotNull()).join(parents, fk, "left_anti")
        frames.append(orphans.select(F.lit("orphan").alias("rule"), F.col(key).alias("key_value")))
    found = frames[0]
    for more in frames[1:]:
        found = found.unionByName(more)
    return found.groupBy("rule", "key_value").agg(F.count(F.lit(1)).alias("n_rows"))


def append_rows(spark: SparkSession, database: str, table: str, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to ``database``'s ``table`` unless it breaks a rule.

    Returns the violations found (empty when the batch was appended).  The
    batch is frozen with a checkpoint first so the rows checked are the rows
    written.  Assumes one writer per table at a time.
    """
    frozen = batch.checkpoint(eager=True)
    violations = batch_violations(spark, database, table, frozen).checkpoint(eager=True)
    if violations.isEmpty():
        conform(frozen, schemas.TABLE_SCHEMAS[table]).write.insertInto(table_name(database, table))
    return violations
