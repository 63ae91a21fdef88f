"""Table-wide data-quality checks and reconciliation.

The order tables are plain Parquet, so keys, references and text limits are
not enforced on write.  These jobs find the rows that break them, each as
one distributed pass (aggregations and anti-joins), never row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.functions.fields import field_reason
from orderlens.functions.money import line_amount, money_sum
from orderlens.operators.lines import by_shared_id
from orderlens.sources.tables import OrderTables


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """key_value, n_rows, n_distinct_rows for keys that are NULL or held by
    two or more stored rows.

    Rows that have their key to themselves are left out first, so no task holds
    them to compare them.  Two aggregations, each partially aggregated before its
    shuffle, serve the rest: copies of a row collapse first, then the distinct rows
    of a key, so a much-repeated row does not land in one task.
    """
    _, others = by_shared_id(df, key)
    per_row = others.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        .where(F.col("key_value").isNull() | (F.col("n_rows") >= 2))
    )


def primary_key_violations(t: OrderTables) -> DataFrame:
    """table_name, key_value, n_rows, n_distinct_rows over the four tables."""
    frames = []
    for name, key in schemas.PRIMARY_KEYS.items():
        found = key_violations(t.table(name), key)
        frames.append(found.select(F.lit(schemas.TABLE_FILES[name]).alias("table_name"), "*"))
    return _union_all(frames)


def orphan_references(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` has no parent row with that ``pk``.

    The missing values are found first, among the distinct references, so a
    parent with a large share of all child rows is one row in that join.
    """
    missing = child.select(fk).where(F.col(fk).isNotNull()).distinct().join(
        parent.select(F.col(pk).alias(fk)), fk, "left_anti"
    )
    return child.join(missing, fk, "left_semi")


def foreign_key_violations(t: OrderTables) -> DataFrame:
    """relation, child_key, fk_value, n_rows: references with no parent row."""
    frames = []
    for child_name, fk, parent_name, pk in schemas.FOREIGN_KEYS:
        child_key = schemas.PRIMARY_KEYS[child_name]
        orphans = orphan_references(t.table(child_name), fk, t.table(parent_name), pk)
        # an own shuffle of the few orphans lets Spark split a skewed join before it
        orphans = orphans.select(child_key, fk).repartition(child_key, fk)
        frames.append(
            orphans.groupBy(F.col(child_key).alias("child_key"), F.col(fk).alias("fk_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(f"{schemas.TABLE_FILES[child_name]}.{fk}").alias("relation"), "*")
        )
    return _union_all(frames)


def table_type_violations(t: OrderTables) -> DataFrame:
    """table_name, key_value, column_name, reason, n_chars for stored text
    values longer than the column limit (code points, spaces included)."""
    frames = []
    for name, columns in schemas.TEXT_COLUMNS.items():
        df = t.table(name)
        key = schemas.PRIMARY_KEYS[name]
        checks = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("n_chars")) for c in columns]
        )
        found = (
            df.select(F.col(key).alias("key_value"), F.explode(checks).alias("_c"))
            .where(F.col("_c.n_chars") > schemas.MAX_TEXT_CHARS)
            .select(
                F.lit(name).alias("table_name"),
                "key_value",
                F.col("_c.column_name").alias("column_name"),
                F.lit("too_long").alias("reason"),
                F.col("_c.n_chars").alias("n_chars"),
            )
        )
        frames.append(found)
    return _union_all(frames).distinct()


def value_reason(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """NULL when ``value`` (of type ``source``) fits a ``target`` column, else
    'unparsable', 'out_of_range' or 'too_long'.

    Text follows the insert-batch field rules.  Any other value must survive
    a round trip through the target type: a cast that changes it (the double
    1.5 into INT 1) or fails is a violation -- 'out_of_range' when the value
    already has the target's scale (a whole number for integers, at most two
    decimals for prices) and only its size is wrong, else 'unparsable'.
    """
    if isinstance(source, T.StringType):
        return field_reason(value, target)
    if isinstance(target, T.StringType):
        return F.when(F.length(value.cast("string")) > schemas.MAX_TEXT_CHARS, "too_long")
    cast = value.try_cast(target)
    kept = cast.isNotNull() & (cast.cast(source) == value)
    if isinstance(source, T.NumericType) and isinstance(target, T.NumericType):
        scale = target.scale if isinstance(target, T.DecimalType) else 0
        in_scale = value.try_cast(T.DecimalType(38, scale)).cast(source) == value
        return F.when(value.isNull() | kept, F.lit(None)).when(in_scale, "out_of_range").otherwise("unparsable")
    return F.when(value.isNull() | kept, F.lit(None)).otherwise("unparsable")


def type_violations(df: DataFrame, table: str) -> DataFrame:
    """key_value, column_name, reason for values of ``df`` that do not fit
    the columns of ``table`` (``df`` may hold text or other types, e.g. a
    file read without the fixed schema).  One pass, no shuffle: every
    column is checked by an expression and the failures are unpivoted."""
    schema = schemas.TABLE_SCHEMAS[table]
    key = schema.fields[0]
    sources = {f.name: f.dataType for f in df.schema.fields}
    checks = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                value_reason(F.col(f.name), sources[f.name], f.dataType).alias("reason"),
            )
            for f in schema.fields
        ]
    )
    key_value = F.col(key.name).try_cast("bigint")
    if isinstance(sources[key.name], T.StringType):
        key_value = F.when(field_reason(F.col(key.name), key.dataType).isNull(), key_value)
    return (
        df.select(key_value.alias("key_value"), F.explode(checks).alias("_c"))
        .where(F.col("_c.reason").isNotNull())
        .select("key_value", F.col("_c.column_name").alias("column_name"), F.col("_c.reason").alias("reason"))
    )


def unpriced_lines(t: OrderTables) -> DataFrame:
    """order_item_id, order_id, product_id, price, quantity, reason for counted
    lines whose amount is unknown or zero, or whose quantity is negative.

    Lines are judged before copies are removed and orders are looked up, so
    only the few that are reported take part in either."""
    lines = t.order_items.join(t.products.dropDuplicates(["product_id"]), "product_id")
    reason = (
        F.when(F.col("price").isNull(), "no_price")
        .when(F.col("quantity").isNull(), "no_quantity")
        .when(line_amount(F.col("price"), F.col("quantity")) == 0, "zero")
        .when(F.col("quantity") < 0, "negative_quantity")
    )
    return (
        lines.select("order_item_id", "order_id", "product_id", "price", "quantity", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
        .join(t.orders.select("order_id"), "order_id", "left_semi")
        .select("order_item_id", "order_id", "product_id", "price", "quantity", "reason")
    )


def future_dated_orders(t: OrderTables, as_of) -> DataFrame:
    """order_id, customer_id, order_date, days_ahead, n_lines of orders dated
    after ``as_of``; n_lines counts distinct lines naming a known product.

    Lines are first narrowed to the future orders with a semi-join, so only
    those orders' lines are counted.
    """
    day = F.lit(str(as_of)).cast("date")
    future = t.orders.where(F.col("order_date") > day).dropDuplicates(["order_id"])
    lines = (
        t.order_items.join(future.select("order_id"), "order_id", "left_semi")
        .join(t.products.select("product_id"), "product_id", "left_semi")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return future.join(lines, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        F.datediff(F.col("order_date"), day).alias("days_ahead"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_lines"),
    )


def orders_without_lines(t: OrderTables) -> DataFrame:
    """order_id, customer_id, order_date of distinct orders with no line at all."""
    # copies are removed from the few orders that are left, not from all orders and lines
    return t.orders.join(t.order_items.select("order_id"), "order_id", "left_anti").dropDuplicates(["order_id"])


def revenue_reconciliation(t: OrderTables) -> DataFrame:
    """One row of revenue totals from four reports, plus the revenue of
    orders with no registered customer.

    Laws: total_monthly = total_by_category = total_by_id + anonymous_revenue
    and total_by_name = total_by_id.  The inputs are read once (the
    single-pass sales facts: revenue cube and per-order totals) and each
    total is taken from its report's own roll-up of those facts -- monthly
    revenue and category ranking from the cube, lifetime value by name and
    RFM monetary from the per-customer totals.
    """
    from orderlens.operators.customers import customer_lifetime_value_of
    from orderlens.operators.lines import buyer_totals_of, customer_totals_of, sales_facts
    from orderlens.operators.products import top_categories_of_cube
    from orderlens.operators.revenue import monthly_revenue_of_cube
    from orderlens.operators.rfm import rfm_base_of

    cube, orders = sales_facts(t)
    totals = customer_totals_of(orders, t.customers)
    # Guest orders (NULL customer) are taken by a filter; unregistered ids are
    # found on per-buyer totals, so no join sees one row per order.
    guests = orders.where(F.col("customer_id").isNull()).select("amount")
    unknown = buyer_totals_of(orders).join(t.customers.select("customer_id"), "customer_id", "left_anti").select(
        F.col("monetary").alias("amount")
    )
    parts = [
        ("total_monthly", monthly_revenue_of_cube(cube).select(F.col("revenue").alias("v"))),
        ("total_by_category", top_categories_of_cube(cube).select(F.col("revenue").alias("v"))),
        ("total_by_name", customer_lifetime_value_of(totals).select(F.col("lifetime_value").alias("v"))),
        ("total_by_id", rfm_base_of(totals).select(F.col("monetary").alias("v"))),
        ("anonymous_revenue", guests.unionByName(unknown).select(F.col("amount").alias("v"))),
    ]
    long = _union_all([df.select(F.lit(name).alias("k"), "v") for name, df in parts])
    zero = F.lit(0).cast("decimal(24,2)")
    return long.agg(
        *[F.coalesce(money_sum(F.when(F.col("k") == name, F.col("v"))), zero).alias(name) for name, _ in parts]
    )
