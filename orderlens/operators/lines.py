"""The shared fact of every report: counted order lines and their roll-ups.

A *counted line* is a distinct ``order_items`` row whose ``order_id`` matches
an order header and whose ``product_id`` matches a catalogue product.  Its
amount is the product's current price times the quantity, exact, NULL when
either is NULL.  A *customer line* is a counted line whose order names a
registered customer.

Plan shape: order lines are deduplicated with a full distinct (copies
collapse in the partial aggregate before the shuffle); the keyed tables are
deduplicated on their key, which is the partitioning their join needs.  Lines
join the catalogue first -- adaptive execution broadcasts it when its
measured size is under the broadcast threshold, else a sort-merge join whose
skewed partitions (a bestseller on a tenth of all lines) it splits -- and the
order headers last (but see ``counted_lines``), so the lines come out partitioned on ``order_id`` and the
per-order roll-up needs no further shuffle.  Per-customer figures are then
aggregated from per-order rows (partial aggregation before the shuffle) and
only the rolled-up rows meet the customers table: a wholesale account with a
large share of all orders never puts its orders into one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import line_amount, money_sum, month_label
from orderlens.operators.ranking import frozen
from orderlens.sources.tables import OrderTables

LINE_COLUMNS = [
    "order_item_id",
    "order_id",
    "customer_id",
    "order_date",
    "product_id",
    "product_name",
    "category",
    "price",
    "quantity",
    "amount",
]


def by_shared_id(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` no other row has, and all others, those without a key included.

    Only the others can be copies or break a unique key.  Their ids are found by
    sorting nothing but ids, and written: Spark then knows how few they are, and
    the rows are split where they are read instead of being shuffled.
    """
    same_id = Window.partitionBy(key).orderBy(key)
    ids = rows.select(key).where(F.col(key).isNotNull())
    shared = frozen(ids.withColumn("_again", F.lag(F.lit(True)).over(same_id)).where("_again").select(key).distinct())
    alone = rows.where(F.col(key).isNotNull()).join(shared, key, "left_anti")
    others = rows.join(shared, key, "left_semi").unionByName(rows.where(F.col(key).isNull()))
    return alone.select(rows.columns), others.select(rows.columns)


def without_copies(lines: DataFrame) -> DataFrame:
    """Distinct order lines, for jobs that write their result anyway.

    Only lines that share their order_item_id are compared, see ``by_shared_id``.
    """
    alone, others = by_shared_id(lines, "order_item_id")
    return alone.unionByName(others.distinct())


def counted_lines(t: OrderTables, products_last: bool = False, order_items: DataFrame | None = None) -> DataFrame:
    """Distinct order lines with their order, product and exact amount.

    ``products_last`` is for results that name the products but aren't rolled
    up by order or product id: names and categories then join after the lines
    were shuffled to their orders, rather than being shuffled with every line.
    ``order_items`` gives the distinct lines where they are known already.
    """
    u = t.unique()
    if order_items is not None:
        u = u.with_table("order_items", order_items)
    if products_last:
        lines = u.order_items.join(u.orders, "order_id").join(u.products, "product_id")
    else:
        # Products first, orders last: the lines leave the join partitioned on
        # order_id, which the per-order roll-ups reuse without another shuffle.
        lines = u.order_items.join(u.products, "product_id").join(u.orders, "order_id")
    return lines.select(
        "order_item_id",
        "order_id",
        "customer_id",
        "order_date",
        "product_id",
        "product_name",
        "category",
        "price",
        "quantity",
        line_amount(F.col("price"), F.col("quantity")).alias("amount"),
    )


def sales_lines(t: OrderTables) -> DataFrame:
    """Counted lines with the order month ('yyyy-MM', NULL for a NULL date)."""
    lines = counted_lines(t, products_last=True)
    return lines.select(*LINE_COLUMNS[:4], month_label(F.col("order_date")).alias("month"), *LINE_COLUMNS[4:])


def order_totals(t: OrderTables, order_items: DataFrame | None = None) -> DataFrame:
    """One row per order with at least one counted line.

    Columns: order_id, customer_id, order_date, n_lines, units, amount.
    Aggregating on ``order_id`` needs no shuffle: the lines are already
    partitioned on it by the join.  ``order_items`` as in ``counted_lines``.
    """
    return counted_lines(t, order_items=order_items).groupBy("order_id", "customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("units"),
        money_sum(F.col("amount")).alias("amount"),
    )


def counted_orders(t: OrderTables) -> DataFrame:
    """order_id, customer_id, order_date of orders with at least one counted line.

    For results that need no amounts: whether an order counts doesn't depend on
    copies of its lines, so only their order ids are shuffled and nothing is
    held to compare rows.  Copies of an order stay.
    """
    lines = t.order_items.join(t.products.select("product_id"), "product_id", "left_semi")
    return t.orders.join(lines.select("order_id"), "order_id", "left_semi").select("order_id", "customer_id", "order_date")


def sold_products(t: OrderTables) -> DataFrame:
    """Distinct (order_id, product_id) of lines that name a catalogue product.

    Copies of a line are copies here too, so one distinct over two columns
    takes the place of the one over whole lines.
    """
    pairs = t.order_items.select("order_id", "product_id").distinct()
    return pairs.join(t.products.select("product_id"), "product_id", "left_semi").select("order_id", "product_id")


CUBE_KEYS = ["_month_start", "category", "product_name"]
ORDER_KEYS = ["order_id", "customer_id", "order_date"]


def revenue_cube(t: OrderTables) -> DataFrame:
    """Revenue per (month start, category, product_name) of counted lines.

    Small by construction (months x catalogue names): every product and
    monthly revenue report can be rolled up from it.  Runs eagerly once, see
    ``without_copies``.
    """
    return (
        counted_lines(t, products_last=True, order_items=without_copies(t.order_items))
        .groupBy(F.trunc("order_date", "month").alias("_month_start"), "category", "product_name")
        .agg(money_sum(F.col("amount")).alias("revenue"))
    )


def sales_facts(t: OrderTables) -> tuple[DataFrame, DataFrame]:
    """(revenue cube, order totals) from a single pass over the counted lines.

    One GROUPING SETS aggregation (Spark expands each line into one row per
    set, partially aggregates, and shuffles once) yields both the revenue
    cube and the per-order totals, so a job that needs both reads every
    input once.  The result is written once, so every report derived from
    it sees the same rows; it is orders plus months x names in size, never a
    copy of the line table.
    """
    lines = counted_lines(t, products_last=True, order_items=without_copies(t.order_items))
    lines = lines.withColumn("_month_start", F.trunc("order_date", "month"))
    keys = CUBE_KEYS + ORDER_KEYS
    facts = frozen(
        lines.groupingSets([CUBE_KEYS, ORDER_KEYS], *keys).agg(
            money_sum(F.col("amount")).alias("amount"),
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("quantity").alias("units"),
            F.grouping_id().alias("_set"),
        )
    )
    # grouping_id sets a bit for every key left out of the set (first key
    # highest), so the cube set leaves out the three order keys.
    cube_id = (1 << len(ORDER_KEYS)) - 1
    cube = facts.where(F.col("_set") == cube_id).select(*CUBE_KEYS, F.col("amount").alias("revenue"))
    orders = facts.where(F.col("_set") != cube_id).select(*ORDER_KEYS, "n_lines", "units", "amount")
    return cube, orders


def buyer_totals_of(orders: DataFrame) -> DataFrame:
    """Per non-NULL customer_id of per-order totals: last_order_date,
    frequency (orders), monetary (summed amount)."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("frequency"),
            money_sum(F.col("amount")).alias("monetary"),
        )
    )


def buyer_totals(t: OrderTables, order_items: DataFrame | None = None) -> DataFrame:
    """Per non-NULL ``customer_id`` of counted orders, registered or not:
    last_order_date, frequency (distinct orders), monetary (summed amount).
    ``order_items`` as in ``counted_lines``."""
    return (
        order_totals(t, order_items)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("frequency"),
            money_sum(F.col("amount")).alias("monetary"),
        )
    )


def customer_names(t: OrderTables) -> DataFrame:
    """Distinct (customer_id, customer_name) of registered customers.

    Projected first so only the two columns are read, and deduplicated on
    the key (rows equal in customer_id are copies), which is the
    partitioning the join on customer_id needs anyway.
    """
    return t.customers.select("customer_id", "customer_name").dropDuplicates(["customer_id"])


def customer_totals_of(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per-customer totals from per-order totals and the customers table."""
    names = customers.select("customer_id", "customer_name").dropDuplicates(["customer_id"])
    return buyer_totals_of(orders).join(names, "customer_id").select(
        "customer_id", "customer_name", "last_order_date", "frequency", "monetary"
    )


def customer_totals(t: OrderTables) -> DataFrame:
    """One row per registered customer with at least one customer line.

    Columns: customer_id, customer_name, last_order_date, frequency, monetary.
    """
    return customer_totals_of(order_totals(t), t.customers)


def customer_month_totals(t: OrderTables) -> DataFrame:
    """One row per registered customer and order month with customer lines.

    Columns: customer_id, customer_name, month_start (first day of the
    month, NULL for undated orders), last_order_date, n_orders, amount.
    """
    per_month = (
        order_totals(t)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month_start"))
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("n_orders"),
            money_sum(F.col("amount")).alias("amount"),
        )
    )
    return per_month.join(customer_names(t), "customer_id").select(
        "customer_id", "customer_name", "month_start", "last_order_date", "n_orders", "amount"
    )
