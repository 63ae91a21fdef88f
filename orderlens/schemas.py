"""Fixed schemas of the four order tables and of the insert-batch feed.

Every table keys on a BIGINT id.  Money is exact: catalogue prices are
DECIMAL(12,2), a line amount (price x quantity) is DECIMAL(24,2) and every
revenue sum is cast back to DECIMAL(24,2).  Text columns hold at most
``MAX_TEXT_CHARS`` characters; the stored data may break that limit and the
validation jobs report it.
"""

from __future__ import annotations

from pyspark.sql import types as T

MAX_TEXT_CHARS = 50

PRICE = T.DecimalType(12, 2)
MONEY = T.DecimalType(24, 2)
PERCENT = T.DecimalType(38, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", PRICE),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

INSERT_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("target", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

BATCH_MANIFESTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("n_tuples", T.IntegerType()),
    ]
)

PRICE_CHANGES = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("price", PRICE),
    ]
)

# Logical table name -> schema.  "orders" is the order-header table; on disk
# it is stored as ``order_headers``.
TABLE_SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
}

# File name of each logical table inside a table folder.
TABLE_FILES = {
    "customers": "customers",
    "products": "products",
    "orders": "order_headers",
    "order_items": "order_items",
}

# Primary key of each logical table (always its first column).
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in TABLE_SCHEMAS.items()}

# Foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
]

# Text columns whose stored values must fit MAX_TEXT_CHARS.
TEXT_COLUMNS = {
    "customers": ["customer_name", "city", "state"],
    "products": ["product_name", "category"],
}
