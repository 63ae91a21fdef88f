"""Field-fit rules of insert-batch tuples, on made-up tuples."""

import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.fields import field_reason, field_value
from orderlens.operators.batches import batch_type_violations, parse_order_item_batches

CASES = [
    (T.IntegerType(), "12", None),
    (T.IntegerType(), "-7", None),
    (T.IntegerType(), "007", None),
    (T.IntegerType(), "1.5", "unparsable"),
    (T.IntegerType(), "two", "unparsable"),
    (T.IntegerType(), " 2", "unparsable"),
    (T.IntegerType(), "2\n", "unparsable"),
    (T.IntegerType(), "", "unparsable"),
    (T.IntegerType(), "2147483648", "out_of_range"),
    (T.LongType(), "2147483648", None),
    (T.LongType(), "99999999999999999999", "out_of_range"),
    (T.DateType(), "2024-02-29", None),
    (T.DateType(), "2024-02-30", "unparsable"),
    (T.DateType(), "31/10/2024", "unparsable"),
    (T.DateType(), "2024-10-31 10:00:00", "unparsable"),
    (T.DecimalType(12, 2), "1299.00", None),
    (T.DecimalType(12, 2), "-5", None),
    (T.DecimalType(12, 2), "1,299.00", "unparsable"),
    (T.DecimalType(12, 2), "999.999", "unparsable"),
    (T.DecimalType(12, 2), "12345678901.5", "out_of_range"),
    (T.StringType(), "x" * 50, None),
    (T.StringType(), "x" * 51, "too_long"),
    (T.StringType(), "é" * 50, None),
]


def test_field_reasons(spark):
    df = spark.createDataFrame([(v,) for _, v, _ in CASES], "v string")
    exprs = [field_reason(F.col("v"), dtype).alias(f"r{i}") for i, (dtype, _, _) in enumerate(CASES)]
    rows = df.select(*exprs).collect()
    for i, (dtype, value, expected) in enumerate(CASES):
        assert rows[i][i] == expected, (dtype, value)


def test_null_field_fits_and_values_are_typed(spark):
    df = spark.createDataFrame([(None,), ("2024-01-31",)], "v string")
    got = df.select(field_reason(F.col("v"), T.DateType()).alias("r"), field_value(F.col("v"), T.DateType()).alias("d"))
    assert [tuple(r) for r in got.collect()] == [(None, None), (None, datetime.date(2024, 1, 31))]


def feed(spark, rows):
    # Made-up insert-batch tuples for the test.
    at = datetime.datetime(2024, 10, 1, 12, 0, 0)
    return spark.createDataFrame(
        [(b, at, target, seq, fields) for b, target, seq, fields in rows],
        "batch_id long, received_at timestamp, target string, seq int, fields array<string>",
    )


def test_violation_rows_and_parsing(spark):
    batches = feed(
        spark,
        [
            (1, "order_items", 1, ["1", "2", "3", "4"]),
            (1, "order_items", 1, ["1", "2", "3", "4"]),
            (1, "order_items", 2, ["5", "6", "7", "two"]),
            (1, "order_items", 3, ["8", "9"]),
            (2, "customers", 1, ["10", "n" * 51, None, "MP", "2024-02-30"]),
        ],
    )
    got = sorted(tuple(r) for r in batch_type_violations(batches).collect())
    assert got == [
        (1, 2, "order_items", "quantity", "unparsable"),
        (1, 3, "order_items", None, "arity"),
        (2, 1, "customers", "customer_name", "too_long"),
        (2, 1, "customers", "signup_date", "unparsable"),
    ]
    parsed = {r.seq: r for r in parse_order_item_batches(batches).collect()}
    assert len(parsed) == 3
    assert (parsed[1].quantity, parsed[1].valid) == (4, True)
    assert (parsed[2].order_item_id, parsed[2].quantity, parsed[2].valid) == (5, None, False)
    assert (parsed[3].order_item_id, parsed[3].valid) == (None, False)
