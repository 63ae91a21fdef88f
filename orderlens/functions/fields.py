"""Whether a text field of an insert batch fits its target column.

Insert batches carry each tuple as an array of text fields in the target
table's column order; a NULL element is SQL NULL.  A field fits when it is
NULL or:

* BIGINT / INT: an optional '-' then ASCII digits only, within the type's
  range (a well-formed number beyond it is 'out_of_range');
* DATE: exactly YYYY-MM-DD naming a real day;
* DECIMAL(12,2): an optional '-', digits, optionally '.' and one or two
  digits, at most 10 digits before the point (more is 'out_of_range');
* STRING: at most 50 characters (more is 'too_long').

Anything else is 'unparsable'.  Text is never trimmed or normalised.  The
patterns end in ``\\z`` because Java's ``$`` also matches before a final
line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas

INTEGER_TEXT = r"^-?[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
DECIMAL_IN_RANGE = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?\z"

# Batch target name -> logical table ("orders" is the order-header table).
TARGETS = ["customers", "products", "orders", "order_items"]


def target_columns(target: str) -> list[T.StructField]:
    return list(schemas.TABLE_SCHEMAS[target].fields)


def field_reason(value: Column, dtype: T.DataType) -> Column:
    """NULL when ``value`` fits a column of ``dtype``, else the reason."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(value.isNull(), F.lit(None)).when(~value.rlike(INTEGER_TEXT), "unparsable").when(
            value.try_cast(dtype).isNull(), "out_of_range"
        )
    if isinstance(dtype, T.DateType):
        return F.when(value.isNull(), F.lit(None)).when(
            ~value.rlike(DATE_TEXT) | value.try_cast(dtype).isNull(), "unparsable"
        )
    if isinstance(dtype, T.DecimalType):
        return F.when(value.isNull(), F.lit(None)).when(~value.rlike(DECIMAL_TEXT), "unparsable").when(
            ~value.rlike(DECIMAL_IN_RANGE), "out_of_range"
        )
    if isinstance(dtype, T.StringType):
        return F.when(F.length(value) > schemas.MAX_TEXT_CHARS, "too_long")
    raise TypeError(f"no field rule for {dtype}")


def field_value(value: Column, dtype: T.DataType) -> Column:
    """The typed value of a field: NULL when it does not fit, except that an
    over-long string is kept as sent."""
    if isinstance(dtype, T.StringType):
        return value
    return F.when(field_reason(value, dtype).isNull(), value.try_cast(dtype))


def tuple_violations(fields: Column, target: str) -> Column:
    """Array of (column_name, reason) structs for a tuple of ``target``.

    A tuple with the wrong number of fields gives one ('arity') entry with a
    NULL column name and no field entries.
    """
    columns = target_columns(target)
    per_field = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), field_reason(F.get(fields, i), f.dataType).alias("reason"))
            for i, f in enumerate(columns)
        ]
    )
    arity = F.array(F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("arity").alias("reason")))
    return F.when(F.size(fields) != len(columns), arity).otherwise(
        F.filter(per_field, lambda x: x["reason"].isNotNull())
    )


def tuple_is_valid(fields: Column, target: str) -> Column:
    """True when the tuple has the right field count and every field fits."""
    columns = target_columns(target)
    fits = [field_reason(F.get(fields, i), f.dataType).isNull() for i, f in enumerate(columns)]
    ok = F.size(fields) == len(columns)
    for f in fits:
        ok = ok & f
    return ok


def typed_fields(fields: Column, target: str) -> list[Column]:
    """The target's columns typed from ``fields``; all NULL on a wrong field count."""
    columns = target_columns(target)
    right_arity = F.size(fields) == len(columns)
    return [
        F.when(right_arity, field_value(F.get(fields, i), f.dataType)).cast(f.dataType).alias(f.name)
        for i, f in enumerate(columns)
    ]
