"""Customers who are probably registered twice under slightly different names.

Names are at most two edits apart, so if the shorter one is cut into three pieces, one piece
stands unchanged in the longer one, moved by two characters at most.  Names of one city meet on
such pieces, by an equi-join, and only names that meet are compared.  No matching pair is missed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_EDITS = 2
CHARS_PER_EDIT = 6


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC), for which Spark has no function."""
    return text.str.normalize("NFC")


def comparable(text: Column) -> Column:
    """Text in composed form, without regard to case and white space; NULL if blank."""
    spaced = F.regexp_replace(F.lower(composed(text)), r"(?U)\s+", " ")
    return F.nullif(F.trim(spaced), F.lit(""))


def allowed_edits(length: Column | int) -> Column:
    """How many edits two names may be apart, by the length of the longer one."""
    length = F.lit(length) if isinstance(length, int) else length
    return F.least(F.floor(length / CHARS_PER_EDIT), F.lit(MAX_EDITS)).cast("int")


def _piece(edits: int, length: Column, number: int, shift: int = 0) -> tuple[Column, Column]:
    """Start (from 1) and length of one of the ``edits + 1`` pieces of a name of ``length``."""
    pieces = edits + 1
    start = F.floor(length * number / pieces).cast("int")
    end = F.floor(length * (number + 1) / pieces).cast("int")
    return start + 1 + shift, end - start


def _key(edits: int, length: Column, number: int, name: Column, shift: int = 0) -> Column:
    """A hash to meet on.  Names that meet are compared, so a collision does no harm."""
    start, size = _piece(edits, length, number, shift)
    return F.xxhash64(F.lit(edits), length.cast("int"), F.lit(number), F.substring(name, start, size))


def own_pieces(name: Column) -> Column:
    """The pieces of a name as the shorter one of a pair, for each number of edits that the
    longer one may allow."""
    length = F.length(name)
    keys = F.array().cast("array<long>")
    for edits in range(MAX_EDITS + 1):
        possible = F.lit(False)
        for longer_by in range(edits + 1):
            possible = possible | (allowed_edits(length + longer_by) == edits)
        pieces = F.array(*[_key(edits, length, number, name) for number in range(edits + 1)])
        keys = F.concat(keys, F.when(possible, pieces).otherwise(F.array()))
    return keys


def sought_pieces(name: Column) -> Column:
    """Where the pieces of a shorter or equally long partner can stand in a name.

    With e edits, piece i (from 0) can be taken as the first unchanged one: at most i edits come
    before it, and at most e - i after it, which bounds how far it has moved from either end.
    """
    found = None
    for edits in range(MAX_EDITS + 1):
        keys = [
            _key(edits, F.length(name) - longer_by, number, name, shift)
            for longer_by in range(edits + 1)
            for number in range(edits + 1)
            for shift in range(-number, number + 1)
            if abs(shift - longer_by) <= edits - number
        ]
        matches = allowed_edits(F.length(name)) == edits
        found = F.when(matches, F.array(*keys)) if found is None else found.when(matches, F.array(*keys))
    return found


def similar_names(names: DataFrame) -> DataFrame:
    """city, name_a, name_b, n_edits of different names in one city that are close enough.

    ``names`` holds distinct (city, name).  Of two names, name_b is the longer one, or the later
    one in text order.  Each name has many keys, which Spark's size estimate ignores, so the join
    must not gather either side on the driver to send it around.
    """
    shorter = names.select("city", F.col("name").alias("name_a"), F.explode(own_pieces(F.col("name"))).alias("key"))
    longer = names.select("city", F.col("name").alias("name_b"), F.explode(sought_pieces(F.col("name"))).alias("key"))
    length_a, length_b = F.length("name_a"), F.length("name_b")
    met = shorter.hint("merge").join(longer.hint("merge"), ["city", "key"]).where(
        (length_a < length_b) | ((length_a == length_b) & (F.col("name_a") < F.col("name_b")))
    )
    compared = met.select("city", "name_a", "name_b", F.levenshtein("name_a", "name_b", MAX_EDITS).alias("n_edits"))
    close = (F.col("n_edits") >= 0) & (F.col("n_edits") <= allowed_edits(length_b))
    return compared.where(close).distinct()


def likely_same_customers(customers: DataFrame) -> DataFrame:
    """customer_a, customer_b, n_edits: pairs of customers who are probably one person.

    Their cities are equal, their states are equal or one is missing, and their names are at most
    two edits (characters inserted, deleted or replaced) apart, and at most one for every six
    characters of the longer name.  Case, white space around and the length of that between words
    and the Unicode form don't matter; accents do.  Customers without a name or city match nobody.
    """
    people = customers.dropDuplicates(["customer_id"]).select(
        "customer_id",
        *[comparable(F.col(column)).alias(name) for column, name in (("customer_name", "name"), ("city", "city"), ("state", "state"))],
    )
    people = people.where("name is not null and city is not null").checkpoint(eager=True)
    names = people.groupBy("city", "name").agg(F.count(F.lit(1)).alias("holders"))
    shared = names.where("holders > 1").select(
        "city", F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(0).alias("n_edits")
    )
    pairs = similar_names(names.select("city", "name")).unionByName(shared)
    a, b = (
        people.select("city", F.col("name").alias(f"name_{x}"), F.col("customer_id").alias(f"id_{x}"), F.col("state").alias(f"state_{x}"))
        for x in "ab"
    )
    together = pairs.join(a, ["city", "name_a"]).join(b, ["city", "name_b"])
    same_state = F.coalesce(F.col("state_a") == F.col("state_b"), F.lit(True))
    once = (F.col("name_a") != F.col("name_b")) | (F.col("id_a") < F.col("id_b"))
    return together.where(same_state & once).select(
        F.least("id_a", "id_b").alias("customer_a"), F.greatest("id_a", "id_b").alias("customer_b"), "n_edits"
    )
