"""Periods of customers' details, worked out by hand and by reference SQL."""

import datetime
import os
import random

import pytest

from oracle import compare, duck, reference_sql
from orderlens import schemas
from orderlens.plans import history
from orderlens.sources.tables import from_rows, read_insert_batches, read_table


def at(day):
    return datetime.datetime(2024, 10, day)


CUSTOMERS = [(1, "Ada", "Bergen", None, None), (2, None, None, None, None)]
# Made-up tuples: (batch, received, seq, fields)
TOLD = [
    (1, at(1), 1, ["1", "Ada", "Bergen", None, None]),  # nothing new
    (1, at(1), 2, ["3", None, None, None, None]),  # a new customer of whom nothing is known
    (2, at(2), 1, ["1", "Ada", "Oslo", None, None]),
    (2, at(2), 2, ["1", "Ada", "Turku", None, None]),  # the last of one time counts
    (3, at(3), 1, ["1", "Ada", "Bergen", None, "2024-13-01"]),  # no such day, so not valid
    (4, at(4), 1, ["1", "ada", "Turku", None, None]),
    (5, at(5), 1, ["2", None, None, None, "2024-10-05"]),  # only the signup date is new
    (6, at(6), 1, [None, "Nobody", None, None, None]),
]
WANT = {
    (1, "Ada", "Bergen", None, None, at(2)),
    (1, "Ada", "Turku", None, at(2), at(4)),
    (1, "ada", "Turku", None, at(4), None),
    (2, None, None, None, None, None),
    (3, None, None, None, at(1), None),
}


def feed(spark, tuples):
    return spark.createDataFrame([(b, t, "customers", s, f) for b, t, s, f in tuples], schemas.INSERT_BATCHES)


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("order", ["at once", "in turn", "shuffled"])
def test_any_split_gives_the_same_periods(spark, scratch, order):
    history.start_history(spark, scratch, from_rows(spark, "customers", CUSTOMERS))
    parts = [TOLD] if order == "at once" else [[t] for t in TOLD]
    if order == "shuffled":
        random.Random(3).shuffle(parts)
    for part in parts:
        history.extend_history(spark, scratch, feed(spark, part))
    assert rows(history.read_history(spark, scratch)) == WANT
    before = sorted(os.listdir(f"{scratch}/periods"))
    history.extend_history(spark, scratch, feed(spark, TOLD + TOLD[:3]))
    assert sorted(os.listdir(f"{scratch}/periods")) == before


def test_stop_before_the_periods_are_written(spark, scratch):
    history.start_history(spark, scratch, from_rows(spark, "customers", CUSTOMERS))
    history.extend_history(spark, scratch, feed(spark, TOLD))
    os.remove(f"{scratch}/periods/_run={1:012d}/_SUCCESS")
    assert len(rows(history.read_history(spark, scratch))) == len(CUSTOMERS)
    history.extend_history(spark, scratch, feed(spark, TOLD))
    assert rows(history.read_history(spark, scratch)) == WANT


def test_tables_with_nulls_and_repeats(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    same, got, want, _ = compare(history.customer_history(spark, folder, scratch), duck(folder), reference_sql()["customer_history"])
    assert same, (list((got - want).items())[:3], list((want - got).items())[:3])
    periods = history.read_history(spark, scratch)
    people = {r.customer_id for r in read_table(spark, folder, "customers").collect()}
    assert people <= {r.customer_id for r in periods.where("valid_to is null").collect()}
    assert read_insert_batches(spark, folder).count() > 0
