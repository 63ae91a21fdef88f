"""Pairs of similar customers equal those found by comparing everyone with everyone."""

import os
import random
import unicodedata

from orderlens.operators.same_customers import likely_same_customers, similar_names
from orderlens.sources.tables import from_rows, read_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(text):
    return " ".join(unicodedata.normalize("NFC", text or "").lower().split()) or None


def compare_all(customers):
    people = sorted((c[0], *map(plain, c[1:4])) for c in set(customers))
    out = {}
    for i, (a, name, city, state) in enumerate(people):
        for b, other, place, region in people[i + 1 :]:
            if name and other and city and city == place and (state == region or not state or not region):
                longer = max(len(name), len(other))
                if abs(len(name) - len(other)) <= 2 and (n := edits(name, other)) <= min(2, longer / 6):
                    out[a, b] = n
    return out


def found(df):
    rows = df.collect()
    pairs = {(r.customer_a, r.customer_b): r.n_edits for r in rows}
    assert len(pairs) == len(rows)
    return pairs


def test_changed_names_of_every_length(spark):
    draw = random.Random(5)
    rows = []
    for length in [*range(1, 16), 17, 18, 24, 40]:
        for _ in range(6):
            name = "".join(draw.choice("abcdé 𝒳") for _ in range(length))
            for _ in range(5):
                text = list(name)
                for _ in range(draw.randint(0, 3)):
                    spot = draw.randint(0, len(text))
                    text[spot : spot + draw.randint(0, 1)] = draw.choice(["", "x", "é"])
                rows.append((len(rows), "".join(text), "Oslo", None, None))
    want = compare_all(rows)
    assert {0, 1, 2} == set(want.values())
    assert found(likely_same_customers(from_rows(spark, "customers", rows))) == want


def test_what_does_not_matter(spark):
    rows = [
        (1, " Zoé  Praez", "Oslo", "AA", None),
        (2, "zoé praez ", "OSLO ", None, None),
        (3, "Zoe Praez", "Oslo", "aa", None),
        (4, "Zoé Praez", "Oslo", "BB", None),
        (5, "Zoé Praez", None, "AA", None),
        (6, "  ", "Oslo", "AA", None),
        (7, "", "Oslo", "AA", None),
        (8, None, "Oslo", "AA", None),
    ]
    got = found(likely_same_customers(from_rows(spark, "customers", rows + rows[:1])))
    assert got == {(1, 2): 0, (1, 3): 1, (2, 3): 1, (2, 4): 0}
    assert found(likely_same_customers(from_rows(spark, "customers", []))) == {}


def test_given_customers(spark, data_dir):
    for name in ("sf0.001", "odd"):
        customers = read_table(spark, os.path.join(data_dir, name), "customers")
        assert found(likely_same_customers(customers)) == compare_all([tuple(r) for r in customers.collect()])


def test_keys_of_names_are_not_gathered_on_the_driver(spark):
    names = spark.createDataFrame([("oslo", "zoe praez"), ("oslo", "zoe praes")], "city string, name string")
    pairs = similar_names(names)
    assert [tuple(r) for r in pairs.collect()] == [("oslo", "zoe praes", "zoe praez", 1)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
