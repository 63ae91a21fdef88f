"""Approximate reports stay within their stated error of the exact ones."""

import os

import pytest

from orderlens.operators import customers, revenue, rfm
from orderlens.sources import read_tables

AS_OF = "2025-01-01"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_tables(spark, os.path.join(data_dir, "sf0.01"))


def positions(rows, key, metric, descending, nulls_first):
    """1-based position of each key in the exact order (ties by key)."""
    def sort_key(r):
        v = r[metric]
        null_rank = (0 if nulls_first else 1) if v is None else (1 if nulls_first else 0)
        value = 0 if v is None else (-v if descending else v)
        tie = (r[key] is not None, r[key]) if key == "customer_name" else r[key]
        return (null_rank, value, tie)

    ordered = sorted(rows, key=sort_key)
    return {r[key]: i + 1 for i, r in enumerate(ordered)}


def check_tiles(exact, approx, key, metric, score, k, descending, nulls_first):
    n = len(exact)
    pos = positions(exact, key, metric, descending, nulls_first)
    sizes = [n // k + (1 if j < n % k else 0) for j in range(k)]
    bounds = [sum(sizes[: j + 1]) for j in range(k - 1)]
    near = {kk for kk, p in pos.items() if any(abs(p - b) <= 0.01 * n + 1 for b in bounds)}
    near_values = {r[metric] for r in exact if r[key] in near}
    by_key = {r[key]: r for r in exact}
    for r in approx:
        e = by_key[r[key]]
        if r[score] != e[score]:
            assert abs(r[score] - e[score]) == 1
            assert r[key] in near or r[metric] in near_values
    # Equal values share a tile and tiles never invert.
    seen = {}
    for r in approx:
        seen.setdefault(r[metric], set()).add(r[score])
    assert all(len(v) == 1 for v in seen.values())
    ordered = sorted((v for v in seen if v is not None), reverse=descending)
    tiles = [next(iter(seen[v])) for v in ordered]
    assert tiles == sorted(tiles)


def test_approx_rfm_scores(tables):
    exact = [r.asDict() for r in rfm.rfm_scores(tables, AS_OF).collect()]
    approx = [r.asDict() for r in rfm.approx_rfm_scores(tables, AS_OF).collect()]
    assert len(exact) == len(approx)
    check_tiles(exact, approx, "customer_id", "recency", "r_score", 4, False, True)
    check_tiles(exact, approx, "customer_id", "frequency", "f_score", 4, True, False)
    check_tiles(exact, approx, "customer_id", "monetary", "m_score", 4, True, False)


def test_approx_customer_value_tiers(tables):
    tile = {"High Value": 1, "Mid Value": 2, "Low Value": 3}
    exact = [dict(r.asDict(), t=tile[r.customer_category]) for r in customers.customer_value_tiers(tables).collect()]
    approx = [
        dict(r.asDict(), t=tile[r.customer_category]) for r in customers.approx_customer_value_tiers(tables).collect()
    ]
    assert len(exact) == len(approx)
    check_tiles(exact, approx, "customer_name", "total_spent", "t", 3, True, False)


def test_approx_spend_quantiles(tables):
    values = sorted(r.monetary for r in rfm.rfm_base(tables, AS_OF).collect() if r.monetary is not None)
    n = len(values)
    for r in customers.approx_spend_quantiles(tables).collect():
        assert r.spend in values
        ranks = [i + 1 for i, v in enumerate(values) if v == r.spend]
        assert min(abs(rank - r.q * n) for rank in ranks) <= 0.01 * n + 1


def test_approx_monthly_buyers(tables):
    exact = {r.month: r.n_buyers for r in revenue.monthly_order_stats(tables).collect()}
    approx = {r.month: r.n_buyers_estimate for r in revenue.approx_monthly_buyers(tables).collect()}
    assert set(exact) == set(approx)
    for month, true in exact.items():
        if true < 1000:
            assert approx[month] == true
        else:
            assert abs(approx[month] - true) <= 0.05 * true


def test_missing_values_take_the_middle_tile(spark):
    from orderlens.operators.ranking import approx_tiles

    # 12 of 20 values are missing: at the end they span tiles 2 to 4, at the front 1 to 3
    df = spark.createDataFrame([(i if i < 8 else None,) for i in range(20)], "v int")
    for nulls_first, tile in ((False, 3), (True, 2)):
        found = approx_tiles(df, 4, [("v", "tile", False, nulls_first)])
        assert {r.tile for r in found.where("v IS NULL").collect()} == {tile}
