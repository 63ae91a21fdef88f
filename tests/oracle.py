"""Helpers to compare a Spark result with DuckDB reference SQL."""

import datetime
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

import orderlens

PACKAGE = os.path.dirname(orderlens.__file__)
TABLES = [
    "customers", "products", "order_headers", "order_items", "insert_batches", "price_changes", "batch_manifests",
]


def reference_sql() -> dict[str, str]:
    out = {}
    for pattern in ("operators/sql/*.sql", "plans/sql/*.sql", "streaming/*.sql"):
        for path in glob.glob(os.path.join(PACKAGE, pattern)):
            with open(path) as fh:
                out[os.path.basename(path)[:-4]] = fh.read()
    return out


def norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def compare(df, con, sql):
    """(same, spark rows, reference rows, column lists)."""
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = Counter(tuple(norm(x) for x in r) for r in res.fetchall())
    return got == want and df.columns == cols, got, want, (df.columns, cols)
