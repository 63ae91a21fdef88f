"""Brute-force reference for batch application: one batch at a time, in
arrival order, in plain Python.  Only for tests on small inputs."""

import datetime
import re
from collections import Counter

import pandas as pd

KINDS = {
    "customers": ["bigint", "string", "string", "string", "date"],
    "products": ["bigint", "string", "string", "decimal"],
    "orders": ["bigint", "bigint", "date"],
    "order_items": ["bigint", "bigint", "bigint", "int"],
}
FILES = {"customers": "customers", "products": "products", "orders": "order_headers", "order_items": "order_items"}
PARENTS = {"orders": [(1, "customers")], "order_items": [(1, "orders"), (2, "products")]}


def fits(value, kind):
    if value is None:
        return True
    if kind in ("bigint", "int"):
        if not re.fullmatch(r"-?[0-9]+", value):
            return False
        limit = 2**63 if kind == "bigint" else 2**31
        return -limit <= int(value) < limit
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return False
        try:
            datetime.date.fromisoformat(value)
            return True
        except ValueError:
            return False
    if kind == "decimal":
        return re.fullmatch(r"-?[0-9]{1,10}(\.[0-9]{1,2})?", value) is not None
    return len(value) <= 50


def judge(keys: dict, batches: pd.DataFrame) -> dict:
    """keys: target -> set of stored keys (updated in place).  Returns
    batch_id -> (target, n_rows, accepted, n_bad_rows)."""
    batches = batches.drop_duplicates(["batch_id", "seq"])
    arrival = batches.groupby("batch_id").received_at.min()
    out = {}
    for batch_id in sorted(arrival.index, key=lambda b: (arrival[b], b)):
        rows = batches[batches.batch_id == batch_id]
        target = rows.target.iloc[0]
        kinds = KINDS[target]
        parsed = []
        for fields in rows.fields:
            fields = list(fields)
            ok = len(fields) == len(kinds) and all(fits(v, k) for v, k in zip(fields, kinds))
            has_key = len(fields) == len(kinds) and fields[0] is not None and fits(fields[0], "bigint")
            parsed.append((ok, int(fields[0]) if has_key else None, fields))
        counts = Counter(k for _, k, _ in parsed if k is not None)
        bad = 0
        for ok, key, fields in parsed:
            is_bad = (not ok) or key is None or counts[key] > 1 or key in keys[target]
            if ok:
                for pos, parent in PARENTS.get(target, []):
                    if fields[pos] is not None and int(fields[pos]) not in keys[parent]:
                        is_bad = True
            bad += is_bad
        if bad == 0:
            keys[target].update(k for _, k, _ in parsed)
        out[batch_id] = (target, len(rows), bad == 0, bad)
    return out


def judge_folder(folder: str) -> dict:
    keys = {
        t: set(pd.read_parquet(f"{folder}/{f}.parquet").iloc[:, 0].dropna().astype("int64")) for t, f in FILES.items()
    }
    return judge(keys, pd.read_parquet(f"{folder}/insert_batches.parquet"))
