"""How text filters interact: what each removes, alone, after others, and on average.

A document fails some of five filters, so a group of documents is described by 32 counts: how
many documents each set of filters (a *coalition*) removes together.  What a filter removes after
others is a difference of two of these counts.  Its fair share over all orders, the Shapley value,
is the exact solution of a least-squares problem: values of the filters that add up to what all
remove, and fit the counts of all coalitions under the Shapley kernel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import Block, blocks, hash_words, split_words
from orderlens.llm.repeats import NO_ID
from orderlens.llm.similar import distinct_sets
from orderlens.llm.storage import written

#: Few words, few different words, many capitals, symbols, copies of an earlier text.
FILTERS = "ABCDE"
COALITIONS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITAL_PERCENT = 5
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*|", dtype=np.uint8))
CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
#: UTF-8 bytes that continue a character.
CONTINUES = np.arange(256) & 0xC0 == 0x80

ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: The filter applied at each step of each order, and the coalition applied before it.
STEP_FILTER = np.array([[1 << FILTERS.index(f) for f in order] for order in ORDERS])
STEP_BEFORE = np.cumsum(STEP_FILTER, axis=1) - STEP_FILTER


def text_failures(block: Block) -> np.ndarray:
    """The filters that each text fails by itself, one bit for each of A to D."""
    n = len(block)
    words = split_words(block)
    doc = np.repeat(np.arange(n), words.counts)
    _, distinct = distinct_sets(hash_words(block, words), doc, n)

    def characters(kind: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(kind[block.data]))
        return sums[block.offsets[1:]] - sums[block.offsets[:-1]]

    length = np.diff(block.offsets) - characters(CONTINUES)
    failures = [
        words.counts < LEAST_WORDS,
        100 * np.diff(distinct) < LEAST_DISTINCT_PERCENT * words.counts,
        100 * characters(CAPITALS) > MOST_CAPITAL_PERCENT * length,
        characters(SYMBOLS) > 0,
    ]
    return sum(failed.astype(np.int32) << bit for bit, failed in enumerate(failures))


def failures(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", part: str = "source") -> DataFrame:
    """(doc, part, fails) for every row: its group and the filters it fails, one bit each.

    A text fails E if a smaller id has the same text anywhere in ``docs``.  NULL texts read as
    empty, a NULL id as the smallest and a NULL group as ''.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                data = memoryview(block.data)
                digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
                own = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc"), own.column("part"), pa.array(digests, pa.binary()), pa.array(text_failures(block))],
                    names=["doc", "part", "digest", "fails"],
                )

    rows = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.col(text).alias("text"),
    )
    found = written(rows.mapInArrow(run, "doc long, part string, digest binary, fails int"), "filter-failures")
    # the first of equal texts is found by digest and id together, so no group of copies meets in one task
    first = found.groupBy("digest").agg(F.min("doc").alias("doc")).withColumn("first", F.lit(True))
    return found.join(first, ["digest", "doc"], "left").select(
        "doc", "part", F.when(F.col("first"), F.col("fails")).otherwise(F.col("fails") + COPY).alias("fails")
    )


def shapley(removed: list[int]) -> list[Fraction]:
    """Each filter's Shapley value, given what every coalition removes.

    Minimises sum over coalitions S of kernel(S) * (removed[S] - sum of values in S)**2 under the
    condition that all values add up to removed[all].  The last unknown is the multiplier of
    that condition."""
    m = len(removed).bit_length() - 1
    rows = [[Fraction(0)] * (m + 2) for _ in range(m + 1)]
    for coalition in range(1, len(removed) - 1):
        size = coalition.bit_count()
        kernel = Fraction(m - 1, comb(m, size) * size * (m - size))
        inside = [i for i in range(m) if coalition >> i & 1]
        for i in inside:
            rows[i][m + 1] += kernel * removed[coalition]
            for j in inside:
                rows[i][j] += kernel
    for i in range(m):
        rows[i][m] = rows[m][i] = Fraction(1)
    rows[m][m + 1] = Fraction(removed[-1])
    for i in range(m + 1):
        pivot = next(r for r in range(i, m + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(m + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [rows[i][m + 1] for i in range(m)]


def _removals(fails: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How many documents each coalition removes."""
    coalitions = np.arange(COALITIONS)
    return ((fails & coalitions[:, None]) > 0) @ times


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = STEP_FILTER.shape
    after = STEP_BEFORE + STEP_FILTER
    for batch in batches:
        for row in batch.to_pylist():
            fails, total, good, toxic = (np.array([c[k] for c in row["counts"]]) for k in ("fails", "times", "good", "toxic"))
            removed = _removals(fails, total)
            lost = [_removals(fails, x) for x in (good, toxic)]
            orders = factorial(len(FILTERS))
            shares = {1 << i: int(value * orders) for i, value in enumerate(shapley(removed.tolist()))}
            here = removed[after] - removed[STEP_BEFORE]
            columns = {
                "part": np.full(steps, row["part"], dtype=object),
                "filter_order": np.repeat(ORDERS, len(FILTERS)).astype(object),
                "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)),
                "kept": total.sum() - removed[after],
                "removed": here,
                "redundant": removed[STEP_FILTER] - here,
                "unique_fails": removed[-1] - removed[COALITIONS - 1 - STEP_FILTER],
                "good_lost": lost[0][after] - lost[0][STEP_BEFORE],
                "toxic_lost": lost[1][after] - lost[1][STEP_BEFORE],
                "shapley": np.vectorize(shares.get)(STEP_FILTER),
            }
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in columns.values()], names=list(columns))


def audit_filters(
    docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", part: str = "source",
    good: str = "quality", toxic: str = "toxic",
) -> DataFrame:
    """What each filter does at each step of each of the 120 orders, for every group of documents.

    Columns: part, filter_order, step, then counts of documents: kept after the step, removed by
    it, redundant (they fail its filter but were removed before), unique_fails (they fail no other
    filter), good_lost and toxic_lost (removed here with that label), and shapley (what its filter
    removes, summed over all orders).  Documents without a label count as neither good nor toxic;
    of repeated labels, one is enough.  Without documents there are no rows.
    """
    marks = labels.groupBy(F.col(doc_id).cast("long").alias("doc")).agg(
        *(F.max(F.coalesce((F.col(c) == 1).cast("long"), F.lit(0))).alias(name) for c, name in ((good, "good"), (toxic, "toxic")))
    )
    found = failures(docs, text, doc_id, part).join(marks, "doc", "left")
    counts = found.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("times"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")),
    )
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "times", "good", "toxic")).alias("counts"))
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return parts.mapInArrow(_orders, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names))
