"""Draw the documents that look most like a target collection.

Every document's word n-grams are hashed to a fixed number of buckets.  A bucket's gain is the
log-ratio of its frequency in the target and in the corpus, and a document's weight is the sum
of its n-grams' gains.  Adding Gumbel noise to the weights and taking the highest sums draws
documents without replacement, in proportion to their importance.

The hash is CRC-32.  Without its start and end values it is linear: the checksum of a string
is the XOR of what each byte contributes at its distance from the end, with a constant for the
length.  Contributions come from a table, so numpy hashes all n-grams of many texts at once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import LOWER, Block, blocks, ranges
from orderlens.llm.repeats import NO_ID, restored_id
from orderlens.llm.storage import written

LONGEST = 3
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Longer strings are cut into blocks of this many bytes.
REACH = 128
#: So many bytes of n-grams are hashed at a time.
AT_ONCE = 1 << 18

#: Lower-case letters, digits and all bytes of other scripts; everything else separates words.
INSIDE = np.zeros(256, dtype=bool)
INSIDE[48:58] = INSIDE[65:91] = INSIDE[97:123] = INSIDE[128:] = True


def _contributions() -> np.ndarray:
    """What each byte (columns) adds to the checksum at each distance from the end (rows)."""
    zero = zlib.crc32(b"\0")
    table = np.array([zlib.crc32(bytes([b])) ^ zero for b in range(256)], dtype=np.uint32)
    rows = [table]
    for _ in range(REACH - 1):
        rows.append((rows[-1] >> np.uint32(8)) ^ table[rows[-1] & np.uint32(255)])
    return np.stack(rows)


CONTRIBUTIONS = _contributions()
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], dtype=np.uint32)


def _short_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XOR of the contributions of the bytes of each span, none empty or longer than REACH."""
    sizes = ends - starts
    until = np.cumsum(sizes)
    sums = np.empty(len(starts), dtype=np.uint32)
    table, low = CONTRIBUTIONS.ravel(), 0
    while low < len(starts):
        done = until[low] - sizes[low]
        high = max(int(np.searchsorted(until, done + AT_ONCE, side="right")), low + 1)
        own = sizes[low:high]
        first = until[low:high] - own - done
        at = np.arange(until[high - 1] - done)
        distance = np.repeat(first + own - 1, own) - at
        value = data[np.repeat(starts[low:high] - first, own) + at]
        sums[low:high] = np.bitwise_xor.reduceat(table[distance << 8 | value], first)
        low = high
    return sums


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span [start, end) of ``data``; no span is empty."""
    sizes = ends - starts
    short = sizes <= REACH
    out = np.empty(len(starts), dtype=np.uint32)
    out[short] = _short_sums(data, starts[short], ends[short]) ^ LENGTHS[sizes[short]]
    if short.all():
        return out
    # a long span is the sum of its blocks, each moved on by the blocks after it
    starts, ends, sizes = starts[~short], ends[~short], sizes[~short]
    pieces = -(-sizes // REACH)
    begin = np.cumsum(pieces) - pieces
    to_go = np.repeat(pieces, pieces) - (np.arange(pieces.sum()) - np.repeat(begin, pieces))
    block_end = np.repeat(ends, pieces) - (to_go - 1) * REACH
    sums = _short_sums(data, np.maximum(block_end - REACH, np.repeat(starts, pieces)), block_end)
    state = np.zeros(len(starts), dtype=np.uint32)
    for k in range(pieces.max()):
        open_ = np.flatnonzero(pieces > k)
        moved = state[open_]
        moved = np.bitwise_xor.reduce([CONTRIBUTIONS[REACH - 1 - i][moved >> np.uint32(8 * i) & np.uint32(255)] for i in range(4)])
        state[open_] = moved ^ sums[begin[open_] + k]
    lengths, place = np.unique(sizes, return_inverse=True)
    constants = np.array([zlib.crc32(bytes(int(n))) for n in lengths], dtype=np.uint32)
    out[~short] = state ^ constants[place]
    return out


def feature_buckets(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, the text of each, and the number of words of each text."""
    inside = np.zeros(len(block.data) + 2, dtype=bool)
    inside[1:-1] = INSIDE[block.data]
    first = np.zeros(len(block.data) + 1, dtype=bool)
    first[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (first | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (first | ~inside[1:]))
    words = np.diff(np.searchsorted(starts, block.offsets))
    # the words again, each followed by one space, so that an n-gram is one span
    sizes = ends - starts
    place = np.cumsum(sizes + 1) - sizes - 1
    data = np.full(int(sizes.sum()) + len(sizes), 32, dtype=np.uint8)
    data[ranges(place, sizes)] = LOWER[block.data[ranges(starts, sizes)]]
    doc = np.repeat(np.arange(len(block)), words)
    left = np.repeat(np.cumsum(words), words) - np.arange(len(doc))
    buckets, docs = [], []
    for n in range(1, LONGEST + 1):
        at = np.flatnonzero(left >= n)
        buckets.append(checksums(data, place[at], place[at + n - 1] + sizes[at + n - 1]) % np.uint32(BUCKETS))
        docs.append(doc[at])
    return np.concatenate(buckets), np.concatenate(docs), words


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall into each bucket.  Each task sends one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                counts += np.bincount(feature_buckets(block)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "times"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    found = texts.select(text).mapInArrow(run, "bucket long, times long")
    for row in found.groupBy("bucket").agg(F.sum("times").alias("times")).collect():
        counts[row.bucket] = row.times
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target and in the corpus, one
    n-gram added to every bucket of both."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratio = [(t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc, n_words, n_features, weight) for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                buckets, doc, words = feature_buckets(block)
                weight = np.zeros(len(block), dtype=np.int64)
                np.add.at(weight, doc, shared.value[buckets])
                columns = [
                    batch.column("doc").slice(block.first, len(block)), pa.array(words),
                    pa.array(np.bincount(doc, minlength=len(block))), pa.array(weight),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "n_words", "n_features", "weight"])

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc long, n_words long, n_features long, weight long")


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their place from the highest score down, ties to the smaller id.

    Rows are sorted in ranges; the number of rows of each range, a row per task, gives the place
    of its first row."""
    row = F.monotonically_increasing_id()
    order = [F.col("score").desc(), F.col("doc")]
    parts = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = written(parts.withColumn("range", F.shiftright(row, 33)).withColumn("place", row.bitwiseAND((1 << 33) - 1)), "ranges")
    sizes = sorted(parts.groupBy("range").count().collect())
    before = np.cumsum([0] + [size for _, size in sizes]).tolist()
    begins = rows.sparkSession.createDataFrame(
        [(part, begin) for (part, _), begin in zip(sizes, before)], "range long, begin long"
    )
    return parts.join(F.broadcast(begins), "range").withColumn("rank", F.col("begin") + F.col("place") + 1)


def resample(
    docs: DataFrame, target: DataFrame, text: str = "text", doc_id: str = "doc_id", target_text: str = "text",
    percent: int = PERCENT, seed: int = SEED,
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs``.

    ``rank`` counts the drawn documents from 1; the others have none.  ``percent`` of the
    documents with LEAST_WORDS words or more are drawn, those with the highest scores; ties go to
    the smaller id.  The noise depends on the seed and the id only.  NULL and empty texts weigh 0
    and are never drawn; a NULL id counts as the smallest.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    noise = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(restored_id().cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(noise, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    weighed = weigh(docs, gains, text, doc_id)
    weighed = written(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "weights")
    long_enough = F.col("n_words") >= LEAST_WORDS
    drawn = weighed.where(long_enough).count() * percent // 100
    ranked = _ranked(weighed.where(long_enough)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = ["doc", "n_features", "weight", "score", "rank"]
    rest = weighed.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(columns).unionByName(rest.select(columns)).select(restored_id().alias("doc_id"), *columns[1:])
