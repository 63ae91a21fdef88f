"""Quality classifier: logistic regression over hashed word n-grams.

Weights are learnt with follow-the-regularised-leader updates, which keep most of them
at exactly zero; a text's score is the sparse dot product of its n-grams with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import Block, Hasher, blocks, hash_words, split_words

SLOTS_BITS = 18
MAX_TRAINING_ROWS = 20_000
PASSES = 3


@dataclass
class Settings:
    """Learning rates and penalties of the updates."""

    rate: float = 0.1
    smoothing: float = 1.0
    l1: float = 0.02
    l2: float = 0.1


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the lower-cased words and word pairs of each text, and where each text's begin."""
    words = split_words(block)
    codes = hash_words(block, words, lower=True)
    hasher = Hasher(codes)
    n = len(codes)
    pairs = np.zeros(n, dtype=np.uint64)
    pairs[: max(n - 1, 0)] = hasher.windows(2)
    last = words.offsets[1:][words.counts > 0] - 1
    pairs[last] = codes[last]
    shape = _shapes(block, words.starts, words.ends)
    slots = np.stack([codes, pairs, shape], axis=1) >> np.uint64(64 - SLOTS_BITS)
    return slots.astype(np.int64).ravel(), words.offsets * 3


def _shapes(block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word with letters and digits levelled, so that rare words share a slot."""
    values = SHAPE_VALUES[block.data]
    sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    kinds = sums[ends] - sums[starts]
    first, last = values[starts] if len(starts) else kinds, values[ends - 1] if len(ends) else kinds
    counts = [(kinds >> np.uint64(16 * k)) & np.uint64(0xFFFF) for k in range(4)]
    code = np.zeros(len(starts), dtype=np.uint64)
    for count in counts:
        code = code * np.uint64(5) + np.minimum(count, np.uint64(4))
    code = code * np.uint64(31) + np.log2(first.astype(np.float64) + 1).astype(np.uint64)
    code = code * np.uint64(67) + np.log2(last.astype(np.float64) + 1).astype(np.uint64)
    return (code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


#: One counter (16 bits each) for lower-case, upper-case, digits and other bytes.
SHAPE_VALUES = np.full(256, 1 << 48, dtype=np.uint64)
SHAPE_VALUES[97:123] = 1
SHAPE_VALUES[128:] = 1
SHAPE_VALUES[65:91] = 1 << 16
SHAPE_VALUES[48:58] = 1 << 32


def _weights(z: np.ndarray, n: np.ndarray, s: Settings) -> np.ndarray:
    """The weights that follow from the summed gradients: zero unless they exceed the penalty."""
    beyond = np.sign(z) * np.maximum(np.abs(z) - s.l1, 0)
    return -beyond / ((s.smoothing + np.sqrt(n)) / s.rate + s.l2)


def _normalised(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots with values of unit length, damped for repeated n-grams."""
    slot, times = np.unique(slots, return_counts=True)
    value = np.sqrt(times)
    return slot.astype(np.int32), (value / np.sqrt(max(len(slots), 1))).astype(np.float32)


def train(texts: pa.Array, labels: np.ndarray, settings: Settings = Settings(), passes: int = PASSES) -> np.ndarray:
    """Weights by slot; the last one is the bias."""
    rows = []
    for block in blocks(texts):
        slots, offsets = features(block)
        rows += [_normalised(slots[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    size = (1 << SLOTS_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    balance = {1: 0.5 / share, 0: 0.5 / (1 - share)}
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slot, value = np.append(rows[i][0], size - 1), np.append(rows[i][1], 1.0)
            weight = _weights(z[slot], n[slot], settings)
            error = (1 / (1 + np.exp(-np.clip(weight @ value, -35, 35))) - labels[i]) * balance[int(labels[i])]
            gradient = error * value
            squared = gradient * gradient
            z[slot] += gradient - (np.sqrt(n[slot] + squared) - np.sqrt(n[slot])) / settings.rate * weight
            n[slot] += squared
    return _weights(z, n, settings).astype(np.float32)


def fit(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "label",
    max_rows: int = MAX_TRAINING_ROWS,
) -> np.ndarray:
    """Learn from the texts of ``docs`` that ``labels`` (key, label) marks with 0 or 1.

    If there are more than ``max_rows`` labels, a random share of them is used.  This bound
    lets the labels be sent to the texts, and the sample be trained in one task.  Rows
    without a key or label are left out."""
    labels = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    share = max_rows / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000).limit(max_rows)
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "key")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if received:
            table = pa.Table.from_batches(received).combine_chunks()
            weights = train(table["text"], table["label"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], names=["weights"])

    learnt = sample.repartition(1).mapInArrow(learn, "weights binary").collect()
    if not learnt:
        return np.zeros((1 << SLOTS_BITS) + 1, dtype=np.float32)
    return np.frombuffer(bytes(learnt[0].weights), dtype=np.float32)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id and score, the probability of label 1, for every row; a NULL text counts as empty.

    The weights are broadcast: their number is fixed by SLOTS_BITS, whatever the data."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = shared.value
        for batch in batches:
            scores = np.zeros(len(batch))
            for block in blocks(batch.column(1)):
                slots, offsets = features(block)
                row = np.repeat(np.arange(len(block)), np.diff(offsets))
                pair, times = np.unique(row << SLOTS_BITS | slots, return_counts=True)
                row, slot = pair >> SLOTS_BITS, pair & ((1 << SLOTS_BITS) - 1)
                dot = np.bincount(row, np.sqrt(times) * weight[slot], len(block))
                length = np.sqrt(np.maximum(np.diff(offsets), 1))
                logit = np.clip(dot / length + weight[-1], -35, 35)
                scores[block.first : block.first + len(block)] = 1 / (1 + np.exp(-logit))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {id_type}, score double")
