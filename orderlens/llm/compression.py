"""Language-model scores by prediction by partial matching.

The model is a trie of byte contexts with the counts of the bytes that followed them in
the training texts.  A byte is predicted from its longest context.  Where it never
followed that context, the model escapes to the next shorter one, with a probability that
grows with the number of different bytes seen there, and leaves out those bytes.

The trie grows with the corpus and is never gathered in one place.  Texts are dealt to
chunks.  Each chunk asks for the contexts and words that occur in it, once each, and gets
their values by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import LOWER, Block, blocks, hash_words, ranges, split_words
from orderlens.llm.repeats import identified, packed, restored_id, unpack
from orderlens.llm.storage import written

ORDER = 5
CHUNK_BYTES = 48 << 20
#: So many rows at most go to Spark at once, which holds them outside its heap.
ROWS = 1 << 17
#: So many texts are unpacked at a time.
SLICE = 256
#: A symbol takes 9 bits: 0 is the border of a text, others are bytes plus one.
BITS = 9
SYMBOLS = 257
#: Keys from here on are words, below are strings of ORDER + 1 symbols.
WORD = 1 << 62
END_OF_TEXT = WORD


def text_keys(block: Block, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The byte strings and the words of each text: keys, and where each text's begin.

    Every byte and the end of the text is a string with the ``order`` symbols before it.
    The last word of each text is its end."""
    n = np.diff(block.offsets)
    begin = block.offsets[:-1] + (order + 1) * np.arange(len(n)) + order
    symbols = np.zeros(len(block.data) + (order + 1) * len(n), dtype=np.int64)
    symbols[ranges(begin, n)] = LOWER[block.data].astype(np.int64) + 1
    strings = np.zeros(len(symbols), dtype=np.int64)
    for back in range(order + 1):
        strings[back:] |= symbols[: len(symbols) - back] << (BITS * back)
    strings = strings[ranges(begin, n + 1)]

    found = split_words(block)
    words = np.full(len(found.starts) + len(n), END_OF_TEXT, dtype=np.int64)
    word_offsets = found.offsets + np.arange(len(n) + 1)
    hashes = (hash_words(block, found, lower=True) >> np.uint64(2)).astype(np.int64) | WORD
    words[ranges(word_offsets[:-1], found.counts)] = np.maximum(hashes, WORD + 1)
    return strings, block.offsets + np.arange(len(n) + 1), words, word_offsets


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def count_keys(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """(key, times) over all texts: what the model learns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for block in blocks(batch.column("text")):
                strings, _, words, _ = text_keys(block, order)
                held += [np.unique(keys, return_counts=True) for keys in (strings, words)]
                size += len(held[-1][0]) + len(held[-2][0])
                if size > 2_000_000:
                    yield from in_parts(_counted(held))
                    held, size = [], 0
        if held:
            yield from in_parts(_counted(held))

    counted = texts.select("text").mapInArrow(run, "key long, times long")
    return counted.groupBy("key").agg(F.sum("times").alias("times"))


def _counted(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    keys, times = _summed(*(np.concatenate(x) for x in zip(*held)))
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times)], names=["key", "times"])


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys in order.  Sorting takes a tenth of the time that np.unique's hashing does."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, ROWS):
        yield batch.slice(start, ROWS)


class KeySet:
    """Distinct keys, merged as soon as those not yet merged outweigh them."""

    def __init__(self):
        self.parts: list[np.ndarray] = []
        self.waiting = 0

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(distinct(keys))
        self.waiting += len(self.parts[-1])
        if self.waiting > len(self.parts[0]) + (1 << 20):
            self.keys()

    def keys(self) -> np.ndarray:
        self.parts, self.waiting = [distinct(np.concatenate(self.parts))], 0
        return self.parts[0]


def packed_blocks(column: pa.Array) -> Iterator[Block]:
    """Blocks of packed texts, unpacked a few at a time; ``first`` counts from the first text."""
    for start in range(0, len(column), SLICE):
        for block in blocks(pa.array(unpack(column.slice(start, SLICE)), pa.binary())):
            block.first += start
            yield block


class Level:
    """All contexts of one length with the symbols that followed them."""

    def __init__(self, strings: np.ndarray, times: np.ndarray):
        self.strings, self.times = strings, times
        context = strings >> BITS
        self.first = np.flatnonzero(np.append(True, context[1:] != context[:-1])) if len(context) else context
        self.contexts = context[self.first]
        self.total = np.add.reduceat(times, self.first) if len(context) else times
        self.different = np.diff(np.append(self.first, len(context)))


def look_up(sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The value of each key, 0 where it is missing."""
    if not len(sorted_keys):
        return np.zeros(len(keys), dtype=np.int64)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, values[at], 0)


class Places:
    """Where each of many different keys stands in ``keys``.

    A hash table of places: texts ask for their keys in no order, and each step of a binary
    search would then wait for memory."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = max((2 * len(keys)).bit_length(), 4)
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.table = np.full(1 << bits, -1, dtype=np.int32)
        slots, places = self._slots(keys), np.arange(len(keys), dtype=np.int32)
        while len(places):
            free = self.table[slots] < 0
            self.table[slots[free]] = places[free]
            passed = self.table[slots] != places
            slots, places = (slots[passed] + 1) & self.last, places[passed]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> self.shift).view(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        found = self.table[slots]
        open_ = np.flatnonzero(self.keys[found] != keys)
        while len(open_):
            if found[open_].min() < 0:
                raise KeyError("a key is missing")
            slots[open_] = (slots[open_] + 1) & self.last
            found[open_] = self.table[slots[open_]]
            open_ = open_[self.keys[found[open_]] != keys[open_]]
        return found


def log_probabilities(strings: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 of the probability of each string's last symbol after the others.

    ``levels`` go from the longest context to none.  Whatever followed a context also
    followed its shorter ones, so the symbols to leave out are those of the level before."""
    score = np.zeros(len(strings))
    open_ = np.arange(len(strings))
    before = None
    for k, level in zip(range(len(levels) - 1, -1, -1), levels):
        own = strings[open_] & ((1 << BITS * (k + 1)) - 1)
        total = look_up(level.contexts, level.total, own >> BITS)
        different = look_up(level.contexts, level.different, own >> BITS)
        if before is not None:
            shorter = before.strings & ((1 << BITS * (k + 1)) - 1)
            times = look_up(level.strings, level.times, shorter)
            left_out = np.add.reduceat(times, before.first) if len(before.first) else times
            longer = (strings[open_] & ((1 << BITS * (k + 2)) - 1)) >> BITS
            total = total - look_up(before.contexts, left_out, longer)
            different = different - look_up(before.contexts, before.different, longer)
        times = look_up(level.strings, level.times, own)
        weight = np.maximum(total + different, 1)
        seen = times > 0
        share = np.where(seen, times, np.where(different > 0, different, weight))
        score[open_] += np.log10(share / weight)
        open_ = open_[~seen]
        before = level
    score[open_] -= np.log10(max(SYMBOLS - (len(before.strings) if before else 0), 1))
    return score


def _string_values(strings: DataFrame, order: int) -> DataFrame:
    """(key, value): the log10 probability of every string (key, times).

    Strings with the same two symbols before the last share all their contexts of two symbols
    or more.  They are at most 257**(order - 1), whatever the corpus, and go to one partition.
    The counts of shorter contexts (at most 257**2 rows) are sent to all tasks."""
    short = (
        strings.where("times > 0")
        .groupBy(F.col("key").bitwiseAND((1 << 2 * BITS) - 1).alias("string"))
        .agg(F.sum("times").alias("times"))
        .orderBy("string")
        .collect()
    )
    pairs = np.array([tuple(r) for r in short], dtype=np.int64).reshape(-1, 2)
    shared = strings.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not received:
            return
        table = pa.Table.from_batches(received)
        keys, times = _summed(table["key"].to_numpy(), table["times"].to_numpy())
        levels = []
        for k in range(order, 1, -1):
            known = times > 0
            levels.append(Level(*_summed(keys[known] & ((1 << BITS * (k + 1)) - 1), times[known])))
        pairs = shared.value
        levels.append(Level(pairs[:, 0], pairs[:, 1]))
        levels.append(Level(*_summed(pairs[:, 0] & ((1 << BITS) - 1), pairs[:, 1])))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(log_probabilities(keys, levels))], names=["key", "value"]
        )

    context = F.shiftright("key", BITS).bitwiseAND((1 << 2 * BITS) - 1)
    return strings.withColumn("context", context).repartition("context").select("key", "times").mapInArrow(
        run, "key long, value double"
    )


def score_texts(
    docs: DataFrame, training: DataFrame, text: str = "text", doc_id: str = "doc_id", order: int = ORDER
) -> DataFrame:
    """Scores of all rows of ``docs`` under a model of the texts of ``training``.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that the training texts
    have), train_tokens, base_score (log10 probability by word frequencies, half a count
    added to each) and score (log10 probability of the bytes and the end by the model).
    A-Z read as lower case.  A NULL text counts as empty and a NULL id as the smallest.
    """
    learnt = written(count_keys(identified(training, text, doc_id), order), "model")
    texts = identified(docs, text, doc_id)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc"), F.lit(size // CHUNK_BYTES + 1))
    dealt = packed(texts).withColumn("chunk", chunk)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, KeySet] = {}
        for batch in batches:
            chunks = batch.column("chunk").to_numpy(zero_copy_only=False)
            for c in np.unique(chunks):
                own = held.setdefault(int(c), KeySet())
                for block in packed_blocks(batch.column("packed").filter(pa.array(chunks == c))):
                    strings, _, words, _ = text_keys(block, order)
                    own.add(strings)
                    own.add(words)
        while held:
            c, own = held.popitem()
            keys = own.keys()
            yield from in_parts(
                pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), c)), pa.array(keys)], names=["chunk", "key"])
            )

    asked = written(dealt.repartition("chunk").mapInArrow(ask, "chunk long, key long"), "asked-keys")
    every = asked.select("key", F.lit(0).cast("long").alias("times")).distinct().unionByName(learnt)
    every = written(every.groupBy("key").agg(F.sum("times").alias("times")), "known-keys")
    words = every.where(F.col("key") >= WORD)
    n, v = words.where("times > 0").agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    values = words.select("key", F.col("times").cast("double").alias("value")).unionByName(
        _string_values(every.where(F.col("key") < WORD), order)
    )
    answers = asked.join(written(values, "values"), "key")

    def score(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        places, values = Places(answers["key"].to_numpy()), answers["value"].to_numpy()
        del answers
        rows = []
        ids = texts["doc"].to_numpy()
        for block in packed_blocks(texts["packed"].combine_chunks()):
            strings, string_offsets, words, word_offsets = text_keys(block, order)
            model = np.add.reduceat(values[places.of(strings)], string_offsets[:-1])
            times = values[places.of(words)]
            base = np.add.reduceat(np.log10((times + 0.5) / (n + 0.5 * (v + 1))), word_offsets[:-1])
            known = np.add.reduceat((times > 0).astype(np.int64), word_offsets[:-1])
            own = ids[block.first : block.first + len(block)]
            rows.append((own, np.diff(word_offsets), known, np.full(len(own), n), base, model))
        columns = [pa.array(np.concatenate(x)) for x in zip(*rows)]
        pa.default_memory_pool().release_unused()
        return pa.table(columns, names=["doc", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    done = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "doc long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return done.select(restored_id().alias("doc_id"), *done.columns[1:])
