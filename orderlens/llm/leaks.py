"""Find benchmark items inside training documents, with a few words changed or not.

A random walk (the CGK embedding) copies a word sequence, repeating words at random.  Two
sequences that differ by few insertions, deletions and replacements soon walk in step
again, so that their copies agree in most places.  Some places of the copy, chosen at
random, make a bucket key.  Several walks with different places find nearly all matches,
and the exact edit distance settles each.  Longer items take more walks, as many as it
takes to find at least nine in ten of the matches with the most changes allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from orderlens.llm.arrays import BYTE_VALUES, LOWER, Block, Hasher, blocks, mix, ranges

DISTANCE = 0.2
PLACES = 2
#: Windows are as long as the items, rounded down to a multiple of this many words.
STEP = 8
#: Items are sent to all tasks in groups of at most this many bytes.
ITEM_BYTES = 8 << 20
#: So many windows are looked at together.
CANDIDATES = 20_000
#: Shorter items are too common in part; they are only found word for word.
LEAST_WORDS = 8
#: Items of at most this many words are compared many at a time, as their places fit one number.
WORD_BITS = 64

#: Letters, digits and all bytes of other scripts; everything else separates words.
INSIDE = np.zeros(256, dtype=bool)
INSIDE[48:58] = INSIDE[65:91] = INSIDE[97:123] = INSIDE[128:] = True


def plain_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-cased words without punctuation, and where each text's begin."""
    n = len(block.data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = INSIDE[block.data]
    first = np.zeros(n + 1, dtype=bool)
    first[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (first | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (first | ~inside[1:]))
    data = LOWER[block.data]
    # the second byte of accented Latin capitals, which differ from small ones by one bit
    capital = np.flatnonzero((block.data[:-1] == 0xC3) & (block.data[1:] >= 0x80) & (block.data[1:] < 0x9F)) + 1
    data[capital] |= 0x20
    return Hasher(BYTE_VALUES[data]).spans(starts, ends), np.searchsorted(starts, block.offsets)


def walk_keys(words: np.ndarray, starts: np.ndarray, length: int, walk: int) -> np.ndarray:
    """The bucket key of each window of ``length`` words, by one of the walks."""
    draw = np.random.default_rng([walk, length])
    places = np.sort(draw.choice(2 * length, PLACES, replace=False))
    at = np.zeros(len(starts), dtype=np.int64)
    key = np.full(len(starts), length * 1000 + walk, dtype=np.uint64)
    for step in range(places[-1] + 1):
        word = np.where(at < length, words[np.minimum(starts + at, len(words) - 1)], np.uint64(0))
        if step in places:
            key = mix(key * np.uint64(31) + word)
        seed = np.uint64(int(draw.integers(1 << 62)) * 2 + 1)
        at += ((word * seed) >> np.uint64(63)).astype(np.int64)
    return key


def walks_of(length: int) -> int:
    """How many walks find nine in ten of the changed copies of an item of ``length`` words.

    Two places of a walk agree with a probability that falls with the length, as changes add
    up along the way; the figures were fitted to made-up items with a fifth of all words changed."""
    return 10 + length // 8


def edit_distance(one: dict[int, int], size: int, two: list[int]) -> int:
    """Fewest insertions, deletions and replacements of words that turn one text into a prefix
    of another (what follows there is free).

    ``one`` holds the places of each word of the first text, of ``size`` words, as bits.  The
    differences between neighbouring cells of the distance table are kept in the bits of a few
    integers, so that a whole column takes a few operations (Myers' algorithm)."""
    every, last = (1 << size) - 1, 1 << size - 1
    up, down, apart = every, 0, size
    least = apart
    for word in two:
        equal = one.get(word, 0)
        flat = ((((equal & up) + up) ^ up) | equal | down) & every
        right, left = down | ~(flat | up) & every, flat & up
        apart += bool(right & last) - bool(left & last)
        right = right << 1 | 1
        up, down = (left << 1 | ~(flat | right)) & every, right & flat
        least = min(least, apart)
    return least


def edit_distances(equal: np.ndarray, width: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``edit_distance`` of many pairs at once, whose first texts have at most WORD_BITS words.

    ``equal[i]`` holds, for each pair, where the i-th word of its second text, of ``width`` words,
    stands in its first, of ``size`` words."""
    one = np.uint64(1)
    every, last = np.uint64(2**WORD_BITS - 1) >> (WORD_BITS - size).astype(np.uint64), one << (size - 1).astype(np.uint64)
    up, down, apart = every.copy(), np.zeros_like(every), size.copy()
    least = apart.copy()
    for column, equals in enumerate(equal):
        flat = ((((equals & up) + up) ^ up) | equals | down) & every
        right, left = down | ~(flat | up) & every, flat & up
        apart += ((right & last) != 0).astype(np.int64) - ((left & last) != 0)
        right = right << one | one
        up, down = (left << one | ~(flat | right)) & every, right & flat
        least = np.where(column < width, np.minimum(least, apart), least)
    return least


def word_places(words: np.ndarray) -> dict[int, int]:
    """For each word, the places where it stands, as bits."""
    places: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


@dataclass
class Items:
    """Benchmark items as word hashes, filed by length under the keys of all walks, or under
    the hash of all their words if they are short."""

    sizes: np.ndarray
    places: list[dict[int, int]]
    members: np.ndarray
    member_places: np.ndarray
    pairs: np.ndarray
    keys: dict[int, list[tuple[np.ndarray, np.ndarray]]]
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def file_items(texts: list[str]) -> Items:
    words = []
    for block in blocks(pa.array(texts, pa.string())):
        codes, offsets = plain_words(block)
        words += [codes[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    lengths = np.where(sizes >= LEAST_WORDS, sizes // STEP * STEP, sizes)

    def filed(key: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(key)
        return key[order], own[order]

    keys, short = {}, {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths == length)
        joined = np.concatenate([words[i] for i in own])
        starts = np.cumsum([0, *(len(words[i]) for i in own[:-1])])
        if length < LEAST_WORDS:
            short[length] = filed(Hasher(joined).spans(starts, starts + length), own)
        else:
            keys[length] = [filed(walk_keys(joined, starts, length, walk), own) for walk in range(walks_of(length))]
    pairs = [Hasher(w).windows(2) for w in words if len(w) >= LEAST_WORDS]
    places = [word_places(w) for w in words]
    place = np.concatenate([np.arange(size) for size in sizes] or [np.zeros(0, np.int64)])
    bits = np.where(place < WORD_BITS, np.uint64(1) << (place % WORD_BITS).astype(np.uint64), np.uint64(0))
    members = member_keys(np.concatenate(words or [np.zeros(0, np.uint64)]), np.repeat(np.arange(len(words)), sizes))
    order = np.argsort(members)
    members, first = np.unique(members[order], return_index=True)
    bits = np.bitwise_or.reduceat(bits[order], first) if len(first) else bits
    return Items(sizes, places, members, bits, np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.uint64), keys, short)


def member_keys(words: np.ndarray, items: np.ndarray) -> np.ndarray:
    """One hash for a word and the item that it stands in."""
    return mix(words + items.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def close_enough(
    found: np.ndarray, words: np.ndarray, end: np.ndarray, items: Items, distance: float
) -> list[tuple[int, int, int]]:
    """(start, item, edit distance) of those (start, item) that match."""
    start, item = found.T
    size = items.sizes[item]
    most = (distance * size).astype(np.int64)
    width = np.minimum(size + most, end[start] - start)
    keys = member_keys(words[ranges(start, width)], np.repeat(item, width))
    place = np.minimum(np.searchsorted(items.members, keys), len(items.members) - 1)
    inside = items.members[place] == keys
    # a match keeps most of the item's words, in whatever order
    likely = np.add.reduceat(inside.astype(np.int64), np.cumsum(width) - width) >= size - most
    apart = size.copy()
    few = np.flatnonzero(likely & (size <= WORD_BITS))
    if len(few):
        row = np.full(len(found), -1)
        row[few] = np.arange(len(few))
        row = np.repeat(row, width)
        column = ranges(np.zeros_like(width), width)
        equal = np.zeros((width[few].max(), len(few)), dtype=np.uint64)
        known = inside & (row >= 0)
        equal[column[known], row[known]] = items.member_places[place[known]]
        apart[few] = edit_distances(equal, width[few], size[few])
    for i in np.flatnonzero(likely & (size > WORD_BITS)).tolist():
        text = words[start[i] : start[i] + width[i]].tolist()
        apart[i] = edit_distance(items.places[item[i]], int(size[i]), text)
    match = apart <= most
    return list(zip(start[match].tolist(), item[match].tolist(), apart[match].tolist()))


def same_keys(filed: tuple[np.ndarray, np.ndarray], key: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
    """(start, item) wherever a window has the key of an item."""
    keys, owners = filed
    low, high = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
    return {(int(starts[w]), int(item)) for w in np.flatnonzero(high > low) for item in owners[low[w] : high[w]]}


def matches(block: Block, items: Items, distance: float) -> list[tuple[int, int, int, int]]:
    """(text, item, first word, edit distance) of the best match of each item in each text."""
    words, offsets = plain_words(block)
    doc = np.repeat(np.arange(len(block)), np.diff(offsets))
    end = offsets[1:][doc]
    position = np.arange(len(words))
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for length, filed in items.short.items():
        starts = np.flatnonzero(position + length <= end)
        for start, item in sorted(same_keys(filed, Hasher(words).spans(starts, starts + length), starts)):
            best.setdefault((int(doc[start]), item), (0, start))
    if len(words) > 1 and len(items.pairs):
        pairs = Hasher(words).windows(2)
        place = np.minimum(np.searchsorted(items.pairs, pairs), len(items.pairs) - 1)
        known = np.concatenate([[0], np.cumsum(items.pairs[place] == pairs), [0]])
        known[-1] = known[-2]
        for length, walks in items.keys.items():
            # an edit breaks two of an item's word pairs and pushes one out of the window at most,
            # so that fewer known pairs than this rule a match out
            until = np.minimum(position + length, end)
            starts = np.flatnonzero(known[until] - known[position] >= (1 - 3 * distance) * length - 2)
            found = set()
            for walk, filed in enumerate(walks if len(starts) else []):
                found |= same_keys(filed, walk_keys(words, starts, length, walk), starts)
            candidates = np.array(sorted(found), dtype=np.int64).reshape(-1, 2)
            groups = range(0, len(candidates), CANDIDATES)
            for i in groups:
                for start, item, apart in close_enough(candidates[i : i + CANDIDATES], words, end, items, distance):
                    pair = int(doc[start]), item
                    best[pair] = min(best.get(pair, (apart, start)), (apart, start))
    return [(text, item, start - int(offsets[text]), apart) for (text, item), (apart, start) in sorted(best.items())]


def _item_groups(benchmark: DataFrame, item_id: str, item_text: str) -> Iterator[list[tuple]]:
    """(id, text) of all items, in groups small enough to be sent to every task."""
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 2 * size // ITEM_BYTES + 1
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group)
        yield [(r.item, r.text) for r in own.orderBy("item", "text").collect()]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id",
    item_text: str = "text", distance: float = DISTANCE,
) -> DataFrame:
    """(doc_id, item_id, first_word, edits): the benchmark items that a document contains.

    Words are compared without case and punctuation; up to ``distance`` of an item's words may
    be inserted, deleted or replaced.  first_word is the place of the best match.  Items with
    fewer than LEAST_WORDS words are found word for word; items without words and NULL or empty
    texts match nothing.  Repeated rows of either table match each on its own.  A benchmark larger
    than ITEM_BYTES is searched in groups, one after the other.
    """
    types = docs.select(doc_id).schema[0].dataType.simpleString(), benchmark.select(item_id).schema[0].dataType
    schema = f"doc_id {types[0]}, item_id {types[1].simpleString()}, first_word int, edits int"
    found = None
    for rows in _item_groups(benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(rows)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names = pa.array([item for item, _ in shared.value], to_arrow_type(types[1]))
            filed = file_items([item for _, item in shared.value])
            for batch in batches:
                for block in blocks(batch.column(1)):
                    hits = matches(block, filed, distance)
                    if hits:
                        doc, item, start, apart = (pa.array(x, pa.int32()) for x in zip(*hits))
                        own = batch.column(0).slice(block.first).take(doc)
                        yield pa.RecordBatch.from_arrays([own, names.take(item), start, apart], names=["doc_id", "item_id", "first_word", "edits"])

        part = docs.select(doc_id, text).mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text", distance: float = DISTANCE
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, as ``find_leaks`` finds them.

    Each row is judged by its own text in one pass, whatever its id; NULL and empty texts stay."""
    column = docs.columns.index(text)
    for rows in _item_groups(benchmark, item_text, item_text):
        shared = docs.sparkSession.sparkContext.broadcast([item for _, item in rows])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            filed = file_items(shared.value)
            for batch in batches:
                clean = np.ones(len(batch), dtype=bool)
                for block in blocks(batch.column(column)):
                    clean[[block.first + hit[0] for hit in matches(block, filed, distance)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
