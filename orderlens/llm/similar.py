"""Similarity join of documents by the Jaccard similarity of their word n-grams.

A document's n-grams are dealt to a number of words, and each n-gram changes one of them.
Similar sets differ in few elements, and a set gets more words than that: by the pigeonhole
principle at least one word is equal.  Documents meet at equal words, in bands of similar
size.  There, parity sketches, in which each n-gram flips one bit, differ in at most as many
bits as the sets differ in elements, which rules most pairs out before they are compared
exactly.  No similar pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import Block, Hasher, blocks, hash_words, mix, ranges, split_words
from orderlens.llm.components import components
from orderlens.llm.repeats import identified, lists, packed, restored_id, unpack
from orderlens.llm.storage import passing_tables, written

SIZE = 3
PERCENT = 90
BAND_GROWTH = 1.25
#: Sets that share this much lie in the same size band or in neighbouring ones.
LEAST_PERCENT = 80
MEETING = 1000
#: So many texts are turned into sets at a time.
SLICE = 256


def ngram_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of lower-cased words of each text, as sorted hashes, and where each
    text's begin.  A text with fewer words is one n-gram; one without words has none."""
    words = split_words(block)
    hasher = Hasher(hash_words(block, words, lower=True))
    whole = np.flatnonzero((words.counts > 0) & (words.counts < size))
    n = np.maximum(words.counts - size + 1, 0)
    at = ranges(words.offsets[:-1], n)
    codes = np.concatenate([hasher.windows(size)[at], hasher.spans(words.offsets[whole], words.offsets[whole + 1])])
    return distinct_sets(codes, np.concatenate([np.repeat(np.arange(len(block)), n), whole]), len(block))


def distinct_sets(codes: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes of each of ``n`` texts in order, and where each text's begin."""
    order = np.lexsort((codes, doc))
    codes, doc = codes[order], doc[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (doc[1:] != doc[:-1])
    return codes[new], np.searchsorted(doc[new], np.arange(n + 1))


def band_edges() -> np.ndarray:
    """Set sizes at which bands begin."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_GROWTH)))
    return np.array(edges)


def most_different(total: np.ndarray | int, percent: int) -> np.ndarray | int:
    """In how many elements two sets of ``total`` elements together can differ and be similar."""
    return total * (100 - percent) // (100 + percent)


def parity_words(codes: np.ndarray, doc: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sketches of all sets end to end, and where each begins; ``words`` is their length."""
    begin = np.concatenate([[0], np.cumsum(words)])
    sketch = np.zeros(begin[-1], dtype=np.uint64)
    place = begin[doc] + ((codes >> np.uint64(20)) % words[doc].astype(np.uint64)).astype(np.int64)
    np.bitwise_xor.at(sketch, place, np.uint64(1) << (codes & np.uint64(63)))
    return sketch, begin


def meeting_keys(codes: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(key, place of the set) for the words at which each set can meet similar ones, in its own
    size band and, if larger similar sets lie in the next one, in that too.

    A key is the XOR of all hashes dealt to a word.  There are a tenth more words than similar
    sets can differ in.  Words without an element are equal in unrelated sets, so they only count
    for sets that have no more other words than that: any two similar sets with more of them
    also agree in one of those."""
    edges = band_edges()
    n = np.diff(offsets)
    doc = np.repeat(np.arange(len(n)), n)
    own = np.searchsorted(edges, n, side="right") - 1
    above = np.searchsorted(edges, n * 100 // percent, side="right") - 1
    keys, places = [], []
    for band, takes_part in ((own, n > 0), (above, (n > 0) & (above > own))):
        differ = most_different(2 * (edges[band + 1] - 1), percent)
        words = np.where(takes_part & (differ > 0), differ + differ // 10 + 1, 0)
        used = np.flatnonzero(words[doc] > 0)
        begin = np.concatenate([[0], np.cumsum(words)])
        place = np.repeat(np.arange(len(n)), words)
        slot = np.arange(begin[-1]) - begin[place]
        word = begin[doc[used]] + (mix(codes[used]) % words[doc[used]].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(begin[-1], dtype=np.uint64)
        np.bitwise_xor.at(sums, word, codes[used])
        filled = np.zeros(begin[-1], dtype=bool)
        filled[word] = True
        few = np.bincount(place[filled], minlength=len(n)) <= differ
        meets = filled | few[place]
        place = place[meets]
        keys.append(mix(mix(sums[meets]) + (band[place] << 32 | slot[meets]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        places.append(place)
    return np.concatenate(keys), np.concatenate(places)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def linked(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Verified links that connect whatever is connected among the sets (``right``: only links
    from ``left`` to ``right``, numbered after ``left``).  Links that close a circle are left out."""
    sets = left + (right or [])
    root = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    words = int(most_different(2 * sizes.max(), percent)) + 1
    doc = np.repeat(np.arange(len(sets)), sizes)
    sketch, _ = parity_words(np.concatenate(sets), doc, np.full(len(sets), words))
    sketch = sketch.reshape(len(sets), words)
    links = []
    for x in range(len(left) if right else len(sets) - 1):
        others = np.arange(len(left) if right else x + 1, len(sets))
        others = others[root[others] != root[x]]
        if not len(others):
            continue
        most = most_different(sizes[x] + sizes[others], percent)
        others = others[np.abs(sizes[others] - sizes[x]) <= most]
        apart = np.bitwise_count(sketch[others] ^ sketch[x]).sum(axis=1)
        for y in others[apart <= most_different(sizes[x] + sizes[others], percent)]:
            if root[x] != root[y] and similar(sets[x], sets[y], percent):
                root[root == root[y]] = root[x]
                links.append((x, int(y)))
    return links


def _keys(texts: DataFrame, size: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy(zero_copy_only=False)
            for block in blocks(pa.array(unpack(batch.column("packed")), pa.binary())):
                key, place = meeting_keys(*ngram_sets(block, size), percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(ids[block.first + place])], names=["key", "doc"]
                )

    return texts.select("doc", "packed").mapInArrow(run, "key long, doc long")


def common_elements(codes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many elements the sets ``left[k]`` and ``right[k]`` share, for all k at once."""
    sizes = np.diff(offsets)
    sets = np.concatenate([left, right])
    pair = np.repeat(np.tile(np.arange(len(left)), 2), sizes[sets])
    keys = codes[ranges(offsets[sets], sizes[sets])] ^ mix(pair.astype(np.uint64))
    order = np.argsort(keys)
    keys = keys[order]
    return np.bincount(pair[order[1:][keys[1:] == keys[:-1]]], minlength=len(left))


def flat_sets(texts: pa.Array, of_block: Callable[[Block], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sets of all texts end to end, and where each begins."""
    found = [of_block(block) for block in blocks(texts)]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in found])
    return np.concatenate([codes for codes, _ in found]), np.append(0, np.cumsum(sizes))


def _compared(seats: DataFrame, sets_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], percent: int) -> DataFrame:
    """Compare the texts of each meeting (key, i, j), all of which are in one partition.

    Most meetings are of two texts; those of a slice are compared at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        meeting = None
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                some = batch.slice(start, SLICE)
                at = np.stack([some.column(c).to_numpy() for c in ("key", "i", "j")])
                doc, part = (some.column(c).to_numpy() for c in ("doc", "part"))
                codes, offsets = sets_of(some.column("packed"))
                begin = np.flatnonzero(np.append(True, (at[:, 1:] != at[:, :-1]).any(axis=0)))
                end = np.append(begin[1:], len(some))
                goes_on = meeting == at[:, 0].tolist()
                alone = (end - begin == 2) & (end < len(some)) & ~(goes_on & (begin == 0))
                left = begin[alone]
                left = left[(at[1, left] == at[2, left]) | (part[left] != part[left + 1])]
                common = common_elements(codes, offsets, left, left + 1)
                same = 100 * common >= percent * (offsets[left + 2] - offsets[left] - common)
                if same.any():
                    yield _links(doc[left[same]], doc[left[same] + 1])
                for low, high in zip(begin[~alone], end[~alone]):
                    if at[:, low].tolist() != meeting:
                        yield from compare(meeting, waiting)
                        meeting, waiting = at[:, low].tolist(), []
                    waiting += [(int(part[k]), int(doc[k]), codes[offsets[k] : offsets[k + 1]].copy()) for k in range(low, high)]
        yield from compare(meeting, waiting)

    def compare(meeting: list | None, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if len(rows) < 2:
            return
        _, i, j = meeting
        rows.sort(key=lambda r: r[:2])
        sets = [codes for _, _, codes in rows]
        border = sum(r[0] == i for r in rows)
        if i != j and border in (0, len(rows)):
            return
        found = linked(sets, None, percent) if i == j else linked(sets[:border], sets[border:], percent)
        if found:
            a, b = zip(*((rows[x][1], rows[y][1]) for x, y in found))
            yield _links(a, b)

    return seats.mapInArrow(run, "a long, b long")


def _links(a: np.ndarray | tuple, b: np.ndarray | tuple) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def links_of_meetings(
    guests: DataFrame, texts: DataFrame, sets_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], percent: int
) -> DataFrame:
    """Links (a, b) that connect the similar ones among all texts that meet at a key.

    ``guests`` (doc, key) are distinct and written, ``texts`` holds (doc, packed), and ``sets_of``
    turns packed texts into sets of hashes.  A meeting of many texts is split into blocks that
    are compared pairwise in separate tasks; only connecting links leave a task.
    """
    sizes = guests.groupBy("key").agg(F.ceil(F.count("*") / MEETING).cast("int").alias("parts"))
    invited = (
        guests.join(written(sizes, "meeting-sizes"), "key")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("key", "parts")).alias("invited"))
    )
    seats = texts.join(invited, "doc").select("doc", "packed", F.explode("invited").alias("at"))
    part = F.pmod(F.xxhash64("doc"), F.col("at.parts")).cast("int")
    seats = seats.select("doc", "packed", F.col("at.key").alias("key"), F.col("at.parts").alias("parts"), part.alias("part"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    seats = seats.select("*", other.alias("other")).select(
        "key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "doc", "part", "packed"
    )
    return _compared(seats.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j"), sets_of, percent)


def similar_documents(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = SIZE, percent: int = PERCENT
) -> DataFrame:
    """doc_id, n_shingles and component_id for every row; ``percent`` is at least LEAST_PERCENT.

    Two documents are linked when their sets of ``size``-word n-grams share ``percent`` of
    all their elements or more; component_id is the smallest id that a document reaches by
    links.  A NULL or empty text has no n-grams and no links.  A NULL id counts as the smallest.

    Equal sets are joined by their hash first; the others meet at equal words of their sketches.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"similar sets of less than {LEAST_PERCENT} % can lie in bands that never meet")
    texts = identified(docs, text, doc_id)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                codes, offsets = ngram_sets(block, size)
                sums = [np.append(np.uint64(0), np.cumsum(x, dtype=np.uint64)) for x in (codes, mix(codes))]
                values = [pa.array((s[offsets[1:]] - s[offsets[:-1]]).astype(np.uint64).view(np.int64)) for s in sums]
                doc = batch.column("doc").slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([doc, pa.array(np.diff(offsets)), *values], names=["doc", "n", "one", "two"])

    every = written(texts.mapInArrow(describe, "doc long, n long, one long, two long"), "set-codes")
    same = ["n", "one", "two"]
    sets = written(every.where("n > 0").groupBy(*same).agg(F.min("doc").alias("first")), "sets")
    with passing_tables(docs.sparkSession):
        roots = written(components(_links_of_sets(texts, sets, size, percent)), "set-roots", lasting=True)
    classes = sets.join(roots, F.col("first") == F.col("node"), "left").select(
        *same, F.coalesce("root", "first").alias("root")
    )
    joined = every.join(written(classes, "classes"), same, "left")
    return joined.withColumn("component", F.coalesce("root", "doc")).select(
        restored_id().alias("doc_id"), F.col("n").alias("n_shingles"), restored_id("component").alias("component_id")
    )


def _links_of_sets(texts: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar ones among the first texts of all different ``sets``."""
    distinct = written(packed(texts).join(sets.select(F.col("first").alias("doc")), "doc"), "distinct-texts")
    # nearly all keys stand alone; making them twice takes less than storing them or sending
    # more than the bare key to be counted
    keys = _keys(distinct, size, percent)
    shared = written(keys.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    seats = written(keys.join(shared, "key"), "seats")
    # similar documents meet at many words, mostly with the same first document; these
    # meetings become one, so that a text travels once for all of them
    first = written(seats.groupBy("key").agg(F.min("doc").alias("first")), "meetings")
    guests = written(seats.join(first, "key").select("doc", F.col("first").alias("key")).distinct(), "guests")

    def sets_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flat_sets(pa.array(unpack(column), pa.binary()), lambda block: ngram_sets(block, size))

    return links_of_meetings(guests, distinct, sets_of, percent)
