"""Removal of byte strings that occurred before, found with suffix arrays.

Stretches of text that repeat as a whole are settled by their hashes.  Where a
k-mer has different surroundings, the surroundings go to shards, such that equal
windows meet in one shard.  Each shard sorts its suffixes by induced sorting and
reads off, with the common prefixes of neighbours, which windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import BYTE_VALUES, Hasher, blocks, ranges
from orderlens.llm.repeats import (
    by_document,
    byte_units,
    covered,
    cut_stretches,
    identified,
    lists,
    packed,
    repeated_stretches,
    restored_id,
    stretches,
    unpack,
)
from orderlens.llm.storage import written

WINDOW = 100
KMER = 32
SHARD_BYTES = 1 << 20


class InducedSort:
    """Suffix array of a sequence of small codes that ends with its only 0.

    Induced sorting scans buckets of equal first codes; each scan step handles all
    suffixes that a bucket holds so far at once.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        differs = np.flatnonzero(codes[:-1] != codes[1:])
        rises = codes[differs] < codes[differs + 1]
        #: Whether a suffix is smaller than the one after it.
        self.smaller = np.append(np.repeat(rises, np.diff(differs, prepend=-1)), True)
        self.leftmost = np.flatnonzero(self.smaller[1:] & ~self.smaller[:-1]) + 1
        self.sizes = np.bincount(codes)
        self.ends = np.cumsum(self.sizes)

    def _deal(self, order: np.ndarray, scanned: np.ndarray, smaller: bool, edge: np.ndarray) -> None:
        """Put the suffixes that begin one before ``scanned`` at the free edge of their buckets."""
        at = scanned[scanned > 0] - 1
        at = at[self.smaller[at] == smaller]
        if not len(at):
            return
        code = self.codes[at]
        by_code = np.argsort(code, kind="stable")
        at, code = at[by_code], code[by_code]
        counts = np.bincount(code, minlength=len(edge))
        rank = np.arange(len(at)) - (np.cumsum(counts) - counts)[code]
        if smaller:
            order[edge[code] - 1 - rank] = at
            edge -= counts
        else:
            order[edge[code] + rank] = at
            edge += counts

    def induce(self, leftmost: np.ndarray) -> np.ndarray:
        """Order of all suffixes, given the leftmost smaller ones in order."""
        order = np.full(len(self.codes), -1, dtype=np.int64)
        begin = self.ends - self.sizes
        edge = begin.copy()
        code = self.codes[leftmost]
        given = leftmost[np.argsort(code, kind="stable")]
        until = np.cumsum(np.bincount(code, minlength=len(edge)))
        present = np.flatnonzero(self.sizes)
        for c in present:
            done = begin[c]
            while done < edge[c]:
                done, scanned = edge[c], order[done : edge[c]]
                self._deal(order, scanned, False, edge)
            self._deal(order, given[until[c - 1] if c else 0 : until[c]], False, edge)
        larger_end, edge = edge, self.ends.copy()
        order[0], edge[0] = len(self.codes) - 1, 0
        for c in present[::-1]:
            done = self.ends[c]
            while done > edge[c]:
                done, scanned = edge[c], order[edge[c] : done][::-1]
                self._deal(order, scanned, True, edge)
            self._deal(order, order[begin[c] : larger_end[c]][::-1], True, edge)
        return order

    def suffixes(self, depth: int) -> np.ndarray:
        """All suffixes in order of their first ``depth`` codes at least.

        Leftmost smaller substrings, which are two codes apart at least, are sorted by one
        induction and named.  While names repeat, pairs of names are sorted and named in
        turn, each pass twice as deep.
        """
        leftmost = self.leftmost
        if len(leftmost) > 1:
            is_leftmost = np.zeros(len(self.codes), dtype=bool)
            is_leftmost[leftmost] = True
            order = self.induce(leftmost)
            order = order[is_leftmost[order]]
            place = np.searchsorted(leftmost, order)
            ends = np.append(leftmost[1:] + 1, leftmost[-1] + 1)
            spans = Hasher(BYTE_VALUES[self.codes & 255] + self.codes.astype(np.uint64)).spans(order, ends[place])
            name = np.empty(len(order), dtype=np.int64)
            name[place] = np.cumsum(np.append(0, spans[1:] != spans[:-1]))
            reach = 1
            while 2 * reach < depth and name.max() + 1 < len(name):
                pair = (name + 1) << 32
                pair[:-reach] |= name[reach:] + 1
                place = np.argsort(pair)
                pair = pair[place]
                name[place] = np.cumsum(np.append(0, pair[1:] != pair[:-1]))
                reach *= 2
            leftmost = leftmost[np.argsort(name, kind="stable")]
        return self.induce(leftmost)


def long_prefixes(codes: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """The permuted common-prefix table, cut to the bit that matters: by text position,
    whether a suffix shares ``length`` codes or more with the one before it in ``order``."""
    hashes = Hasher(BYTE_VALUES[codes & 255]).windows(length)
    shares = np.zeros(len(codes), dtype=bool)
    in_order = hashes[order]
    shares[order[1:]] = in_order[1:] == in_order[:-1]
    return shares


def repeated_windows(pieces: pa.Array, window: int) -> np.ndarray:
    """Whether each window repeats one before it, for the windows of all stretches in turn."""
    (block,) = blocks(pieces, 1 << 62)
    data, offsets = block.data, block.offsets
    lengths = np.diff(offsets)
    codes = np.zeros(len(data) + len(lengths) + 1, dtype=np.int16)
    begin = offsets[:-1] + np.arange(len(lengths))
    codes[ranges(begin, lengths)] = data.astype(np.int16) + 2
    codes[begin + lengths] = 1
    counts = np.maximum(lengths - window + 1, 0)
    starts = ranges(begin, counts)
    is_start = np.zeros(len(codes), dtype=bool)
    is_start[starts] = True
    order = InducedSort(codes).suffixes(window)
    order = order[is_start[order]]
    repeated = np.zeros(len(codes), dtype=bool)
    if len(order):
        group = np.flatnonzero(~long_prefixes(codes, order, window)[order])
        repeated[order] = True
        repeated[np.minimum.reduceat(order, group)] = False
    return repeated[starts]


def _surroundings(edges: DataFrame, texts: DataFrame, window: int, kmer: int) -> DataFrame:
    """(shard, doc, start, data): the bytes of the given stretches, cut once more by a second
    choice of k-mer, so that a frequent k-mer's surroundings spread over many shards."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy(zero_copy_only=False)
            starts, offsets = lists(batch.column("start"))
            counts, _ = lists(batch.column("n"))
            anchors, _ = lists(batch.column("anchor"))
            for i, data in enumerate(unpack(batch.column("packed"))):
                own = slice(offsets[i], offsets[i + 1])
                begin = starts[own].astype(np.int64)
                lengths = np.minimum(begin + counts[own] + window - 1, len(data)) - begin
                units = np.frombuffer(data, dtype=np.uint8)[ranges(begin, np.maximum(lengths, 0))]
                bounds = np.concatenate([[0], np.cumsum(np.maximum(lengths, 0))])
                second, piece, at, n = cut_stretches(Hasher(BYTE_VALUES[units]), bounds, window, kmer, salt=1)
                stretch = units.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(second.view(np.int64) ^ anchors[own][piece]),
                        pa.array(np.full(len(at), ids[i])),
                        pa.array((begin[piece] + at - bounds[piece]).astype(np.int32)),
                        pa.array([stretch[a:b] for a, b in zip(at.tolist(), (at + n + window - 1).tolist())], pa.binary()),
                    ],
                    names=["shard", "doc", "start", "data"],
                )

    wanted = by_document(edges, "anchor", "start", "n")
    return packed(texts).join(wanted, "doc").mapInArrow(fetch, "shard long, doc long, start int, data binary")


def meeting(shards: np.ndarray) -> np.ndarray:
    """Which rows share their shard with another row."""
    order = np.argsort(shards)
    same = np.diff(shards[order]) == 0
    met = np.zeros(len(shards), dtype=bool)
    met[order] = np.append(False, same) | np.append(same, False)
    return met


def _repeats_in_shards(surroundings: DataFrame, window: int) -> DataFrame:
    """(doc, start, n): runs of windows that repeat an earlier one of their shard.

    Windows of one stretch all differ, so a stretch that is alone in its shard repeats
    nothing and isn't sorted."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not received:
            return
        rows = pa.Table.from_batches(received)
        rows = rows.filter(pa.array(meeting(rows["shard"].to_numpy())))
        size = pc.sum(pc.binary_length(rows["data"])).as_py() or 0
        parts = size // SHARD_BYTES + 1
        part = rows["shard"].to_numpy().view(np.uint64) // np.uint64(7919) % np.uint64(parts)
        for k in range(parts):
            own = rows.filter(pa.array(part == k)).sort_by([("doc", "ascending"), ("start", "ascending")]).combine_chunks()
            if not own.num_rows:
                continue
            data = own["data"].combine_chunks()
            data = data.chunk(0) if isinstance(data, pa.ChunkedArray) else data
            counts = pc.binary_length(data).to_numpy(zero_copy_only=False).astype(np.int64) - window + 1
            repeated = repeated_windows(data, window)
            stretch = np.repeat(np.arange(len(counts)), counts)
            at = np.flatnonzero(repeated)
            if not len(at):
                continue
            new = np.ones(len(at), dtype=bool)
            new[1:] = (np.diff(at) > 1) | (np.diff(stretch[at]) > 0)
            run = np.flatnonzero(new)
            place = at[run] - (np.cumsum(counts) - counts)[stretch[at[run]]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(own["doc"].to_numpy()[stretch[at[run]]]),
                    pa.array((own["start"].to_numpy()[stretch[at[run]]] + place).astype(np.int32)),
                    pa.array(np.diff(np.append(run, len(at))).astype(np.int32)),
                ],
                names=["doc", "start", "n"],
            )

    return surroundings.repartition("shard").mapInArrow(find, "doc long, start int, n int")


def repeated_strings(texts: DataFrame, window: int = WINDOW, kmer: int = KMER) -> DataFrame:
    """(doc, start, n): runs of ``window``-byte strings that also start earlier, in a document
    with a smaller id or before in the same one."""
    edges = repeated_stretches(stretches(texts, byte_units, window, kmer))
    first = edges.groupBy("anchor", "span").agg(F.min(F.struct("doc", "start")).alias("first"))
    sourced = edges.join(written(first, "first-sources"), ["anchor", "span"]).withColumn("is_first", F.struct("doc", "start") == F.col("first"))
    whole = sourced.where("not is_first").select("doc", "start", "n")
    surroundings = _surroundings(sourced.where("branches and is_first"), texts, window, kmer)
    return whole.unionByName(_repeats_in_shards(surroundings, window))


def remove_repeated_strings(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW, kmer: int = KMER
) -> DataFrame:
    """Cut every byte that lies in a ``window``-byte string which also starts earlier.

    Returns doc_id, kept (the remaining bytes, which may cut a character), n_bytes,
    n_removed and n_spans (runs of removed bytes) for every row.  A NULL text counts as
    empty and a NULL id as the smallest; texts shorter than the window stay whole; rows
    with the same id count as one document.
    """
    texts = identified(docs, text, doc_id)
    spans = by_document(repeated_strings(texts, window, kmer), "start", "n")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, offsets = lists(batch.column("start"))
            counts, _ = lists(batch.column("n"))
            kept, figures = [], []
            for i, data in enumerate(unpack(batch.column("packed"))):
                n, removed, runs = len(data), 0, 0
                if offsets[i] < offsets[i + 1]:
                    begin = starts[offsets[i] : offsets[i + 1]].astype(np.int64)
                    gone = covered(begin, begin + counts[offsets[i] : offsets[i + 1]] + window - 1, n)
                    removed, runs = int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
                    data = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                kept.append(data)
                figures.append((n, removed, runs))
            n_bytes, n_removed, n_spans = (pa.array(x, pa.int64()) for x in (zip(*figures) if figures else ([], [], [])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(kept, pa.binary()), n_bytes, n_removed, n_spans],
                names=["doc", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    columns = "doc long, kept binary, n_bytes long, n_removed long, n_spans long"
    done = packed(texts).join(spans, "doc", "left").mapInArrow(cut, columns)
    return done.select(restored_id().alias("doc_id"), "kept", "n_bytes", "n_removed", "n_spans")
