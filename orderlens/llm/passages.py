"""Removal of long word passages that an earlier document already holds.

The corpus is read as a de Bruijn graph.  Short k-mers of words are its nodes,
sampled so that every window of ``window`` words holds one; the stretches of
windows around a node are its edges.  An edge seen once repeats nowhere and drops
out.  Where a node has a single edge, the path does not branch: the whole stretch
is common to all its sources, and the earliest keeps it.  Where edges branch, the
windows on them are told apart one by one, from the texts at their source
coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import Hasher, blocks, hash_words, ranges, split_words
from orderlens.llm.repeats import (
    by_document,
    covered,
    identified,
    lists,
    packed,
    repeated_stretches,
    restored_id,
    stretches,
    unpack,
    word_units,
)
from orderlens.llm.storage import written

WINDOW = 50
KMER = 10


def _branching_windows(edges: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """(anchor, code, doc, at): every window on the branching edges of their first documents."""

    def open_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy(zero_copy_only=False)
            anchors, offsets = lists(batch.column("anchor"))
            starts, _ = lists(batch.column("start"))
            counts, _ = lists(batch.column("n"))
            for block in blocks(pa.array(unpack(batch.column("packed")), pa.binary())):
                words = split_words(block)
                codes = Hasher(hash_words(block, words)).windows(window)
                own = slice(offsets[block.first], offsets[block.first + len(block)])
                doc = np.repeat(np.arange(len(block)), np.diff(offsets[block.first : block.first + len(block) + 1]))
                n = counts[own].astype(np.int64)
                at = ranges(starts[own].astype(np.int64), n)
                doc_of, anchor = np.repeat(doc, n), np.repeat(anchors[own], n)
                fits = at + window <= words.counts[doc_of]
                at, doc_of, anchor = at[fits], doc_of[fits], anchor[fits]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor),
                        pa.array(codes[words.offsets[doc_of] + at].view(np.int64)),
                        pa.array(ids[block.first + doc_of]),
                        pa.array(at.astype(np.int32)),
                    ],
                    names=["anchor", "code", "doc", "at"],
                )

    wanted = by_document(edges, "anchor", "start", "n")
    return texts.join(wanted, "doc").mapInArrow(open_edges, "anchor long, code long, doc long, at int")


def repeated_passages(texts: DataFrame, window: int = WINDOW, kmer: int = KMER) -> DataFrame:
    """(doc, start, n): runs of windows that also start in a document with a smaller id."""
    edges = repeated_stretches(stretches(texts, word_units, window, kmer))
    first = edges.groupBy("anchor", "span").agg(F.min("doc").alias("first"))
    sourced = edges.join(written(first, "first-sources"), ["anchor", "span"])
    whole = sourced.where("doc > first").select("doc", "start", "n")
    windows = written(
        _branching_windows(sourced.where("branches and doc = first"), packed(texts), window), "branching-windows"
    )
    shared = (
        windows.groupBy("anchor", "code")
        .agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
        .where("first < last")
        .select("anchor", "code", "first")
    )
    single = windows.join(written(shared, "shared-windows"), ["anchor", "code"]).where("doc > first")
    return whole.unionByName(single.select("doc", F.col("at").alias("start"), F.lit(1).alias("n")))


def remove_repeated_passages(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW, kmer: int = KMER
) -> DataFrame:
    """Cut every word that lies in ``window`` consecutive words which also occur in a
    document with a smaller id.

    Returns doc_id, text (the kept words joined by one space), n_words and n_removed for
    every row.  Words are separated by ASCII white space and compared as they are.  A NULL
    text counts as empty and a NULL id as the smallest; texts shorter than the window and
    repeats within one document stay; rows with the same id count as one document.
    """
    texts = identified(docs, text, doc_id)
    spans = by_document(repeated_passages(texts, window, kmer), "start", "n")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, offsets = lists(batch.column("start"))
            counts, _ = lists(batch.column("n"))
            kept, n_words, n_removed = [], [], []
            for i, data in enumerate(unpack(batch.column("packed"))):
                words = data.split()
                own = slice(offsets[i], offsets[i + 1])
                n_words.append(len(words))
                if offsets[i] < offsets[i + 1]:
                    begin = starts[own].astype(np.int64)
                    gone = covered(begin, begin + counts[own] + window - 1, len(words))
                    words = [words[k] for k in np.flatnonzero(~gone)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=["doc", "text", "n_words", "n_removed"],
            )

    done = packed(texts).join(spans, "doc", "left").mapInArrow(cut, "doc long, text string, n_words long, n_removed long")
    return done.select(restored_id().alias("doc_id"), "text", "n_words", "n_removed")
