"""Find stretches of text that repeat, without comparing all pairs.

A *window* is a fixed number of consecutive units (words or bytes) of one
document.  Every window is filed under the least hash among its shorter k-mers.
Equal windows share that k-mer, so each window only ever meets windows of the
same k-mer.  Consecutive windows around the same k-mer form one *stretch*, which
is hashed as a whole: one row stands for dozens of windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import BYTE_VALUES, Block, Hasher, blocks, hash_words, ranges, sliding_min, split_words
from orderlens.llm.storage import written

NO_ID = -(1 << 63)
STRETCH = "anchor long, span long, doc long, start int, n int"


def word_units(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and where each document's words begin."""
    words = split_words(block)
    return hash_words(block, words), words.offsets


def byte_units(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUES[block.data], block.offsets


def cut_stretches(
    hasher: Hasher, offsets: np.ndarray, window: int, kmer: int, salt: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of windows whose least k-mer is the same one at the same place: that
    k-mer, the document's place in the block, the first window's position and the number
    of windows.  No two windows of a run are equal, as each lies differently around its k-mer."""
    codes = hasher.windows(kmer)
    if salt:
        codes = codes * np.uint64(2 * salt + 1)
    least = sliding_min(codes, window - kmer + 1)
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    at = ranges(offsets[:-1], counts)
    if not len(at):
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, none
    doc = np.repeat(np.arange(len(counts)), counts)
    least = least[at]
    new = np.ones(len(at), dtype=bool)
    passed = codes[at[:-1]] == least[:-1]
    new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | passed
    first = np.flatnonzero(new)
    return least[first], doc[first], at[first], np.diff(np.append(first, len(at)))


def identified(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """(doc, text) of every row; a missing id counts as the smallest, a missing text as empty."""
    return docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )


def stretches(texts: DataFrame, units: Callable, window: int, kmer: int) -> DataFrame:
    """The stretches of all documents; those with fewer units than a window have none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                values, offsets = units(block)
                hasher = Hasher(values)
                anchor, doc, at, n = cut_stretches(hasher, offsets, window, kmer)
                span = hasher.spans(at, at + n + window - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor.view(np.int64)),
                        pa.array(span.view(np.int64)),
                        pa.array(ids[block.first + doc]),
                        pa.array((at - offsets[doc]).astype(np.int32)),
                        pa.array(n.astype(np.int32)),
                    ],
                    names=["anchor", "span", "doc", "start", "n"],
                )

    return texts.mapInArrow(cut, STRETCH)


def repeated_stretches(found: DataFrame) -> DataFrame:
    """The stretches whose k-mer occurs again, written to the shared folder.

    ``branches`` tells whether different stretches run through the k-mer.  Counting by
    k-mer is partially aggregated before its shuffle, and the join splits skewed keys,
    so a passage in a third of all documents is no burden to a single task.
    """
    kmers = (
        found.groupBy("anchor")
        .agg(F.count("*").alias("times"), F.min("span").alias("low"), F.max("span").alias("high"))
        .where("times > 1")
        .select("anchor", (F.col("low") != F.col("high")).alias("branches"))
    )
    return written(found.join(written(kmers, "kmers"), "anchor"), "stretches")


def packed(texts: DataFrame) -> DataFrame:
    """(doc, packed): texts compressed for their way through a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            data = [compressor.compress(x.as_buffer()) for x in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(data, pa.binary())], names=["doc", "packed"])

    return texts.mapInArrow(pack, "doc long, packed binary")


def unpack(column: pa.Array) -> list[bytes]:
    """The bytes of packed texts."""
    expander = zstandard.ZstdDecompressor()
    return [expander.decompress(x.as_buffer()) for x in column]


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets of an array column; NULL reads as an empty list."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` units lie in at least one range [start, end); ends beyond ``n`` are cut."""
    depth = np.zeros(n + 1, dtype=np.int64)
    np.add.at(depth, np.minimum(starts, n), 1)
    np.add.at(depth, np.minimum(ends, n), -1)
    return np.cumsum(depth[:-1]) > 0


def by_document(spans: DataFrame, *columns: str) -> DataFrame:
    """One row per document with its spans as arrays, which its own length bounds."""
    return spans.groupBy("doc").agg(*(F.collect_list(c).alias(c) for c in columns))


def restored_id(column: str = "doc") -> Column:
    return F.when(F.col(column) != NO_ID, F.col(column))
