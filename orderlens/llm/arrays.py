"""Vectorised splitting and hashing of text columns inside Spark tasks.

Texts arrive as Arrow string arrays.  They are handled as one flat byte array
per block of documents, so that numpy does the work for many documents at once
and no Python object is made for a word or a character.

Strings are hashed with polynomials modulo 2**64: every unit (byte or word) is
mapped to a random-looking 64-bit value, multiplied by a power of an odd base
and summed up, so the hash of any stretch is a difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


#: A random-looking value for each byte, as they are and with A-Z lower-cased.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_VALUES = BYTE_VALUES[LOWER]


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, BLOCK_BYTES + 1)
        have = np.full(size, base & _MASK, dtype=np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if size > 4 * BLOCK_BYTES:
            return have
        _powers[base] = have
    return have[:n]


class Hasher:
    """Hashes of any stretches of one sequence of 64-bit unit values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * powers(_BASE, n), out=self.sums[1:])
        self.shift = powers(_INVERSE, n + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash for each stretch [start, end)."""
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def windows(self, size: int) -> np.ndarray:
        """A hash for the ``size`` units from each position on."""
        if len(self.sums) <= size:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[size:] - self.sums[:-size]) * self.shift[: len(self.sums) - size])


@dataclass
class Block:
    """Some whole documents: their rows in the batch and their bytes, end to end."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string (or binary) column into blocks of whole documents of about
    ``size`` bytes; a longer document is a block of its own.  NULL reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offset_buffer, data_buffer = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if large else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]])
        first = last


@dataclass
class Words:
    """The words of a block: byte positions, and the range of words of each document."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(block: Block) -> Words:
    """Words are runs of bytes other than WHITE; none crosses two documents."""
    n = len(block.data)
    inside = np.zeros(n + 2, dtype=bool)
    np.logical_not(WHITE[block.data], out=inside[1:-1])
    first = np.zeros(n + 1, dtype=bool)
    first[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (first | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (first | ~inside[1:]))
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def hash_words(block: Block, words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z lower-cased if asked for."""
    return Hasher((LOWER_VALUES if lower else BYTE_VALUES)[block.data]).spans(words.starts, words.ends)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of ``size`` values from each position on (shorter at no position)."""
    if len(values) < size:
        return values[:0]
    low, have = values, 1
    while 2 * have <= size:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    rest = size - have
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start+1, .. (count values) of every range, end to end."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    ends = np.cumsum(counts)
    return np.arange(total) + np.repeat(starts - (ends - counts), counts)
