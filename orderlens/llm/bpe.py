"""Byte-pair encoding without replaying merges.

The encoder walks each piece of text from left to right and takes the longest token
that matches, found by an Aho-Corasick automaton over the vocabulary.  Two tokens may
stand side by side only if the merge rules would have left them so; where they may not,
the encoder steps back to the next shorter token.  The outcome equals that of the merge
rules, in time linear in the text.  Decoding copies token texts out of one string by a
table of offsets.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orderlens.llm.arrays import ranges
from orderlens.llm.repeats import lists

TOKENIZER = "word_bpe_49k.json"
CACHED_PIECES = 100_000
CACHED_PAIRS = 400_000
#: Stands for the end of a word inside this module, as one character.
END = "\n"
#: The split pattern of the vocabulary for lower-case printable ASCII text.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class MergeTable:
    """Vocabulary and merge rules, and what follows from them for pairs of tokens."""

    def __init__(self, merges: list[tuple[str, str]], letters: list[str]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts: dict[str, tuple[int, str, str]] = {}
        for i, (a, b) in enumerate(merges):
            self.parts.setdefault(a + b, (i, a, b))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.prefix: dict[str, str | None] = {}
        self.tokens = set(letters)
        for token, (rule, a, b) in self.parts.items():
            if a in self.tokens and b in self.tokens and self._stay_apart(a, b, rule):
                self.tokens.add(token)
        self.reach = max(map(len, self.tokens), default=0)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.tokens:
            self.automaton.add_word(token)
        self.automaton.make_automaton()

    def _stay_apart(self, left: str, right: str, before: int) -> bool:
        """Whether no rule earlier than ``before`` joins text across the border of two tokens.

        The merges are undone from the last to the first.  At each moment the tokens at the
        border are the inner parts of ``left`` and ``right``, and a rule for these two that
        comes earlier than the next merge of either would have joined them."""
        while True:
            rule = self.rank.get((left, right))
            if rule is not None and rule < before:
                return False
            last_left = self.parts.get(left, (-1,))
            last_right = self.parts.get(right, (-1,))
            if last_left[0] > last_right[0]:
                before, left = last_left[0], last_left[2]
            elif last_right[0] >= 0:
                before, right = last_right[0] + 1, last_right[1]
            else:
                return True

    def compatible(self, left: str, right: str) -> bool:
        """Whether the merge rules leave these two tokens side by side."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self._stay_apart(left, right, len(self.rank))
        return known

    def shorter(self, token: str) -> str | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self.prefix:
            if len(self.prefix) >= CACHED_PAIRS:
                self.prefix.clear()
            self.prefix[token] = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.tokens), None)
        return self.prefix[token]

    def longest(self, text: str) -> str | None:
        """The longest token that ``text`` begins with, found in the automaton's trie."""
        path = text[: self.automaton.longest_prefix(text)]
        return path if path in self.tokens else self.shorter(path)

    def encode(self, piece: str) -> list[str]:
        """The tokens of one piece of text that ends with END."""
        if piece in self.tokens:
            return [piece]
        size, pairs = len(piece), self.pairs
        tokens: list[str] = []
        dead: set[int] = set()
        at, before = 0, None
        token = self.longest(piece)
        while at < size:
            while token is not None:
                if not dead or at + len(token) not in dead:
                    if before is None:
                        break
                    fits = pairs.get((before, token))
                    if self.compatible(before, token) if fits is None else fits:
                        break
                token = self.shorter(token)
            if token is None:
                if before is None:
                    raise ValueError(f"the vocabulary has no tokens for {piece!r}")
                dead.add(at)
                token = tokens.pop()
                at -= len(token)
                before = tokens[-1] if tokens else None
                token = self.shorter(token)
                continue
            tokens.append(token)
            before = token
            at += len(token)
            if at < size:
                token = self.longest(piece[at : at + self.reach])
        return tokens


class Encoder(dict):
    """Maps a stretch of text without ASCII white space to its token ids (as 32-bit bytes).

    Normalisation and splitting never look across white space, so each stretch is encoded
    once while it stays in this bounded cache.  Its pieces have a cache of their own, as words
    return in other cases and with other punctuation.  A full cache becomes the older half
    and starts anew; what is used again moves on, so frequent words are never encoded twice."""

    def __init__(self, definition: str):
        super().__init__()
        whole = json.loads(definition)
        model = whole["model"]
        end = model["end_of_word_suffix"]
        marked = lambda t: t[: -len(end)] + END if t.endswith(end) else t
        self.ids = {marked(t): i for t, i in model["vocab"].items()}
        self.merges = [tuple(map(marked, m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
        # Only its rules for splitting text are used, so it gets no vocabulary to hold.
        rules = {"model": {**model, "vocab": {}, "merges": [], "unk_token": None}, "added_tokens": [], "post_processor": None}
        tokenizer = Tokenizer.from_str(json.dumps({**whole, **rules}))
        self.normalise = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.older: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.older_pieces: dict[str, bytes] = {}

    @cached_property
    def table(self) -> MergeTable:
        """Built at the first text to encode."""
        made = {a + b for a, b in self.merges}
        return MergeTable(self.merges, [t for t in self.ids if t not in made])

    def piece(self, piece: str) -> bytes:
        """Token ids of one piece of normalised text."""
        coded = self.pieces.get(piece)
        if coded is None:
            coded = self.older_pieces.get(piece)
            if coded is None:
                coded = array("i", [self.ids[t] for t in self.table.encode(piece + END)]).tobytes()
            if len(self.pieces) >= CACHED_PIECES:
                self.older_pieces, self.pieces = self.pieces, {}
            self.pieces[piece] = coded
        return coded

    def __missing__(self, stretch: bytes) -> bytes:
        coded = self.older.get(stretch)
        if coded is None:
            text = stretch.decode()
            found = []
            for part in self.specials.split(text) if self.specials and "<" in text else [text]:
                if part in self.special:
                    found.append(array("i", [self.special[part]]).tobytes())
                elif part.isascii() and part.isprintable():
                    found += map(self.piece, ASCII_PIECES.findall(part.lower()))
                else:
                    found += [self.piece(piece) for piece, _ in self.split(self.normalise(part))]
            coded = b"".join(found)
        if len(self) >= CACHED_PIECES:
            self.older = dict(self)
            self.clear()
        self[stretch] = coded
        return coded

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


class TokenTexts:
    """The texts of all tokens in one string: all that decoding needs of a vocabulary."""

    def __init__(self, definition: str):
        whole = json.loads(definition)
        texts = {i: t for t, i in whole["model"]["vocab"].items()} | {t["id"]: t["content"] for t in whole["added_tokens"]}
        table = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self.text = np.frombuffer(b"".join(table), dtype=np.uint8)
        self.offsets = np.cumsum([0, *map(len, table)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts, separated by spaces, copied by the offset table."""
        begin = self.offsets[ids]
        return self.text[ranges(begin, self.offsets[ids + 1] - begin)[:-1]].tobytes()


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each vocabulary and Python process."""
    return Encoder(definition)


def read_definition(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the word-level one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", path: str | None = None) -> DataFrame:
    """Token ids of every text: doc_id as it is, ids (array of int).

    Special tokens that a text spells out count as such and none is added; a NULL or empty
    text has no tokens.  The driver reads the tokenizer file and ships it with the task."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(path))
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition.value)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                coded = [coder.encode(x.as_buffer().to_pybytes()) if x.is_valid else b"" for x in part.column(1)]
                offsets = np.cumsum([0, *(len(x) // 4 for x in coded)]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(coded), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(offsets), ids)], names=["doc_id", "ids"])

    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {id_type}, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Adds ``text``, the decoded ids, to the result of ``encode``."""
    shared = encoded.sparkSession.sparkContext.broadcast(TokenTexts(read_definition(path)))
    id_type = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                ids, offsets = lists(part.column("ids"))
                texts = [tokens.decode(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("ids"), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "ids", "text"],
                )

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_type}, ids array<int>, text string")
