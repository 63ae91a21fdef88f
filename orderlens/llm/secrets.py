"""Find credentials in text with regular expressions and a sliding entropy window.

Everything is one Spark projection; a text without a keyword or a long string costs two scans.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.quality import let

#: kind, pattern, group that is measured, its least length
KNOWN = [
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
#: One of these, in any case, is part of every assignment.
KEYWORDS = ["password", "passwd", "secret", "token", "apikey", "api_key"]
#: Strings long enough for the entropy window; access keys and hex strings contain one as well.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
HAS_CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20
#: class, pattern that the whole string fits, and the bits per character some window must reach
CLASSES = [
    ("hexadecimal", r"^(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F]+$", 2.9),
    ("mixed", r"^(?=.*[0-9])(?=.*[A-Za-z]).+$", 3.7),
]
#: Strings that look random and are harmless.
ALLOWED = [
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"(?i)example|sample|placeholder|localhost",
    r"^[0-9/_=+-]+$",  # numbers, dates
    r"^(/?[A-Za-z]+[/_-])+[A-Za-z0-9]{0,12}$",  # paths and slugs made of words
]

SPAN = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: int, group: int, least: int) -> Column:
    """Places of the leftmost non-overlapping matches whose group has ``least`` characters.

    The text between matches and the matches themselves add up to their positions."""
    matches = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["gap"])
        end = start + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        found = F.when(F.length(m["value"]) >= least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(matches, start, step, lambda state: state["spans"])


def peak_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy (bits per character) of any ``window`` characters.

    Counts are kept while the window slides: one character enters, one leaves, and the sum
    of c * log2(c) changes by their two terms only."""
    term = lambda c: F.when(c > 0, c * F.log2(c)).otherwise(0.0)

    def slide(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            enters, leaves = F.get(codes, i), F.coalesce(F.get(codes, i - window), F.lit(-1))
            count = F.get(state["counts"], enters)
            up = term(count + 1) - term(count)
            grown = F.transform(state["counts"], lambda c, k: F.when(k == enters, c + 1).otherwise(c))

            def leave(grown: Column) -> Column:
                left = F.coalesce(F.get(grown, leaves), F.lit(0))
                total = state["total"] + up + term(left - 1) - term(left)
                entropy = F.lit(math.log2(window)) - total / window
                return F.struct(
                    F.transform(grown, lambda c, k: F.when(k == leaves, c - 1).otherwise(c)).alias("counts"),
                    total.alias("total"),
                    F.when(i >= window - 1, F.greatest(state["peak"], entropy)).otherwise(state["peak"]).alias("peak"),
                )

            return let(grown, leave)

        start = F.struct(
            F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("peak")
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda state: state["peak"])

    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return let(F.filter(codes, lambda c: c >= 0), slide)


def _random_looking(string: Column) -> Column:
    found = F.lit(False)
    for _, pattern, bits in CLASSES:
        found |= string.rlike(pattern) & (peak_entropy(string) >= bits)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed |= string.rlike(pattern)
    return F.when(allowed, F.lit(False)).otherwise(found)


def secret_spans(text: Column) -> Column:
    """All spans of one text as structs of start, kind (place in KNOWN, then entropy) and end,
    in order; positions count code points, ends are exclusive."""
    none = F.array().cast(SPAN)

    def found(text: Column, long_string: Column) -> Column:
        keyword = let(F.lower(text), lambda low: reduce(or_, (low.contains(k) for k in KEYWORDS)))
        base = [
            F.when(keyword if kind == 0 else long_string, _spans(text, pattern, kind, group, least)).otherwise(none)
            for kind, (_, pattern, group, least) in enumerate(KNOWN)
        ]

        def add_random(base: Column) -> Column:
            free = F.filter(
                _spans(text, CANDIDATE, len(KNOWN), 0, WINDOW),
                lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
                & _random_looking(F.substring(text, s["start"] + 1, s["end"] - s["start"])),
            )
            return F.array_sort(F.concat(base, F.when(long_string, free).otherwise(none)))

        return let(F.concat(*base), add_random)

    return let(F.coalesce(text, F.lit("")), lambda text: let(text.rlike(HAS_CANDIDATE), lambda long: found(text, long)))


def describe(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*(F.lit(kind) for kind, *_ in KNOWN), F.lit("entropy"))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id and spans, an array of (start, kind, end), for every row.

    A NULL or empty text has no spans.  An entropy span is added only where no known kind
    matched and no allow-list pattern applies."""
    return docs.select(F.col(doc_id).alias("doc_id"), secret_spans(F.col(text)).alias("spans"))
