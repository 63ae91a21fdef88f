"""Rule-based quality filter: one table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the be to of and that have with a in is it for on as was by this are from or an at
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    le la les de des du et un une que qui dans en pour par sur est au aux il elle
    el la los las de del y que en un una por con para se es al lo como
""".split()

#: measure, least and greatest value of a text that is kept (None: no bound).
RULES = [
    ("mean_word_length", 2.5, 12.0),
    ("symbols_per_word", None, 0.1),
    ("exclamations_per_word", None, 0.3),
    ("stop_word_ratio", 0.06, None),
    ("duplicate_line_ratio", None, 0.6),
]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def occurrences(text: Column, characters: str) -> Column:
    """How often any of the characters occurs; far cheaper than a regular expression."""
    rest = text
    for character in characters:
        rest = F.replace(rest, F.lit(character), F.lit(""))
    return F.length(text) - F.length(rest)


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more in the text."""

    def places(windows: Column) -> Column:
        """Positions of the windows that have an equal neighbour once sorted."""

        def equal(x: Column, i: Column) -> Column:
            return F.get(windows, i)["code"] == x["code"]

        same = F.filter(windows, lambda x, i: equal(x, i - 1) | equal(x, i + 1))
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def count(codes: Column) -> Column:
        windows = F.sort_array(F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("at"))))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("total"))
        total = F.aggregate(
            let(windows, places),
            start,
            lambda s, at: F.struct(at.alias("last"), (s["total"] + F.least(F.lit(3), at - s["last"])).alias("total")),
            lambda s: s["total"],
        )
        return F.when(F.size(F.array_distinct(codes)) < F.size(codes), total).otherwise(0)

    def coded(w: Column) -> Column:
        codes = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)),
        )
        return F.when(F.size(w) >= 4, let(codes, count)).otherwise(0)

    return let(words, coded)


def measures(text: Column) -> Column:
    """A struct of counts and ratios of one text; NULL counts as empty."""

    def of_words(text: Column, words: Column) -> Column:
        n = F.size(words)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        per_word = lambda x: F.coalesce(F.try_divide(x.cast("double"), n), F.lit(0.0))
        word_chars = F.length(F.array_join(words, ""))
        symbols = occurrences(text, "#*$%&|<>")
        return let(
            lines,
            lambda lines: let(
                F.size(lines) - F.size(F.array_distinct(lines)),
                lambda repeated: F.struct(
                    n.cast("long").alias("n_words"),
                    word_chars.cast("long").alias("word_chars"),
                    symbols.cast("long").alias("n_symbols"),
                    repeated.cast("long").alias("n_dup_lines"),
                    repeated_words(words).cast("long").alias("n_repeat_words"),
                    per_word(word_chars).alias("mean_word_length"),
                    per_word(symbols).alias("symbols_per_word"),
                    per_word(occurrences(text, "!")).alias("exclamations_per_word"),
                    per_word(F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS)))).alias("stop_word_ratio"),
                    F.coalesce(F.try_divide(repeated.cast("double"), F.size(lines)), F.lit(0.0)).alias("duplicate_line_ratio"),
                ),
            ),
        )

    return let(F.coalesce(text, F.lit("")), lambda text: let(words_of(text), lambda words: of_words(text, words)))


def base_failed(found: Column) -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])


def within_rules(found: Column, rules: list[tuple[str, float | None, float | None]]) -> Column:
    """The threshold table as one condition."""
    passed = F.lit(True)
    for measure, least, most in rules:
        if least is not None:
            passed &= found[measure] >= least
        if most is not None:
            passed &= found[measure] <= most
    return passed


def judge(docs: DataFrame, text: str = "text", rules: list = RULES, name: str = "quality") -> DataFrame:
    """All rows and columns of ``docs`` and a struct column ``name`` with the measures of the
    text, base_failed and kept.  A column of that name is replaced.  Empty and NULL texts fail."""
    found = docs.withColumn(name, measures(F.col(text)))
    verdict = F.col(name)
    return found.withColumn(
        name,
        F.struct(
            F.col(f"{name}.*"),
            base_failed(verdict).alias("base_failed"),
            (~base_failed(verdict) & within_rules(verdict, rules)).alias("kept"),
        ),
    )


def keep_good(docs: DataFrame, text: str = "text", rules: list = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns unchanged."""
    name = "quality"
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return judge(docs, text, rules, name).where(F.col(name)["kept"]).drop(name)
