"""Quality rules: a table of thresholds over text measures, compiled into Spark expressions.

The measures and the rules are ordinary column expressions, so a corpus is judged in the same
stage that scans it: no shuffle, no user functions, and no state beyond one document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.sources.tables import read_table

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD_BREAK = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "be", "by", "this", "are",
    "der", "die", "das", "und", "ist", "von", "zu", "den", "mit", "nicht", "ein", "eine", "auf", "für", "im", "sich",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "pour", "dans", "qui", "par", "sur", "du",
    "el", "los", "las", "y", "en", "por", "con", "una", "se", "es", "del", "al", "como", "para",
)


@dataclass(frozen=True)
class Rule:
    """Keep a document when ``least <= 100 * part / whole <= most``; a missing bound holds always.

    ``part`` and ``whole`` name measures. Without ``whole`` the bounds apply to ``part`` itself.
    The comparison is made in whole numbers, as ``100 * part`` against ``bound * whole``.
    """

    name: str
    part: str
    whole: str | None = None
    least: int | None = None
    most: int | None = None


# The basic rules: enough words, and few words in passages that the text repeats.
BASE_RULES = (
    Rule("too_few_words", "n_words", least=20),
    Rule("repeats_itself", "n_repeat_words", "n_words", most=30),
)

# Bounds are per cent of the second measure.
RATIO_RULES = (
    Rule("word_length", "word_chars", "n_words", least=200, most=2000),
    Rule("symbols", "n_symbols", "n_words", most=25),
    Rule("stop_words", "n_stop_words", "n_words", least=1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=60),
)


def passes(rule: Rule) -> Column:
    """True when a row's measures meet ``rule``."""
    part = F.col(rule.part) * (100 if rule.whole else 1)
    unit = F.col(rule.whole) if rule.whole else F.lit(1)
    tests = [part >= unit * rule.least] if rule.least is not None else []
    tests += [part <= unit * rule.most] if rule.most is not None else []
    return reduce(Column.__and__, tests, F.lit(True))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _words_in_repeats(words: Column, n: Column) -> Column:
    """Number of words that lie in a window of ``WINDOW`` words found at least twice.

    Windows are compared by a 64-bit hash. Only a text with a repeated window pays for the sort that finds which
    ones repeat; the covered words are then the union of the intervals that start there.
    """
    none = F.lit(0).cast("bigint")
    def joined(hashes: Column, step: int) -> Column:
        return _let(hashes, lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.shiftleft(a, step).bitwiseXOR(b)))

    windows = F.transform(words, lambda w: F.xxhash64(w))
    for width in (1, 2, 4):  # a window's hash is made of those of its halves
        windows = joined(windows, width)
    windows = F.slice(windows, 1, n - WINDOW + 1)

    def repeated(placed: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(placed, i)["h"] == x["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(gaps, none, lambda total, x: total + x)

    def count(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(_let(placed, repeated), covered)).otherwise(none)

    return F.when(n > WINDOW, _let(windows, count)).otherwise(none)


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that rules refer to; a NULL text counts as an empty one.

    ``n_words`` (runs of other characters than white space), ``word_chars`` (their code points), ``n_symbols``
    (characters among ``#*$%&|<>``), ``n_stop_words`` (frequent function words in lower case, capitalised or in capitals),
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier line) and ``n_repeat_words``
    (words in passages of eight words that occur more than once in the text).

    Columns of ``docs`` with one of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    names = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")
    spellings = [form for w in STOP_WORDS for form in dict.fromkeys((w, w.capitalize(), w.upper()))]
    lists = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in names],
        F.filter(F.split(body, WORD_BREAK), lambda w: w != "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: F.trim(F.lit(SPACES), line) != "").alias("_lines"),
        F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).cast("bigint").alias("n_symbols"))
    return lists.select(
        "*",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.size(F.filter("_words", lambda w: w.isin(*spellings))).cast("bigint").alias("n_stop_words"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        _words_in_repeats(F.col("_words"), F.size("_words")).alias("n_repeat_words"),
    ).drop("_words", "_lines")


def judge_texts(docs: DataFrame, text: str = "text", base: tuple[Rule, ...] = BASE_RULES,
                ratios: tuple[Rule, ...] = RATIO_RULES) -> DataFrame:
    """Add the measures, ``failed_rules`` (names, in table order), ``base_failed`` and ``kept``.

    A document is kept when it meets every rule of both tables. An empty or NULL text has no words and fails the
    first base rule. Repeated rows are judged alike; no row is lost.
    """
    measured = measure_texts(docs, text)
    failed = F.filter(F.array(*[F.when(~passes(r), F.lit(r.name)) for r in (*base, *ratios)]), lambda x: x.isNotNull())
    base_failed = ~reduce(Column.__and__, [passes(r) for r in base], F.lit(True))
    return measured.select("*", failed.alias("failed_rules"), base_failed.alias("base_failed")) \
        .withColumn("kept", F.size("failed_rules") == 0)


def judged_documents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document in ``root/documents``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return judge_texts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                    "base_failed", "kept", "failed_rules")
