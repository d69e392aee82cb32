"""Quality rules as one projection of built-in Spark functions.

Every text is measured (words, symbols, repeated lines and phrases, stop words)
and the measures are held against ``RULES``, a table of lower and upper bounds
that is compiled into a single boolean column. Nothing leaves the JVM and no
rows are shuffled.

Null and empty texts have no words and fail. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
SHOUTED = r"\p{Lu}{4,}+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = ("the be to of and that have with in is it for was on are as by this from at or an he not "
              "der die und den von das mit sich des im dem nicht ein eine als auch es an auf für ist "
              "de la le et les des en un du une que est pour qui dans par plus pas au sur avec "
              "el los que y las del se por con para una su al lo como").split()


class Rule(NamedTuple):
    """A measure (an expression over the measured columns) and the range in which texts are kept."""

    measure: str
    lowest: float
    highest: float


RULES = (
    Rule("n_words", MIN_WORDS, float("inf")),
    Rule("try_divide(word_chars, n_words)", 2.0, 15.0),
    Rule("try_divide(n_symbols, n_words)", 0.0, 0.3),
    Rule("try_divide(n_stop_words + 1, n_words)", 0.02, float("inf")),  # short texts may have none
    Rule("try_divide(n_dup_lines, n_lines)", 0.0, 0.5),
    Rule("try_divide(n_shouted_words, n_words)", 0.0, 0.3),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The white-space separated words of a text."""
    return F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs more than once in the text."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, j: (x["h"] == F.get(p, j + 1)["h"]) | (x["h"] == F.get(p, j - 1)["h"])),
            lambda x: x["i"])))
        total = F.aggregate(
            starts, F.struct(F.lit(-window).alias("last"), F.lit(0).cast("bigint").alias("n")),
            lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(window), i - acc["last"])).alias("n")),
            lambda acc: acc["n"])
        # most texts repeat nothing, which a set of the hashes shows without sorting
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(total)

    def hashed(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - window),
                           lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(window))))

    return let(F.transform(words, lambda w: F.xxhash64(w)),
               lambda w: F.when(F.size(w) > window, let(hashed(w), covered)).otherwise(F.lit(0).cast("bigint")))


def measures(text: Column) -> Column:
    """A struct with all measures of a text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))

    def of_words(w: Column) -> Column:
        stop_words = F.filter(w, lambda x: F.lower(x).isin(*sorted(set(STOP_WORDS))))
        return F.struct(F.size(w).cast("bigint").alias("n_words"),
                        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                        F.size(stop_words).cast("bigint").alias("n_stop_words"), repeated_words(w).alias("n_repeat_words"))

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).cast("bigint").alias("n_lines"),
                        (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"))

    return F.struct(let(words_of(text), of_words).alias("words"), let(lines, of_lines).alias("lines"),
                    F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
                    F.regexp_count(text, F.lit(SHOUTED)).cast("bigint").alias("n_shouted_words"))


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rules compiled into one condition; a measure that is not defined fails its rule."""
    checks = []
    for rule in rules:
        value = F.expr(rule.measure)
        within = (value >= rule.lowest) if rule.highest == float("inf") else value.between(rule.lowest, rule.highest)
        checks.append(F.coalesce(within, F.lit(False)))
    return reduce(and_, checks)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and every measure of each document."""
    return (docs.select("doc_id", measures(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("m"))
            .select("doc_id", "m.words.n_words", "m.words.word_chars", "m.n_symbols",
                    "m.lines.n_dup_lines", "m.words.n_repeat_words", "m.lines.n_lines",
                    "m.words.n_stop_words", "m.n_shouted_words"))


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measures of each document with ``base_failed`` (too short, or too repetitive) and ``kept``."""
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (measured(docs).withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~failed & passes(rules)).alias("kept"), "n_lines", "n_stop_words", "n_shouted_words"))
