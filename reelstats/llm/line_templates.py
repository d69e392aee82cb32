"""Lines that recur across documents, found as templates of a fixed-depth tree.

As in log parsing, a line is led down a tree by its number of words and then by
its first three words, where a word with a digit counts as a variable field. A leaf thus
holds lines of one length and one beginning. Where a leaf has fewer than
``min_docs`` lines, one of the leading words may be a variable field as well, such
as a name: its lines go to the leaf that leaves out one leading word and so holds
most lines. Inside a leaf the words of a line are ranked by how many of the leaf's
lines have the same word at the same place. The first ``MIN_CONSTANT`` of them, and
``LEAST_CONSTANT`` words at least, are the line's constants and make up its
template; the others are variable fields, however often their values come back.
A template that occurs in at least ``min_docs`` documents is
boilerplate: its line stays in the first document (by ``doc_id``) and is dropped
from all others. A line of ``LONG_LINE`` words or more is no chance repetition: where
it recurs as it stands, digits included, the second document already loses it.

Everything is built from DataFrame functions. Lines are taken apart only in
leaves that recur, and there each distinct line once, weighted by how often it
occurs; so a line that a third of all documents share costs no more than any other.

Null and empty texts have no lines to drop and keep their text. Lines of fewer
than ``MIN_WORDS`` words are left alone. Rows that share a ``doc_id``, or have
none, are told apart by their text; exactly repeated rows are treated alike.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.documents import quoted, stored

LEADING = ["word1", "word2", "word3"]
MIN_WORDS = 3
MIN_DOCS = 3
MIN_CONSTANT = 0.65
LEAST_CONSTANT = 4
LONG_LINE = 20
MIN_COPIES = 2
_SPACE = r"[\x20\x09-\x0D]+"


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _matching(left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner") -> DataFrame:
    """A join that shuffles both sides at every size; a broadcast would pay for small corpora only."""
    return left.join(right.hint("merge"), keys, how)


def _even(line: Column) -> Column:
    """A line with single blanks."""
    uneven = reduce(or_, (line.contains(blank) for blank in ("  ", "\t", "\r", "\v", "\f")))
    return F.trim(F.when(uneven, F.regexp_replace(line, _SPACE, " ")).otherwise(line))


def _generalised(even: Column) -> Column:
    """An even line in which words with a digit are variable fields, ``<*>``."""
    return F.when(even.rlike("[0-9]"), F.regexp_replace(even, "[^ 0-9]*+[0-9][^ ]*+", "<*>")).otherwise(even)


def _lines(docs: DataFrame) -> DataFrame:
    """row_key, doc_id, line_no, n_words, leading words, line_key, copy of every line of ``MIN_WORDS`` words or more.

    The leading words are hashes. ``line_key`` stands for the generalised line, ``copy`` for a long line as it is; short lines have none.
    """
    lines = (docs.select(_row_key().alias("row_key"), F.col("doc_id").cast("bigint").alias("doc_id"),
                         F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .withColumn("even", _even(F.col("line"))).withColumn("line", _generalised(F.col("even"))))
    n_words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    leading = F.split(F.substring_index("line", " ", len(LEADING)), " ")
    return (lines.withColumn("n_words", n_words).where(F.col("n_words") >= MIN_WORDS).withColumn("leading", leading)
            .select("row_key", "doc_id", "line_no", "n_words", *(F.hash(F.get("leading", F.lit(i))).alias(w) for i, w in enumerate(LEADING)),
                    F.xxhash64("line").alias("line_key"),
                    F.when(F.col("n_words") >= LONG_LINE, F.xxhash64("even")).alias("copy")))


def _leaves(distinct: DataFrame, min_docs: int) -> DataFrame:
    """branch, leaf: where the lines of one length and beginning go, if they may share a template with others."""
    branches = stored(distinct.groupBy("branch", "n_words", *LEADING).agg(F.sum("n").alias("n_lines"), F.count("*").alias("n_distinct")),
                      "line-branches")
    own = branches.where((F.col("n_lines") >= min_docs) & (F.col("n_distinct") > 1)).select("branch", F.col("branch").alias("leaf"))
    wider = [F.xxhash64("n_words", *(F.lit(None).cast("int") if w == left_out else F.col(w) for w in LEADING), F.lit(left_out))
             for left_out in LEADING]
    few = branches.where(F.col("n_lines") < min_docs).select("branch", "n_lines", F.explode(F.array(*wider)).alias("leaf"))
    together = stored(few.groupBy("leaf").agg(F.sum("n_lines").alias("n_together"), F.count("*").alias("n_branches"))
                      .where((F.col("n_together") >= min_docs) & (F.col("n_branches") > 1)).select("leaf", "n_together"), "wider-leaves")
    widest = (_matching(few.select("branch", "leaf"), together, "leaf").groupBy("branch")
              .agg(F.max(F.struct("n_together", "leaf")).alias("widest")).select("branch", "widest.leaf"))
    return own.unionByName(widest)


def line_templates(docs: DataFrame, lines: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """line_key, template: the distinct lines of ``docs`` that may recur, alone or with others of their leaf."""
    distinct = stored(lines.groupBy("line_key", "n_words", *LEADING)
                      .agg(F.count("*").alias("n"), F.min(F.struct("row_key", "line_no")).alias("at"))
                      .withColumn("branch", F.xxhash64("n_words", *LEADING)), "distinct-lines")
    inside = (_matching(distinct, _leaves(distinct, min_docs), "branch").groupBy("at.row_key")
              .agg(F.collect_list(F.struct("at.line_no", "leaf", "line_key", "n_words", "n")).alias("found")))
    once = docs.select(_row_key().alias("row_key"), "text").dropDuplicates(["row_key"])  # repeated rows count once
    texts = _matching(once, inside, "row_key")
    text_lines = (texts.select(F.split("text", "\n").alias("lines"), "found", "row_key")
                  .select(F.explode(F.transform("found", lambda x: F.struct(
                      x["leaf"].alias("leaf"), x["line_key"].alias("line_key"), x["n_words"].alias("n_words"),
                      x["n"].alias("n"), F.get("lines", x["line_no"]).alias("line")))).alias("x")).select("x.*"))
    places = stored(text_lines.select("leaf", "line_key", "n_words", "n",
                                      F.posexplode(F.split(_generalised(_even(F.col("line"))), " ")).alias("place", "word"))
                    .where(F.col("word") != "<*>")
                    .select("line_key", "n_words", "n", F.xxhash64("leaf", "place", "word").alias("constant")),
                    "line-places")
    # stored, so that the join may split the lines that share a very common word
    constants = stored(places.groupBy("constant").agg(F.sum("n").alias("n_lines")).where(F.col("n_lines") >= min_docs),
                       "line-constants")
    n_constant = F.greatest(F.ceil(F.lit(MIN_CONSTANT) * F.col("n_words")), F.least("n_words", F.lit(LEAST_CONSTANT))).cast("int")
    partly = (_matching(places.select("line_key", "n_words", "constant"), constants, "constant")
              .groupBy("line_key", "n_words").agg(F.collect_list(F.struct("n_lines", "constant")).alias("found"))
              .where(F.size("found") >= n_constant)
              .select("line_key", F.xxhash64(F.slice(F.sort_array("found", asc=False), 1, n_constant)).alias("partly")))
    # a line without a template of its leaf, being alone there or full of digits, may still recur as a whole
    long = (F.col("n_words") >= LONG_LINE) & (F.col("n") >= MIN_COPIES)
    whole = distinct.where((F.col("n") >= min_docs) | long).select("line_key", F.lit(None).cast("bigint").alias("partly"))
    return (whole.unionByName(partly).groupBy("line_key").agg(F.max("partly").alias("partly"))
            .select("line_key", F.coalesce("partly", "line_key").alias("template")))


def recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """row_key, line_no of all lines to drop: each recurring template's lines but those of its first document."""
    lines = stored(_lines(docs), "lines")
    templates = stored(line_templates(docs, lines, min_docs), "line-templates")
    ways = F.array(F.struct("template", F.lit(min_docs).alias("least")),
                   F.struct(F.col("copy").alias("template"), F.lit(MIN_COPIES).alias("least")))
    found = stored(_matching(lines, templates, "line_key")
                   .select("row_key", "doc_id", "line_no", F.inline(ways)).where(F.col("template").isNotNull()),
                   "template-lines")
    document = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_key")
    recurring = (found.groupBy("template", "least", "row_key").agg(F.min(document).alias("document"))
                 .groupBy("template", "least").agg(F.count("*").alias("n_docs"), F.min("document").alias("first"))
                 .where(F.col("n_docs") >= F.col("least")).select("template", "least", F.col("first.row_key").alias("first_key")))
    # stored, so that the join may split the lines of a very common template
    return (_matching(found, stored(recurring, "recurring-templates"), ["template", "least"])
            .where(F.col("row_key") != F.col("first_key")).select("row_key", "line_no"))


def without_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS, keep_emptied: bool = True) -> DataFrame:
    """``docs`` with ``text`` (and ``n_chars``, where there is one) after dropping recurring lines.

    All rows stay, unless ``keep_emptied`` is off: then those go that lose lines and have no word left.
    """
    cleaned = _cleaned(docs, min_docs)
    if not keep_emptied:
        cleaned = cleaned.where((F.col("n_dropped") == 0) | F.col("new_text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.select(*(F.col(f"row.{quoted(c)}").alias(c) if c not in ("text", "n_chars")
                                             else F.col("new_text").alias(c) if c == "text"
                                             else F.length("new_text").cast(docs.schema[c].dataType).alias(c)
                                             for c in docs.columns))


def dropped_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """doc_id, n_dropped, text: each document's number of dropped lines and what is left of it."""
    return _cleaned(docs, min_docs).select(F.col("row.doc_id").alias("doc_id"), "n_dropped",
                                           F.col("new_text").alias("text"))


def _cleaned(docs: DataFrame, min_docs: int) -> DataFrame:
    """row (all columns of ``docs`` as a struct), new_text, n_dropped."""
    drops = stored(recurring_lines(docs, min_docs).groupBy("row_key").agg(F.collect_set("line_no").alias("drop")),
                   "dropped-lines")
    rows = docs.select(F.struct(*(F.col(quoted(c)) for c in docs.columns)).alias("row"), _row_key().alias("row_key"))
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("drop", i)), "\n")
    return _matching(rows, drops, "row_key", "left").select(
        "row", F.when(F.col("drop").isNull(), F.col("row.text")).otherwise(kept).alias("new_text"),
        F.coalesce(F.size("drop"), F.lit(0)).alias("n_dropped"))
