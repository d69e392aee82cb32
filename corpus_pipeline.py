"""Prepares a corpus of documents for training: clean, deduplicated, decontaminated and tokenised.

``STAGES`` names the steps in order. Each takes ``(spark, docs, data_dir)``, where ``docs`` is what
the stage before it kept, and returns a DataFrame; all but the last return the columns of
``documents``. ``run`` applies them to the table ``documents`` of a folder and writes every stage's
result below the shared checkpoint folder, so a lost executor costs at most a part of one stage.

Null and empty texts have no language and go in the first stage. Of repeated documents the one with the
smallest id stays; rows without an id all stay. A recurring line stays in its first document only, so it
leaves the corpus with that document if a later stage removes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.llm import byte_bpe, decontamination, language_id, line_templates, simhash
from reelstats.llm.documents import read_corpus, stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language_id.with_known_language(docs, read_corpus(spark, data_dir, "pages"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that recur across them; those left without a word go."""
    return line_templates.without_recurring_lines(docs, keep_emptied=False)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontamination.without_benchmark_items(docs, read_corpus(spark, data_dir, "benchmark"))


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, token_ids, text: the tokens of each document and the text they decode to."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(byte_bpe.default_ranks_path()), decoded=True)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("tokenisation", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokenised corpus of the table ``documents`` below ``data_dir``."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
