"""The corpus operators applied to a folder of Parquet tables, one job of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelstats.llm import (
    byte_bpe,
    decontamination,
    embedding_dedup,
    filter_audit,
    language_id,
    line_templates,
    pii,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    token_alignment,
    toxicity,
)
from reelstats.llm.documents import read_corpus
from reelstats.session import new_work_dir
from reelstats.sources.tables import table_path


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, fingerprint, component_id: groups of documents that differ in few places."""
    return simhash.near_duplicates(read_corpus(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256: every document encoded and decoded again."""
    return byte_bpe.token_digests(read_corpus(spark, data_dir), byte_bpe.read_ranks(byte_bpe.default_ranks_path()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted: how likely each text is of good quality."""
    return quality_classifier.quality_scores(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, text, n_replaced: texts with surrogates in place of personal data.

    The secret key comes from the environment variable ``SURROGATE_KEY``; without one, each run
    draws its own, and surrogates agree within the run only.
    """
    key = os.environ.get("SURROGATE_KEY", "").encode() or os.urandom(32)
    return pii.pseudonymised(read_corpus(spark, data_dir), key)


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_dropped, text: documents without the lines that recur across them."""
    return line_templates.dropped_lines(read_corpus(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, language, confidence, kept: the language of each document, with the evidence of its web page."""
    return language_id.identified(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, measures, base_failed, kept: each document held against the quality rules."""
    return quality_rules.judged(read_corpus(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted: how likely each text is toxic."""
    return toxicity.toxicity_scores(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, counts, base_sha256, spans: the secrets of each document, scanned into a new ledger."""
    return secret_scan.finding_digests(secret_scan.scan(read_corpus(spark, data_dir), new_work_dir(spark, "secret-ledger")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, item_id, score, overlaps: the benchmark items that documents contain."""
    return decontamination.contaminated(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """part, filter_order, step and counts: what five text filters remove in every order."""
    return filter_audit.audit(spark, table_path(data_dir, "documents"), read_corpus(spark, data_dir, "labels"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """vec_id, n_links, component_id, kept: groups of embeddings that point in nearly the same direction."""
    return embedding_dedup.near_duplicates(read_corpus(spark, data_dir, "embeddings"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, counts, groups_sha256: the tokens of two tokenizers aligned in every document."""
    return token_alignment.alignment_digests(read_corpus(spark, data_dir), token_alignment.TokenizerFiles.read())
