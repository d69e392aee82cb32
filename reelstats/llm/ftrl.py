"""Logistic regression on hashed features, trained with follow-the-regularised-leader updates.

Features are made in parallel; the updates, which are sequential by nature, run
in one task over at most about ``max_examples`` labelled rows. Scoring is a
sparse dot product per document. The model is one weight per hash bucket, so
its size does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.documents import map_rows, stored

BUCKETS = 1 << 18
MAX_EXAMPLES = 12_000

#: A text's hash buckets (bucket 0 is the constant term's) and their values.
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Settings:
    """Learning rate ``alpha`` and ``beta``, penalties ``l1`` and ``l2``, and passes over the examples."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01
    passes: int = 3


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, may_learn: Column,
                      max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """doc_id, text, label of about ``max_examples`` labelled documents, chosen by a hash of their ids.

    ``may_learn`` is a condition on ``doc_id``. All labelled rows are used if there are fewer.
    """
    usable = (labels.where(may_learn & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    share = min(1.0, max_examples / max(1, usable.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("examples")), F.lit(1 << 30))
    chosen = usable.where(draw < int(share * (1 << 30)))
    # bounded by max_examples, so it may be broadcast whatever the size of the corpus
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def weights_of(z: np.ndarray, n: np.ndarray, s: Settings) -> np.ndarray:
    """The weights that the sums of gradients ``z`` and squared gradients ``n`` stand for."""
    return np.where(np.abs(z) <= s.l1, 0.0, (np.sign(z) * s.l1 - z) / ((s.beta + np.sqrt(n)) / s.alpha + s.l2))


def updated(examples: list[tuple[np.ndarray, np.ndarray, int]], s: Settings) -> np.ndarray:
    """Weights after ``passes`` rounds of updates over (buckets, values, label)."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for _ in range(s.passes):
        for at, value, label in examples:
            z_at, n_at = z[at], n[at]
            w = weights_of(z_at, n_at, s)
            gradient = (sigmoid(float(w @ value)) - label) * value
            squared = n_at + gradient * gradient
            z[at] = z_at + gradient - (np.sqrt(squared) - np.sqrt(n_at)) / s.alpha * w
            n[at] = squared
    return weights_of(z, n, s)


def sigmoid(x: float) -> float:
    return 1.0 / (1.0 + np.exp(-min(max(x, -60.0), 60.0)))


def train(examples: DataFrame, make_features: Callable[[], Callable[[str], Features]],
          settings: Settings = Settings()) -> np.ndarray:
    """One weight per bucket, learned from ``examples`` (doc_id, text, label); all zero without examples."""
    def extract():
        features = make_features()

        def row(doc_id, text, label):
            at, value = features(text or "")
            return doc_id, label, at, value
        return row

    rows = stored(map_rows(examples.select("doc_id", "text", "label"), extract,
                           "doc_id bigint, label int, buckets array<int>, weights array<float>"), "examples")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(i, at.values.to_numpy(), value.values.to_numpy().astype(np.float64), y)
                 for batch in batches
                 for i, y, at, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), *batch.columns[2:])]
        found.sort(key=lambda x: (x[0] * 0x9E3779B97F4A7C15 % (1 << 64), x[3]))  # mixed, and the same in every run
        weights = updated([x[1:] for x in found], settings)
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(weights[at])], ["bucket", "weight"])

    weights = np.zeros(BUCKETS, dtype=np.float32)
    for bucket, weight in rows.repartition(1).mapInArrow(learn, "bucket int, weight double").collect():
        weights[bucket] = weight
    return weights


def scored(docs: DataFrame, make_features: Callable[[], Callable[[str], Features]],
           weights: np.ndarray) -> DataFrame:
    """doc_id, score (0 to 1) of every document; null texts count as empty."""
    def make():
        features = make_features()

        def row(doc_id, text):
            at, value = features(text or "")
            return doc_id, float(sigmoid(float(weights[at] @ value)))
        return row

    return map_rows(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), make,
                    "doc_id bigint, score double")
