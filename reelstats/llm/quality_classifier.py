"""Quality scores from hashed word n-grams.

A text is cut into words and runs of symbols. Its features are the single
pieces and the neighbouring pairs, hashed into buckets, each with the
logarithm of its count and scaled to length one. A pair of equal pieces has a
bucket of its own whatever the piece is, since text that stutters is a sign of
low quality in any language.

Empty and null texts have only the constant term and get its score. Repeated
rows are scored alike.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.documents import kept_in_worker
from reelstats.llm.ftrl import BUCKETS, MAX_EXAMPLES, Features, Settings, fold, labelled_examples, scored, train

FOLDS, HELD_OUT_FOLD = 3, 1
_REPEATED = 1
_MEMO_PIECES = 1 << 20


class PieceHashes(dict):
    """Piece of text -> its 32-bit hash."""

    def __missing__(self, piece: str) -> int:
        if len(self) > _MEMO_PIECES:
            self.clear()
        self[piece] = found = zlib.crc32(piece.encode())
        return found


def word_ngrams():
    """A function from a text to its hashed word n-grams."""
    find = re.compile(r"\w+|[^\w\s]+").findall
    hash_of = kept_in_worker("piece-hashes", PieceHashes).__getitem__

    def features(text: str) -> Features:
        pieces = np.fromiter(map(hash_of, find(text)), np.uint64)
        pairs = (pieces[:-1] * np.uint64(0x9E3779B1) + pieces[1:] * np.uint64(0x85EBCA6B)) >> np.uint64(20)
        buckets = np.concatenate([pieces, pairs]) % np.uint64(BUCKETS - 2) + np.uint64(2)
        buckets[len(pieces):][pieces[:-1] == pieces[1:]] = _REPEATED
        at, counts = np.unique(buckets.astype(np.int32), return_counts=True)
        value = np.log1p(counts)
        value *= 4.0 / max(1e-9, float(np.sqrt(value @ value)))
        return np.concatenate([[0], at]).astype(np.int32), np.concatenate([[1.0], value]).astype(np.float32)

    return features


def quality_scores(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES,
                   settings: Settings = Settings()) -> DataFrame:
    """doc_id, held_out, score, predicted: how likely each text is of good quality.

    Labels (``doc_id``, ``quality``) are learned from all folds but the held-out one.
    """
    learnable = F.coalesce(fold("doc_id", FOLDS) != HELD_OUT_FOLD, F.lit(False))
    weights = train(labelled_examples(docs, labels, "quality", learnable, max_examples), word_ngrams, settings)
    return scored(docs, word_ngrams, weights).select(
        "doc_id", F.coalesce(fold("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
