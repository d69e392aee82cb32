"""Toxicity scores of texts whose insults may be disguised.

Writers hide words by look-alike characters (``1d10t``), by spacing letters out
(``i d i o t``) and by repeating them (``idiooot``). Reading is treated as a
noisy channel: each disguised word opens a lattice of the letters that its
characters may stand for, and the Viterbi path under a letter-trigram model of
the whole corpus is the restored word. In spaced-out text a word may end after
any letter, so ``a s t u p i d`` gives two words. Words without such signs have a
lattice with a single path and stay as they are.

The restored text is scored by a logistic regression on its words and their
first letters, each counted once per text.

Empty and null texts have only the constant term and get its score. Repeated
rows are scored alike.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.char_ngrams import CODES, TRIGRAMS, code_table, trigram_counts
from reelstats.llm.documents import map_rows
from reelstats.llm.ftrl import BUCKETS, MAX_EXAMPLES, Features, Settings, fold, labelled_examples, scored, train

FOLDS, HELD_OUT_FOLD = 5, 0
SETTINGS = Settings(alpha=1.0, l1=6.0, l2=0.1, passes=4)
#: Letters that a character may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SUBSTITUTION_COST = 1.0
#: For a character of the list above that stands for itself inside a word.
LITERAL_COST = 4.0
PREFIX_LENGTHS = (4, 5, 6, 7, 8)
_SPACED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")
_SPLIT_LETTERS = re.compile(r"[^\W_](?:[.\-_*~][^\W_]){2,}")
_MIXED = re.compile(r"[a-z][0-9@$!|+]+[a-z]|(?<![^\W_])[0-9@$]+[a-z]{2}|[a-z]{2}[0-9@$]{1,2}$")
_REPEATED = re.compile(r"([^\W\d_])\1\1")
_EDGE = re.compile(r"^[^\w@$]+|[^\w@$]+$|([$@])\1{2,}$")
_MEMO_WORDS = 1 << 17


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter trigram's last letter after the first two, over the whole corpus."""
    counts = np.full(TRIGRAMS, 0.05)
    for _, gram, n in trigram_counts(docs, F.lit("all")).collect():  # at most TRIGRAMS rows
        counts[gram] += n
    table = counts.reshape(CODES * CODES, CODES)
    return np.log(table / table.sum(axis=1, keepdims=True)).ravel().astype(np.float32)


class Restorer(dict):
    """Word as written -> the word meant, in lower case."""

    def __init__(self, model: np.ndarray):
        super().__init__()
        self.model, self.codes = model, code_table()

    def __missing__(self, word: str) -> str:
        if len(self) > _MEMO_WORDS:
            self.clear()
        core = word if word.isalpha() else _EDGE.sub("", word)
        if core.isalpha():
            if _REPEATED.search(core):
                core = self.best_path(core)
            self[word] = core
            return core
        if _SPLIT_LETTERS.fullmatch(core):
            core = re.sub(r"[.\-_*~]", "", core)
        if _MIXED.search(core) or _REPEATED.search(core):
            core = self.best_path(core)
        self[word] = core
        return core

    def best_path(self, word: str, gaps: bool = False) -> str:
        """The most likely reading of a disguised word, or with ``gaps`` of several words run together."""
        paths = {(0, 0): (0.0, "")}
        for run in re.finditer(r"(.)" if gaps else r"(.)\1*", word):
            char, length = run[1], len(run[0])
            letters = [(char, LITERAL_COST if char in LOOK_ALIKES else 0.0), *((c, SUBSTITUTION_COST) for c in LOOK_ALIKES.get(char, ""))]
            counts = (length,) if length < 3 else (1, 2)
            steps = [(letter * n, cost * n) for letter, cost in letters for n in counts]
            following: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in paths.items():
                for letters_out, cost in steps:
                    total, x, y = score - cost, a, b
                    code = int(self.codes[ord(letters_out[0]) & 0xFFFF])
                    for _ in letters_out:
                        total += float(self.model[(x * CODES + y) * CODES + code])
                        x, y = y, code
                    if (x, y) not in following or following[x, y][0] < total:
                        following[x, y] = total, text + letters_out
            if gaps:
                for (a, b), (score, text) in list(following.items()):
                    ended = score + float(self.model[(a * CODES + b) * CODES]), text + " "
                    following[b, 0] = max(ended, following.get((b, 0), ended))
            paths = following
        ends = ((score + float(self.model[(a * CODES + b) * CODES]), text) for (a, b), (score, text) in paths.items())
        return max(ends)[1].strip()

    def words(self, text: str) -> list[str]:
        """The restored words of a text."""
        low = text.lower()
        joined = _SPACED.sub(lambda m: self.best_path(m[0].replace(" ", ""), gaps=True), low)
        return list(map(self.__getitem__, joined.split()))


def restored(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """doc_id, text: every text in lower case with its disguised words restored."""
    def make():
        words = Restorer(model).words
        return lambda doc_id, text: (doc_id, " ".join(words(text or "")))

    return map_rows(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), make,
                    "doc_id bigint, text string")


class WordBuckets(dict):
    """Restored word -> the hash buckets of the word and of its first letters."""

    def __missing__(self, word: str) -> bytes:
        if len(self) > _MEMO_WORDS:
            self.clear()
        data, found = word.encode(), array("i")
        for end in (len(data), *(n for n in PREFIX_LENGTHS if len(data) > n)):  # in bytes, with a mark after beginnings
            found.append(crc32(b"" if end == len(data) else b"*", crc32(data[:end])) % (BUCKETS - 1) + 1)
        self[word] = found = found.tobytes()
        return found


def restored_words(model: np.ndarray) -> Callable[[], Callable[[str], Features]]:
    """Maker of a function from a text to the features of its restored words."""
    def make():
        words, buckets_of = Restorer(model).words, WordBuckets().__getitem__

        def features(text: str) -> Features:
            at = np.unique(np.frombuffer(b"".join(map(buckets_of, set(words(text)))), np.int32))
            at = np.concatenate([[0], at]).astype(np.int32)
            return at, np.ones(len(at), np.float32)

        return features
    return make


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES,
                    settings: Settings = SETTINGS) -> DataFrame:
    """doc_id, held_out, score, predicted: how likely each text is toxic.

    Labels (``doc_id``, ``toxic``) are learned from all folds but the held-out one.
    """
    features = restored_words(letter_model(docs))
    learnable = F.coalesce(fold("doc_id", FOLDS) != HELD_OUT_FOLD, F.lit(False))
    weights = train(labelled_examples(docs, labels, "toxic", learnable, max_examples), features, settings)
    return scored(docs, features, weights).select(
        "doc_id", F.coalesce(fold("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
