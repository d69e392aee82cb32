"""Documents that contain items of a benchmark.

The items are held in a BM25 inverted index, and every passage of every
document is a query against it. A passage's score for an item is the share of
the item's own BM25 weight that its words cover, so one threshold fits all
items. Block-max WAND retrieves all items above it: postings are skipped
wherever the largest weights of their terms, first over the whole list and then
over the block at hand, cannot reach the threshold. A passage whose terms
cannot reach it at all is dismissed by one sum.

A retrieved item counts only if both its question and its answer overlap the
passage: at least ``MIN_OVERLAP`` of the five-word shingles of each (or all of
a shorter part's words in a row). One changed word breaks five shingles, too many
for a part of fewer than ``FEW_WORDS`` words; such a part also overlaps if that
share of its words stands somewhere in the passage as it should, in order and
with no more words between them than are missing.

Items are indexed by length. A new passage begins after every quarter of the
length of an index's longest item and is a quarter longer than that item, so
every occurrence lies whole in some passage. Large benchmarks are searched in blocks of ``ITEMS_PER_BLOCK`` items,
which bounds what a task holds. Null and empty texts match nothing; repeated
rows and items are each reported.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import log, log2
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.documents import stored, without_ids

K1, B = 1.2, 0.75
MIN_SCORE = 0.7
MIN_OVERLAP = 0.8
SHINGLE_WORDS = 5
FEW_WORDS = 30
ITEMS_PER_BLOCK = 10_000
LETTERS_PER_BLOCK = 20_000_000
_POSTINGS_PER_BLOCK = 64
_current_item = attrgetter("item")
_WORDS = re.compile(r"\w+").findall

Part = tuple[str, ...]


def question_and_answer(text: str) -> tuple[Part, Part]:
    """The words of an item's question and answer.

    The answer is what follows the last question mark, or else the last sentence. An item of one
    sentence is both.
    """
    head, mark, tail = text.rpartition("?")
    if not (mark and _WORDS(tail)):
        cut = [m.end() for m in re.finditer(r"[.!?\n]\s+", text.strip())]
        head, tail = (text.strip()[:cut[-1]], text.strip()[cut[-1]:]) if cut else (text, text)
    question, answer = tuple(_WORDS(head.lower())), tuple(_WORDS(tail.lower()))
    return question or answer, answer or question


def shingles(words: Part, n: int) -> set[Part]:
    return {words[i:i + n] for i in range(len(words) - n + 1)}


def share_in_order(part: Part, passage: Part) -> float:
    """1 less the share of words to change, add or leave out to find the part somewhere in the passage."""
    edits = [0] * (len(passage) + 1)
    for i, word in enumerate(part, 1):
        above, edits = edits, [i]
        for j, other in enumerate(passage, 1):
            edits.append(min(above[j - 1] + (word != other), above[j] + 1, edits[j - 1] + 1))
    return 1 - min(edits) / len(part)


def overlap(part: Part, passage: Part) -> float:
    """The share of a part's shingles that the passage has, or of a short part's words in order if that is more."""
    n = min(SHINGLE_WORDS, len(part))
    wanted = shingles(part, n)
    share = len(wanted & shingles(passage, n)) / len(wanted)
    return max(share, share_in_order(part, passage)) if share < 1 and SHINGLE_WORDS <= len(part) < FEW_WORDS else share


class Postings:
    """The items with one term, in order, with the weight of the term in each and per block the largest.

    ``at`` is the current place in the list and ``item`` the item there.
    """

    __slots__ = ("items", "weights", "largest", "block_largest", "at", "item")

    def __init__(self, found: list[tuple[int, float]]):
        self.items, self.weights = [i for i, _ in found], [w for _, w in found]
        self.largest = max(self.weights)
        self.block_largest = [max(self.weights[i:i + _POSTINGS_PER_BLOCK])
                              for i in range(0, len(found), _POSTINGS_PER_BLOCK)]
        self.rewind()

    def rewind(self) -> None:
        self.at, self.item = 0, self.items[0]

    def seek(self, item: int) -> bool:
        """Move to the first posting of ``item`` or a later one; False at the end of the list."""
        items, at, size = self.items, self.at, _POSTINGS_PER_BLOCK
        end = len(items)
        if items[-1] < item:
            return False
        while items[min(end, (at // size + 1) * size) - 1] < item:
            at = (at // size + 1) * size  # skip whole blocks
        while items[at] < item:
            at += 1
        self.at, self.item = at, items[at]
        return True

    def block(self) -> tuple[float, int]:
        """The largest weight of the current block and the last item in it."""
        n = self.at // _POSTINGS_PER_BLOCK
        return self.block_largest[n], self.items[min(len(self.items), (n + 1) * _POSTINGS_PER_BLOCK) - 1]


class Index:
    """An inverted index of items of similar length."""

    def __init__(self, items: list[tuple[int, list[str]]], terms: dict[str, int]):
        n, mean = len(items), sum(len(w) for _, w in items) / len(items)
        self.item_ids = [i for i, _ in items]
        self.longest = max(len(w) for _, w in items)
        df = Counter(t for _, words in items for t in set(words))
        found: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for place, (_, words) in enumerate(items):
            norm = K1 * (1 - B + B * len(words) / mean)
            weights = {t: log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * tf * (K1 + 1) / (tf + norm)
                       for t, tf in Counter(words).items()}
            total = sum(weights.values())
            for term, weight in weights.items():
                found[terms.setdefault(term, len(terms) + 1)].append((place, weight / total))
        self.postings = {term: Postings(p) for term, p in found.items()}
        self.largest = np.zeros(0)

    def finish(self, n_terms: int) -> None:
        """Lay out the largest weight of every term of the vocabulary, for whole texts at once."""
        self.largest = np.zeros(n_terms + 1)
        for term, p in self.postings.items():
            self.largest[term] = p.largest

    def search(self, terms: set[int], least: float) -> Iterator[tuple[int, float]]:
        """Place and score of every item whose score is at least ``least``, by block-max WAND."""
        lists = [p for t in terms if (p := self.postings.get(t))]
        for p in lists:
            p.rewind()
        while lists:
            lists.sort(key=_current_item)
            bound, pivot = 0.0, -1
            for i, p in enumerate(lists):
                bound += p.largest
                if bound >= least:
                    pivot = i
                    break
            if pivot < 0:
                return
            item = lists[pivot].item
            while pivot + 1 < len(lists) and lists[pivot + 1].item == item:
                pivot += 1
            open_lists = [p for p in lists[:pivot + 1] if p.item == item or p.seek(item)]
            blocks = [p.block() for p in open_lists]
            if sum(largest for largest, _ in blocks) >= least:
                score = sum(p.weights[p.at] for p in open_lists if p.item == item)
                if score >= least:
                    yield item, score
                following = item + 1
            else:  # no item of these blocks can reach the threshold
                following = min(last for _, last in blocks) + 1 if blocks else item + 1
                if pivot + 1 < len(lists):
                    following = min(following, lists[pivot + 1].item)
            lists = [p for p in open_lists if p.item >= following or p.seek(following)] + lists[pivot + 1:]


def likely_passages(weights: np.ndarray, longest: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the passages in which the largest weights of all words, repeated or not, reach ``least``."""
    step = max(1, longest // 4)
    sums = np.zeros(len(weights) + 1)
    np.cumsum(weights, out=sums[1:])
    starts = np.arange(0, len(weights), step)
    ends = np.minimum(starts + (longest + step), len(weights))
    likely = np.flatnonzero(sums[ends] - sums[starts] >= least)
    return starts[likely], ends[likely]


def last_places(terms: np.ndarray) -> np.ndarray:
    """For each word of a text, where the same word stood before (-1 for the first time)."""
    order = np.argsort(terms, kind="stable")
    again = terms[order[1:]] == terms[order[:-1]]
    before = np.full(len(terms), -1)
    before[order[1:][again]] = order[:-1][again]
    return before


def possible_passages(weights: np.ndarray, before: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                      least: float) -> list[tuple[int, int]]:
    """Those of the given passages whose different words reach ``least``."""
    places = starts[:, None] + np.arange((ends - starts).max())
    inside = places < ends[:, None]
    places = np.minimum(places, len(weights) - 1)
    reached = (weights[places] * (inside & (before[places] < starts[:, None]))).sum(axis=1) >= least
    return list(zip(starts[reached].tolist(), ends[reached].tolist()))


class Benchmark:
    """The indexes of a block of items, one per class of length."""

    def __init__(self, items: list[tuple[int, str]]):
        self.terms: dict[str, int] = {}
        self.parts = [question_and_answer(text) for _, text in items]
        classes: dict[int, list[tuple[int, list[str]]]] = defaultdict(list)
        for place, (_, text) in enumerate(items):
            if words := _WORDS(text.lower()):
                classes[round(3 * log2(len(words)))].append((place, words))
        self.ids = [i for i, _ in items]
        self.indexes = [Index(members, self.terms) for members in classes.values()]
        for index in self.indexes:
            index.finish(len(self.terms))

    def items_in(self, text: str, least: float = MIN_SCORE) -> list[tuple[int, float, float, float]]:
        """item_id, score, question overlap and answer overlap of each item that the text contains."""
        words = _WORDS(text.lower())
        if not words:
            return []
        terms = np.fromiter(map(self.terms.get, words, repeat(0)), np.int32, len(words))
        before = None
        best: dict[int, tuple[float, float, float]] = {}
        for index in self.indexes:
            weights = index.largest[terms]
            starts, ends = likely_passages(weights, index.longest, least - 1e-9)
            if not len(starts):
                continue
            before = last_places(terms) if before is None else before
            for start, end in possible_passages(weights, before, starts, ends, least - 1e-9):
                found = set(terms[start:end].tolist())
                passage = None
                for place, score in index.search(found, least - 1e-9):
                    passage = passage or tuple(words[start:end])
                    item = index.item_ids[place]
                    question, answer = (overlap(part, passage) for part in self.parts[item])
                    if min(question, answer) >= MIN_OVERLAP:
                        best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (score, question, answer))
        return [(self.ids[item], *found) for item, found in sorted(best.items())]


def contaminated(docs: DataFrame, benchmark: DataFrame, items_per_block: int = ITEMS_PER_BLOCK,
                 letters_per_block: int = LETTERS_PER_BLOCK) -> DataFrame:
    """doc_id, item_id, score, question_overlap, answer_overlap of every item found in a document.

    The items are dealt by hash to as many blocks as keep an average block within both limits.
    """
    schema = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where(F.col("text").isNotNull())
    n_items, n_letters = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    n_blocks = max(1, -(-n_items // items_per_block), -(-n_letters // letters_per_block))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))

    def searched(held: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = Benchmark(held).items_in
            names = [part.split()[0] for part in schema.split(", ")]
            for batch in batches:
                rows = [(doc_id.as_py(), *item) for doc_id, text in zip(*batch.columns) for item in find(text.as_py() or "")]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64() if i < 2 else pa.float64()) for i, c in enumerate(zip(*rows))], names)

        return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, schema)

    def findings(n: int) -> DataFrame:
        return stored(searched([tuple(r) for r in items.where(block == n).collect()]), "benchmark-findings")

    # the findings of a block are stored before the next is collected, so only one is held at a time
    return reduce(DataFrame.unionByName, map(findings, range(n_blocks)))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without an id stay."""
    return without_ids(docs, contaminated(docs, benchmark), "contaminated")
