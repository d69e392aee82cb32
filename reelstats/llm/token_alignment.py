"""Alignment of the tokens that two tokenizers give the same text.

A text, with a space before it, is encoded by a byte-level BPE (A) and by a sentence-piece model (B). Both
cover the same bytes. Where a token of either ends at the same byte, the text can be cut: between two cuts
lies a group of A tokens that stands for a group of B tokens.

Cuts are found by dividing and conquering. Of each interval, the token end of A nearest to the middle that
also ends a token of B, looked up by bisection, cuts it in two; both halves are treated likewise, until
intervals have no cut inside. All intervals of a portion of documents are divided in step.

Two tokens are linked where their bytes overlap. ``with_link_strength`` compares each link with how often its
two ids are linked in the whole corpus. Id pairs with more than a millionth of all links are at most a million
and go to every task; the others are looked up by a join, in which no key is frequent.

Texts that are null or empty, and texts that the tokens don't give back byte by byte, have no tokens. Text that
spells a special token is ordinary text. Repeated rows and null ids are aligned like any other row.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.byte_bpe import SPLIT_PATTERN
from reelstats.llm.documents import kept_in_worker, portions, stored

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
FREQUENT_SHARE = 1e-6
_ROWS_AT_ONCE = 200
_MEMO_CHUNKS = 1 << 18
#: From a white space after other text up to the next; tokens of neither kind reach across such a border.
_CHUNK = r"\s+\S*(?:[^\S \n]\s*\S*)*"
_ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
            "pairs array<bigint>, counts array<int>")


@dataclass(frozen=True)
class TokenizerFiles:
    """Contents of the files of the two tokenizers."""

    byte_bpe: str
    pieces: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> TokenizerFiles:
        """The files of a folder, by default the one that ``TOKENIZER_DIR`` names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, BYTE_BPE_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
            return cls(a.read(), b.read())


class Spelling:
    """Turns token ids into the bytes that they stand for."""

    def __init__(self, names: list[bytes]):
        self.sizes = np.array([*map(len, names)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(names), np.uint8)

    def __call__(self, ids: bytes) -> bytes:
        tokens = np.frombuffer(ids, np.int32)
        sizes = self.sizes[tokens]
        ends = np.cumsum(sizes)
        return self.letters[np.repeat(self.starts[tokens] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()


class Encoders:
    """Both tokenizers, how they spell their tokens, and the tokens of the chunks met so far."""

    def __init__(self, files: TokenizerFiles):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; the rest follow from 256 on
        others = (b for b in range(256) if b not in plain)
        byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
        vocabulary = json.loads(files.byte_bpe)["model"]["vocab"]
        ranks = {bytes(map(byte_of.__getitem__, entry)): i for entry, i in vocabulary.items()}  # ids follow the order of merges
        entries = {i: entry for entry, i in ranks.items()}
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        self.spell_a = Spelling([entries.get(i, b"") for i in range(max(entries) + 1)])
        self.spell_b = Spelling([bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                                 for i, name in enumerate(names)])
        self.encode_bytes = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                              special_tokens={}).encode_ordinary
        self.pieces, self.blank = pieces, pieces.piece_to_id("▁")
        across = any(re.search("[^▁]▁|\n", name) for name in names)
        self.chunks = re.compile(r"(?s).+" if across else _CHUNK).findall
        self.a: dict[str, bytes] = {}
        self.b: dict[str, bytes] = {}

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks not met before."""
        # the piece model puts a space before what it encodes, and leaves an empty text empty
        for chunk, b in zip(chunks, self.pieces.encode([c[1:] if c[0] == " " else c for c in chunks], num_threads=1)):
            self.a[chunk] = array("i", self.encode_bytes(chunk)).tobytes()
            self.b[chunk] = array("i", [self.blank] if chunk == " " else b if chunk[0] == " " else b[1:]).tobytes()

    def __call__(self, texts: list[str | None]) -> list[tuple[bytes, bytes] | None]:
        """The ids of A and of B as 32-bit integers; None for texts that they don't give back."""
        if len(self.a) > _MEMO_CHUNKS:
            self.a, self.b = {}, {}
        in_chunks = [self.chunks(" " + text) if text else [] for text in texts]
        self.learn(list(set().union(*in_chunks).difference(self.a)))
        found = []
        for text, chunks in zip(texts, in_chunks):
            a, b = b"".join(map(self.a.__getitem__, chunks)), b"".join(map(self.b.__getitem__, chunks))
            found.append((a, b) if chunks and self.spell_a(a) == self.spell_b(b) == f" {text}".encode() else None)
        return found


def cuts_near_middle(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Per interval [first, last) of ``a``, the position nearest to its middle whose end is in ``b``, or -1."""
    middle, cut = (first + last) // 2, np.full(len(first), -1)
    furthest = np.maximum(middle - first, last - 1 - middle)
    todo, reach = np.arange(len(first)), 0
    while len(todo):
        # twice as far at each try, so that long intervals without a cut take few tries
        away = np.arange(reach, 2 * reach + 1)
        at = middle[todo, None] + (np.stack([-away, away], axis=1).ravel() if reach else away)
        inside = (at >= first[todo, None]) & (at < last[todo, None])
        ends = a[np.where(inside, at, 0)]
        shared = inside & (b[np.searchsorted(b, ends)] == ends)
        nearest = shared.argmax(axis=1)
        found = shared[np.arange(len(todo)), nearest]
        cut[todo[found]] = at[found, nearest[found]]
        reach = 2 * reach + 1
        todo = todo[~found & (furthest[todo] >= reach)]
    return cut


def shared_cuts(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of ``a`` whose end is also in ``b``, in order.

    ``a`` and ``b`` hold the increasing token ends of several texts, one text after the other; ``sizes`` has
    the number of A tokens of each. The ends of the texts themselves are in both.
    """
    last = np.cumsum(sizes) - 1
    first, cuts = last + 1 - sizes, [last]
    while len(first):
        cut = cuts_near_middle(a, b, first, last)
        first, last, cut = (x[cut >= 0] for x in (first, last, cut))
        cuts.append(cut)
        first, last = np.concatenate([first, cut + 1]), np.concatenate([cut, last])
        first, last = first[last > first], last[last > first]
    return np.sort(np.concatenate(cuts))


def _places(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the tokens of A and of B stand when each group's A tokens are followed by its B tokens."""
    b_before, a_through = np.cumsum(b_sizes) - b_sizes, np.cumsum(a_sizes)
    return (np.arange(a_sizes.sum()) + np.repeat(b_before, a_sizes), np.arange(b_sizes.sum()) + np.repeat(a_through, b_sizes))


class Aligner:
    """Aligns a portion of texts at a time."""

    def __init__(self, files: TokenizerFiles):
        self.encoders = Encoders(files)
        self.sizes_a, self.sizes_b = self.encoders.spell_a.sizes, self.encoders.spell_b.sizes
        self.written = [f"{i}{mark}" for i in range(max(len(self.sizes_a), len(self.sizes_b))) for mark in ",|;"]

    def __call__(self, texts: list[str | None]) -> list[pa.Array]:
        """n_a, n_b, n_groups, n_links, groups, pairs, counts of each text."""
        encoded = self.encoders(texts)
        has = np.flatnonzero([x is not None for x in encoded])
        numbers = np.zeros((4, len(texts)), np.int64)
        groups, n_pairs, pairs, counts = [""] * len(texts), np.zeros(len(texts), np.int64), np.empty(0, np.int64), np.empty(0, np.int32)
        if len(has):
            n_a, n_b = (np.array([len(encoded[i][side]) // 4 for i in has]) for side in (0, 1))
            a, b = (np.frombuffer(b"".join(encoded[i][side] for i in has), np.int32).astype(np.int64) for side in (0, 1))
            a_ends, b_ends = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
            a_texts, b_texts = np.cumsum(n_a), np.cumsum(n_b)

            cuts = shared_cuts(a_ends, b_ends, n_a)
            b_cuts = np.searchsorted(b_ends, a_ends[cuts])
            ids = np.empty(len(a) + len(b), np.int64)
            a_at, b_at = _places(np.diff(cuts, prepend=-1), np.diff(b_cuts, prepend=-1))
            ids[a_at], ids[b_at] = 3 * a, 3 * b
            ids[a_at[cuts]] += 1
            ids[b_at[b_cuts]] += 2
            for i, start, end in zip(has, a_texts + b_texts - n_a - n_b, a_texts + b_texts):
                groups[i] = "".join(map(self.written.__getitem__, ids[start:end].tolist()))[:-1]

            # between two neighbouring ends of either kind, one A token overlaps one B token
            ends_at = np.zeros((2, a_ends[-1] + 1), np.int32)
            ends_at[0, a_ends], ends_at[1, b_ends] = 1, 1
            ends = np.flatnonzero(ends_at[0] | ends_at[1])
            a_before, b_before = np.cumsum(ends_at, axis=1, dtype=np.int32)[:, ends - 1]
            n_links = np.diff(np.searchsorted(ends, a_ends[a_texts - 1]) + 1, prepend=0)
            all_pairs = len(self.sizes_a) * len(self.sizes_b)
            keys = np.sort(np.repeat(has, n_links) * all_pairs + a[a_before] * len(self.sizes_b) + b[b_before])
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            counts = np.diff(starts, append=len(keys)).astype(np.int32)
            n_pairs, pairs = np.bincount(keys[starts] // all_pairs, minlength=len(texts)), keys[starts] % all_pairs
            numbers[:, has] = n_a, n_b, np.diff(np.searchsorted(cuts, a_texts), prepend=0), n_links
        offsets = pa.array(np.concatenate([[0], np.cumsum(n_pairs)]), pa.int32())
        return [*map(pa.array, numbers), pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(pairs)),
                pa.ListArray.from_arrays(offsets, pa.array(counts))]


def align(docs: DataFrame, files: TokenizerFiles) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups, pairs, counts of every document.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the A ids, then the B ids of each group. ``pairs`` has the distinct
    linked ids as ``a * (size of B's vocabulary) + b``, ``counts`` how many links of the document each has.
    """
    name = f"token-alignment {xxhash.xxh64_hexdigest(files.byte_bpe)} {xxhash.xxh64_hexdigest(files.pieces)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = kept_in_worker(name, lambda: Aligner(files))
        for batch in portions(batches, _ROWS_AT_ONCE):
            yield pa.RecordBatch.from_arrays([batch.column(0), *aligned(batch.column(1).to_pylist())],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "counts"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, _ALIGNED)


def pair_strengths(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """pair, total, best: links of each id pair in the whole corpus, and whether no pair of its B id has more."""
    totals = stored(aligned.select(F.posexplode("pairs").alias("at", "pair"), "counts")
                    .groupBy("pair").agg(F.sum(F.expr("counts[at]")).alias("total")), "pair-totals")
    piece = (F.col("pair") % n_pieces).alias("piece")
    most = totals.groupBy(piece).agg(F.max("total").alias("most"))
    return totals.withColumn("piece", piece).join(most, "piece").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))


def with_link_strength(aligned: DataFrame, n_pieces: int, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """``aligned`` without pairs and counts, with ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose id pair is the most frequent of its B id in the corpus, ties included;
    ``count_sum`` adds up the corpus-wide number of links of each link's id pair.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    strengths = stored(pair_strengths(rows, n_pieces), "pair-strengths")
    least = frequent_share * (strengths.agg(F.sum("total")).first()[0] or 0)
    frequent = F.broadcast(strengths.where(F.col("total") > least))  # at most 1 / frequent_share rows
    links = (rows.select("row", F.posexplode("pairs").alias("at", "pair"), "counts")
             .select("row", "pair", F.expr("counts[at]").alias("n")))
    known = links.join(frequent, "pair").unionByName(
        links.join(frequent.select("pair"), "pair", "left_anti").join(strengths.where(F.col("total") <= least), "pair"))
    sums = known.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("n") * F.col("total")).alias("count_sum"))
    return rows.drop("pairs", "counts").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def alignment_digests(docs: DataFrame, files: TokenizerFiles) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256 of every document.

    The check sum covers ``groups``; it is empty for documents without tokens.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align(docs, files).withColumn("groups_sha256", digest).drop("groups")
    n_pieces = sentencepiece.SentencePieceProcessor(model_proto=files.pieces).get_piece_size()
    return with_link_strength(aligned, n_pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
