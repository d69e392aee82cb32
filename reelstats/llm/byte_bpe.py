"""Byte-level BPE encoding and decoding of whole documents.

A text is cut by ``SPLIT_PATTERN``; each match is encoded on its own from a
table of merge ranks. The merges are compiled into a transducer that reads a
match byte by byte.

What makes this possible: a token sequence is the result of merging exactly
when every two neighbours are, on their own, left apart by the merges. So the
last token of every prefix follows from the last tokens of shorter prefixes.
A state of the transducer is the longest run of bytes read last that some
vocabulary entry continues; a later token cannot begin before it, so whatever
all readings of the bytes from there on have in common is certain and is
emitted. The look-ahead is thus bounded by the longest entry. States are
determinised lazily: each transition is worked out on first use and kept, and
there are never more states than beginnings of vocabulary entries.

Decoding turns token ids back into bytes and text with an incremental UTF-8
decoder, so ids may arrive in portions that cut a character in two.

Null and empty texts have no tokens. Text that spells a special token is
ordinary text. Repeated rows and null ids are encoded like any other row.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.documents import kept_in_worker, portions

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
_MEMO_PIECES = 1 << 18
_MEMO_PAIRS = 1 << 19
#: Tokens are emitted at the end of a match, and in between whenever so many bytes are open.
_OPEN_BYTES = 1 << 10
_ROWS_AT_ONCE = 200
_IDS_AT_ONCE = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary entry -> rank (its token id) from a file of base64 entries and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, lines)}


Move = tuple["State", list[tuple[int, int, dict[int, bool]]]]


class State:
    """The longest run of bytes read last that some vocabulary entry continues.

    ``moves`` has, per next byte, the state after it and the entries that end there, the longest
    first: their size, their token, and which tokens are known to stay apart from it on its left.
    """

    __slots__ = ("held", "moves")

    def __init__(self, held: bytes):
        self.held = held
        self.moves: dict[int, Move] = {}


class Transducer:
    """Encodes one match of the split pattern at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.entries = {rank: entry for entry, rank in ranks.items()}
        self.never = max(self.entries, default=0) + 1
        self.sizes = [len(self.entries.get(rank, b"")) for rank in range(self.never)]
        self.openings = {entry[:n] for entry in ranks for n in range(len(entry))}
        self.edges: dict[int, tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]] = {}
        self.apart: dict[int, dict[int, bool]] = {}
        self.n_pairs = 0
        self.states = {b"": State(b"")}

    def edges_of(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """The parts that stood at the left and at the right end while the token was merged.

        Each comes with the rank of the merge that used it up.
        """
        known = self.edges.get(token)
        if known is None:
            entry = self.entries[token]
            parts = [entry[i:i + 1] for i in range(len(entry))]
            left, right = [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, self.never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = self.edges[token] = [*left, (entry, self.never)], [*right, (entry, self.never)]
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two neighbouring tokens gives these two tokens again.

        They are joined if a merge across their border ranks before the merges that use up the
        parts on its two sides; among equal ranks the leftmost merge comes first.
        """
        rank_of, never = self.ranks.get, self.never
        known = left < 0 or not any(
            (rank := rank_of(a + b, never)) < used_a and rank <= used_b and rank < never
            for a, used_a in self.edges_of(left)[1] for b, used_b in self.edges_of(right)[0])
        if self.n_pairs > _MEMO_PAIRS:
            for pairs in self.apart.values():
                pairs.clear()
            self.n_pairs = 0
        self.n_pairs += 1
        self.apart.setdefault(right, {})[left] = known
        return known

    def move(self, state: State, byte: int) -> Move:
        """The transition of a state by one byte."""
        read = state.held + bytes((byte,))
        tokens = [(len(read) - i, self.ranks[read[i:]]) for i in range(len(read)) if read[i:] in self.ranks]
        ends = [(size, token, self.apart.setdefault(token, {})) for size, token in tokens]
        held = next(read[i:] for i in range(len(read) + 1) if read[i:] in self.openings)
        following = self.states.get(held)
        if following is None:
            following = self.states[held] = State(held)
        state.moves[byte] = found = following, ends
        return found

    def emit(self, last: list[int], open_bytes: int, ids: list[int]) -> list[int]:
        """Add the tokens that are certain to ``ids``; returns the last tokens of the prefixes still open.

        Later tokens begin within the last ``open_bytes`` bytes or after them.
        """
        borders = set(range(len(last) - 1 - open_bytes, len(last)))
        while len(borders) > 1:
            furthest = max(borders)
            borders.remove(furthest)
            borders.add(furthest - self.sizes[last[furthest]])
        sure = borders.pop()
        ids += self.tokens_to(last, sure)
        return last[sure:]

    def tokens_to(self, last: list[int], end: int) -> list[int]:
        """The tokens of the first ``end`` open bytes."""
        tokens, sizes = [], self.sizes
        while end:
            token = last[end]
            tokens.append(token)
            end -= sizes[token]
        tokens.reverse()
        return tokens

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        state, ids, last = self.states[b""], [], [-1]
        for byte in piece:
            state, ends = state.moves.get(byte) or self.move(state, byte)
            for size, token, apart in ends:
                known = apart.get(last[-size])
                if known or (known is None and self.stay_apart(last[-size], token)):
                    break
            last.append(token)
            if len(last) > _OPEN_BYTES:
                last = self.emit(last, len(state.held), ids)
        return ids + self.tokens_to(last, len(last) - 1)


class PieceIds(dict):
    """Match of the split pattern -> its ids as 32-bit integers, encoded on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = Transducer(ranks)

    def __missing__(self, piece: str) -> bytes:
        if len(self) > _MEMO_PIECES:
            self.clear()
        ids = array("i", self.transducer.encode(piece.encode())).tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids


def decoded_text(ids: Iterable[np.ndarray], entries: list[bytes]) -> Iterator[str]:
    """Text of token ids that arrive in portions; a character cut by a portion's end waits for the next."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for portion in ids:
        yield decoder.decode(b"".join(map(entries.__getitem__, portion.tolist())))
    yield decoder.decode(b"", final=True)


def _encoder(ranks: dict[bytes, int], vocabulary: str) -> Callable[[pa.Array], pa.ListArray]:
    """A function from texts to their token ids."""
    find = regex.compile(SPLIT_PATTERN).findall
    ids_of = kept_in_worker(f"byte-bpe {vocabulary}", lambda: PieceIds(ranks)).__getitem__

    def encoded(texts: pa.Array) -> pa.ListArray:
        parts = [b"".join(map(ids_of, find(text.as_py() or ""))) for text in texts]
        gc.freeze()  # the kept states are never garbage; searching them again and again costs much time
        ends = np.cumsum([0, *map(len, parts)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), dtype=np.int32)))

    return encoded


def _decoder(ranks: dict[bytes, int]) -> Callable[[pa.ListArray], pa.Array]:
    """A function from token ids to the texts that they stand for."""
    entries = [b""] * (max(ranks.values(), default=-1) + 1)
    for entry, rank in ranks.items():
        entries[rank] = entry

    def decoded(lists: pa.ListArray) -> pa.Array:
        texts = []
        for row in lists:
            ids = row.values.to_numpy() if row.is_valid else np.empty(0, np.int32)
            parts = (ids[i:i + _IDS_AT_ONCE] for i in range(0, len(ids), _IDS_AT_ONCE))
            texts.append("".join(decoded_text(parts, entries)))
        return pa.array(texts, pa.string())

    return decoded


def encode(docs: DataFrame, ranks: dict[bytes, int], decoded: bool = False) -> DataFrame:
    """doc_id, token_ids (array<int>) of every document.

    With ``decoded``, a column ``text`` has what the ids decode to, worked out in the same task.
    """
    vocabulary = xxhash.xxh64_hexdigest(repr(sorted(ranks.items())))
    names = ["doc_id", "token_ids", "text"][:2 + decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, to_text = _encoder(ranks, vocabulary), _decoder(ranks)
        for batch in portions(batches, _ROWS_AT_ONCE):
            ids = to_ids(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, *([to_text(ids)] if decoded else [])], names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, token_ids array<int>" + ", text string" * decoded)


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` (doc_id, token_ids) with the decoded ``text`` as a further column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_text = _decoder(ranks)
        for batch in portions(batches, _ROWS_AT_ONCE):
            yield pa.RecordBatch.from_arrays([*batch.columns, to_text(batch.column(1))], ["doc_id", "token_ids", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(run, "doc_id bigint, token_ids array<int>, text string")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256: a check sum of each document's round trip.

    ``ids_sha256`` covers the decimal ids joined by commas, ``decoded_sha256`` the decoded UTF-8 text.
    """
    return encode(docs, ranks, decoded=True).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
