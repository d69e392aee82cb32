"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of that bit over the
XXH64 hashes of the document's word shingles. Documents whose fingerprints
differ in at most ``max_bits`` bits are linked, and linked documents form a
component.

Links are found by a self-join of a binary trie over the distinct
fingerprints. Pairs of trie nodes are walked downwards together; a pair
carries the number of bits in which its two prefixes differ and is dropped as
soon as that exceeds ``max_bits``. To share the walk between tasks, the bits
are read in ``max_bits + 1`` rotations: two fingerprints within the limit agree
on at least one whole block of bits, so in the rotation that starts with this
block their common path begins with equal prefixes, and only such pairs need
to meet in a task. Node pairs that still hold too many fingerprints are split
further down the trie before any task receives them. Every task reports a
spanning set of its links, at most one per fingerprint, which keeps components
whole without writing out all pairs of a large group.

Empty and null texts have fingerprint zero and are linked like any other. A
row without a ``doc_id`` is fingerprinted and can link others, but never names
a component. Repeated rows are returned as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.documents import map_rows, stored, without_ids
from reelstats.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_VOTES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 20


def fingerprint_of(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of one UTF-8 text (0 without words)."""
    words = (text or b"").lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), "<u8", total)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, total, _VOTES_AT_ONCE):
        part = hashes[start:start + _VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, bits: the fingerprint of every document as a bigint."""
    def make():
        return lambda doc_id, text: (doc_id, fingerprint_of(text, shingle_words))

    return map_rows(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")), make,
                    "doc_id bigint, bits bigint")


def _node_pairs(values: np.ndarray, first: np.ndarray, last: np.ndarray, other_first: np.ndarray,
                other_last: np.ndarray, errors: np.ndarray, depth: np.ndarray,
                max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk trie node pairs down to single values; yields the positions of linked values.

    A node is a range of the sorted ``values`` with a common prefix of
    ``depth`` bits. Only pairs of nodes within ``max_bits`` errors survive a
    level. The frontier is walked in bounded portions, the deepest first.
    """
    todo = [(first, last, other_first, other_last, errors, depth)]
    while todo:
        a, b, c, d, e, k = todo.pop()
        if len(a) > _PAIRS_AT_ONCE:
            half = len(a) // 2
            todo += [tuple(x[:half] for x in (a, b, c, d, e, k)), tuple(x[half:] for x in (a, b, c, d, e, k))]
            continue
        single = (b - a == 1) & (d - c == 1)
        if single.any():
            i, j = a[single], c[single]
            near = (np.bitwise_count(values[i] ^ values[j]) <= max_bits) & (i != j)
            yield i[near], j[near]
            a, b, c, d, e, k = (x[~single] for x in (a, b, c, d, e, k))
        if not len(a):
            continue
        bit = np.uint64(1) << (63 - k).astype(np.uint64)
        above = ~((bit << np.uint64(1)) - np.uint64(1))
        split = np.searchsorted(values, (values[a] & above) | bit)
        other_split = np.searchsorted(values, (values[c] & above) | bit)
        same = a == c
        children = [(a, split, c, other_split, e), (split, b, other_split, d, e), (a, split, other_split, d, e + 1),
                    tuple(x[~same] for x in (split, b, c, other_split, e + 1))]
        a, b, c, d, e = (np.concatenate(x) for x in zip(*children))
        k = np.concatenate([k, k, k, k[~same]]) + 1
        keep = (b > a) & (d > c) & (e <= max_bits) & ~((a == c) & (b - a == 1))
        if keep.any():
            todo.append(tuple(x[keep] for x in (a, b, c, d, e, k)))


def spanning_links(n: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each linked position with the smallest position of its component."""
    if not pairs:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    i, j = (np.concatenate(x) for x in zip(*pairs))
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        before = root.copy()
        for side in (root[i], root[j], i, j):
            np.minimum.at(root, side, low)
        root = root[root]
        if np.array_equal(before, root):
            break
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def _links_of(values: np.ndarray, begin: list[np.ndarray], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    linked, root = spanning_links(len(values), list(_node_pairs(values, *begin, max_bits)))
    return values[linked], values[root]


def trie_links(values: np.ndarray, node: np.ndarray, diff: np.ndarray, depth: int,
               max_bits: int = MAX_BITS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links (value, value) found below the given node pairs, at most one per value and node pair.

    Rows with equal (``node``, ``diff``) form one node pair: the trie node with the prefix
    ``node``, ``depth`` bits long, and the one with the prefix ``node ^ diff``. A zero ``diff``
    pairs a node with itself. Rows are sorted by node, diff and value.
    """
    found = []
    alone = diff == 0
    own, nodes = values[alone], node[alone]
    if len(own):
        starts = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
        ends = np.concatenate([starts[1:], [len(own)]])
        starts, ends = starts[ends - starts > 1], ends[ends - starts > 1]
        zero = np.zeros(len(starts), dtype=np.int64)
        found.append(_links_of(own, [starts, ends, starts, ends, zero, zero + depth], max_bits))
    others, node, diff = values[~alone], node[~alone], diff[~alone]
    edges = np.flatnonzero((node[1:] != node[:-1]) | (diff[1:] != diff[:-1])) + 1
    for part, x in zip(np.split(others, edges), diff[np.concatenate([[0], edges])] if len(others) else []):
        prefix = part >> np.uint64(64 - depth)
        cut = int(np.argmax(prefix != prefix[0]))
        if cut:  # otherwise one of the two nodes is empty
            begin = [np.array([n]) for n in (0, cut, cut, len(part), int(x).bit_count(), depth)]
            found.append(_links_of(part, begin, max_bits))
    return found


def _rotated(bits: Column, by: int) -> Column:
    if by % 64 == 0:
        return bits
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by))


def _rotated_back(values: np.ndarray, by: int) -> np.ndarray:
    return (values >> np.uint64(by)) | (values << np.uint64(64 - by)) if by else values


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, node_size: int = 20_000,
                        levels: int = 6) -> DataFrame:
    """src, dst: links that connect all fingerprints within ``max_bits`` bits of each other.

    ``distinct`` has one row per fingerprint, ``bits``. Node pairs with more than ``node_size``
    fingerprints are taken ``levels`` bits further down the trie, again and again, until none is
    left, so the size of a task's work does not depend on the size of a group of near copies.
    """
    block = 64 // (max_bits + 1)
    keys = ["turn", "depth", "node", "diff"]
    turns = F.explode(F.array(*[F.struct(F.lit(i * block).alias("turn"), _rotated(F.col("bits"), i * block).alias("value"))
                                for i in range(max_bits + 1)]))
    nodes = (distinct.select(turns.alias("t")).select("t.turn", "t.value")
             .select("turn", F.lit(block).alias("depth"), F.shiftrightunsigned("value", 64 - block).alias("node"),
                     F.lit(0).cast("bigint").alias("diff"), "value"))
    ready = []
    while True:
        large = stored(nodes.groupBy(*keys).count().where(F.col("count") > node_size).select(*keys), "large-nodes")
        if large.isEmpty():
            break
        ready.append(nodes.join(large, keys, "left_anti"))
        below = [m for m in range(1 << levels) if m.bit_count() <= max_bits]
        deeper = F.least(F.lit(levels), F.lit(64) - F.col("depth"))
        step = (nodes.join(large, keys, "left_semi")
                .withColumn("down", deeper)
                .withColumn("mask", F.explode(F.array(*[F.lit(m).cast("bigint") for m in below])))
                .where(F.col("mask") < F.expr("shiftleft(1L, down)"))
                .withColumn("depth", (F.col("depth") + F.col("down")).cast("int"))
                .withColumn("diff", F.expr("shiftleft(diff, down)").bitwiseOR(F.col("mask")))
                .where(F.bit_count("diff") <= max_bits)
                .withColumn("own", F.expr("shiftrightunsigned(value, 64 - depth)")))
        nodes = stored(step.select("turn", "depth", F.least("own", F.col("own").bitwiseXOR(F.col("diff"))).alias("node"),
                                   "diff", "value"), "nodes")
    for part in ready:
        nodes = nodes.unionByName(part)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            if batch is None:
                rows, rest = rest, None
            else:
                table = pa.Table.from_batches([batch])
                rows = table if rest is None else pa.concat_tables([rest, table])
                if not len(rows):
                    continue
                # the last node pair may go on in the next batch
                ends = [c != c[-1] for c in (rows[k].to_numpy() for k in keys)]
                cut = len(rows) - int(np.argmax(np.any(ends, axis=0)[::-1])) if np.any(ends) else 0
                rows, rest = rows.slice(0, cut), rows.slice(cut)
            if rows is None or not len(rows):
                continue
            turn, depth, node, diff, value = (rows[c].to_numpy() for c in [*keys, "value"])
            for t, k in set(zip(turn.tolist(), depth.tolist())):
                of = (turn == t) & (depth == k)
                for src, dst in trie_links(value[of].view(np.uint64), node[of], diff[of], k, max_bits):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(_rotated_back(x, t).view(np.int64)) for x in (src, dst)], ["src", "dst"])

    # values sort as unsigned numbers once their sign bit is flipped
    return (nodes.repartition(*keys)
            .sortWithinPartitions(*keys, F.col("value").bitwiseXOR(F.lit(-(1 << 63)).cast("bigint")))
            .mapInArrow(join, "src bigint, dst bigint"))


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint, component_id of every document.

    ``fingerprint`` has 16 lower-case hex digits; ``component_id`` is the smallest ``doc_id`` that
    can be reached over links, the document's own included.
    """
    bits = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(bits.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = stored(linked_fingerprints(distinct.select("bits"), max_bits), "fingerprint-links")
    groups = connected_components(links.select(F.col("src").alias("id")), links).withColumnRenamed("id", "bits")
    linked = distinct.join(groups, "bits")
    firsts = linked.groupBy("component").agg(F.min("first_id").alias("group_first"))
    of_linked = stored(linked.join(firsts, "component").select("bits", "group_first"), "fingerprint-groups")
    by_bits = distinct.join(of_linked, "bits", "left").select("bits", F.coalesce("group_first", "first_id").alias("component_id"))
    return (bits.join(by_bits, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS,
                            shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the document of the smallest ``doc_id`` of each component; rows without an id stay."""
    found = near_duplicates(docs, max_bits, shingle_words)
    return without_ids(docs, found.where(F.col("doc_id") != F.col("component_id")), "near-duplicates")
