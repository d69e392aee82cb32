"""Near-duplicate embeddings: vectors whose cosine reaches a threshold are linked, linked ones form a group.

Equal vectors are compared once. The distinct ones are dealt to shards at random; each shard gets a hierarchical
navigable small-world graph. Every vector is then searched for in every shard. The beam of a search starts narrow
and is widened in two cases: for a vector whose beam holds nothing but links, since there may be more, and for all
if an audit fails. The audit compares, for a bounded sample of each block of searches and of each shard, the links
found with those of a full comparison. Where a beam would grow wide enough to cost more than that, the vector is
compared with the whole shard. Cosines of what is found are worked out in double precision before they count.

A task holds two shards, never more, and reports numbers of links and a spanning set of them, not all pairs.

Vectors that are null, empty, zero or hold a null or non-finite number link with nothing, and vectors of different
lengths don't link with each other. Each row counts as a vector of its own, also where ids repeat. A row without
an id can link others but never names a group; it is kept if its group has no id at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.documents import stored
from reelstats.llm.simhash import spanning_links
from reelstats.llm.small_world import SmallWorld
from reelstats.operators.graph import connected_components

MIN_COSINE = 0.95
MIN_RECALL = 0.99
BEAM = 16
#: Vectors of each block of searches and of each shard that an audit compares in full.
AUDITED = 128
LEAST_SHARDS = 4
SHARD_NUMBERS = 1 << 24
_BLOCK = 256
_ROUNDING = 1e-4  # more than single precision can be off


def has_direction(vector: Column) -> Column:
    """Whether a cosine with ``vector`` is defined."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """The rows of a column of lists of equal length, scaled to length 1 in double precision."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)  # so that no square vanishes or overflows
    return values / np.linalg.norm(values, axis=1, keepdims=True)


class Shard:
    """A graph over vectors that finds all vectors within ``min_cosine`` of others."""

    def __init__(self, exact: np.ndarray, min_cosine: float, layers: list[np.ndarray] | None = None):
        self.exact, self.min_cosine = exact, min_cosine
        self.world = SmallWorld(exact.astype(np.float32), layers)

    def _confirmed(self, queries: np.ndarray, row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = np.concatenate([np.einsum("pd,pd->p", queries[row[i:i + 65536]], self.exact[at[i:i + 65536]])
                               for i in range(0, len(row) + 1, 65536)]) >= self.min_cosine
        return row[near], at[near]

    def compared(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of ``queries``, position in the shard) of all links, by comparing with every vector."""
        row, at = np.nonzero(queries.astype(np.float32) @ self.world.vectors.T >= self.min_cosine - _ROUNDING)
        return self._confirmed(queries, row, at)

    def searched(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The same by searching the graph."""
        todo, found = np.arange(len(queries)), [(np.empty(0, np.int64),) * 2]
        while len(todo) and 64 * beam < len(self.exact):
            at, score = self.world.search(queries[todo].astype(np.float32), beam)
            near = score >= self.min_cosine - _ROUNDING
            more = near.all(axis=1)
            row, column = np.nonzero(near & ~more[:, None])
            found.append(self._confirmed(queries, todo[row], at[row, column]))
            todo, beam = todo[more], 4 * beam
        if len(todo):
            row, at = self.compared(queries[todo])
            found.append((todo[row], at))
        return tuple(np.concatenate(x) for x in zip(*found))

    def sufficient_beam(self, queries: np.ndarray, min_recall: float, beam: int = BEAM) -> int:
        """The beam with which the links of a sample of queries and of the shard's own vectors are found."""
        sample = np.concatenate([queries[:AUDITED], self.exact[:AUDITED]])
        links = len(self.compared(sample)[0])
        while len(self.searched(sample, beam)[0]) < min_recall * links:
            beam *= 2
        return beam


def build_graphs(vectors: DataFrame) -> DataFrame:
    """``vectors`` (size, shard, key, copies, embedding) with the links of each in the graph of its shard.

    ``position`` numbers the vectors of a shard; ``links`` has the links of the bottom layer, then those of
    each higher layer that the vector is part of.
    """
    def build(table: pa.Table) -> pa.Table:
        order = np.random.default_rng(0).permutation(len(table))
        table = table.take(order)
        layers = SmallWorld(unit_vectors(table["embedding"]).astype(np.float32)).layers[::-1]
        links = [np.concatenate([layer[i] for layer in layers if i < len(layer)]) for i in range(len(table))]
        return table.append_column("position", pa.array(range(len(table)), pa.int32())).append_column(
            "links", pa.array(links, pa.list_(pa.int32())))

    names = ["size", "shard", "key", "copies", "embedding"]
    types = dict(vectors.dtypes)
    return vectors.select(*names).groupBy("size", "shard").applyInArrow(
        build, ", ".join(f"{n} {types[n]}" for n in names) + ", position int, links array<int>")


def stored_layers(table: pa.Table) -> list[np.ndarray]:
    """The layers of a graph, from the top to the bottom, from the links of its vectors in order of position."""
    links = [row.values.to_numpy() for row in table["links"].combine_chunks()]
    width = len(links[-1])
    n_layers = np.array([*map(len, links)]) // width
    return [np.stack([row[i * width:(i + 1) * width] for row in links[:int((n_layers > i).sum())]])
            for i in reversed(range(n_layers[0]))]


def search_graphs(graphs: DataFrame, n_shards: int, min_cosine: float, min_recall: float) -> DataFrame:
    """key, n_links, root: links found by searching every vector in every shard.

    A key has a row for each shard with links: their number, copies included. ``root`` ties together what is
    linked within a task; it is null where a key is its own root.
    """
    others = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    meetings = (graphs.withColumn("block", others).withColumn("searched", F.lit(True)).unionByName(
        graphs.withColumn("links", F.lit(None).cast("array<int>")).withColumnRenamed("shard", "block")
        .withColumn("shard", others).withColumn("searched", F.lit(False))))

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        members, searches = table.filter(table["searched"]), table.filter(pc.invert(table["searched"]))
        if not len(members) or not len(searches):
            return pa.table({n: pa.array([], pa.int64()) for n in ("key", "n_links", "root")})
        shard = Shard(unit_vectors(members["embedding"]), min_cosine, stored_layers(members))
        queries = unit_vectors(searches["embedding"])
        beam = shard.sufficient_beam(queries, min_recall)
        copies = members["copies"].to_numpy()
        keys, own = np.unique(np.concatenate([members["key"].to_numpy(), searches["key"].to_numpy()]), return_inverse=True)
        own_member, own_query = own[:len(members)], own[len(members):]
        n_links, tree = np.zeros(len(keys), np.int64), (np.empty(0, np.int64),) * 2
        for start in range(0, len(queries), _BLOCK):
            row, at = shard.searched(queries[start:start + _BLOCK], beam)
            query, member = own_query[start + row], own_member[at]
            np.add.at(n_links, query, np.where(query == member, 0, copies[at]))
            tree = spanning_links(len(keys), [tree, (query, member)])
        root = np.full(len(keys), -1)
        root[tree[0]] = tree[1]
        some = (n_links > 0) | (root >= 0)
        return pa.table({"key": keys[some], "n_links": n_links[some],
                         "root": pa.array(keys[root[some]], mask=root[some] < 0)})

    return meetings.groupBy("size", "shard", "block").applyInArrow(meet, "key bigint, n_links bigint, root bigint")


def near_duplicates(embeddings: DataFrame, min_cosine: float = MIN_COSINE, min_recall: float = MIN_RECALL,
                    shard_numbers: int = SHARD_NUMBERS) -> DataFrame:
    """vec_id, n_links, component_id, kept of every vector.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id that links lead
    to, and one vector of each group is kept. A shard holds about ``shard_numbers`` numbers.
    """
    rows = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    distinct = stored(rows.where(has_direction(F.col("embedding"))).groupBy("embedding")
                      .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                      .withColumn("key", F.monotonically_increasing_id()).withColumn("size", F.size("embedding")), "distinct-vectors")
    numbers = distinct.agg(F.sum("size")).first()[0] or 0
    n_shards = max(LEAST_SHARDS, -(-numbers // shard_numbers))
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(n_shards)).cast("int"))
    graphs = stored(build_graphs(dealt), "vector-graphs")
    found = stored(search_graphs(graphs, n_shards, min_cosine, min_recall), "vector-links")

    links = found.where("root is not null").select(F.col("key").alias("src"), F.col("root").alias("dst"))
    groups = connected_components(links.select(F.col("src").alias("id")), links).withColumnRenamed("id", "key")
    linked = distinct.select("key", "first_id").join(groups, "key")
    firsts = linked.groupBy("component").agg(F.min("first_id").alias("group_first"))
    group_of = linked.join(firsts, "component").select("key", "group_first", F.lit(True).alias("grouped"))
    per_vector = (distinct.join(found.groupBy("key").agg(F.sum("n_links").alias("n_others")), "key", "left")
                  .join(group_of, "key", "left")
                  .select("embedding", (F.coalesce("n_others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.when(F.col("grouped"), F.col("group_first")).otherwise(F.col("first_id")).alias("first_id"),
                          F.lit(True).alias("compared")))
    component = F.when(F.col("compared"), F.col("first_id")).otherwise(F.col("vec_id"))
    return (rows.join(stored(per_vector, "vector-groups"), "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))
