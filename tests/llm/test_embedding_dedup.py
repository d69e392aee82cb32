"""Near-duplicate embeddings against a comparison of all pairs."""

import math
from collections import Counter

import numpy as np
import pytest

from reelstats.llm import embedding_dedup
from reelstats.llm.small_world import SmallWorld

SCHEMA = "vec_id bigint, embedding array<float>, label int, size int, key string"


def compared_in_full(rows, min_cosine=0.95):
    """(vec_id, n_links, component_id, kept) by plain double-precision cosines."""
    usable = [i for i, (_, v) in enumerate(rows) if v and None not in v and all(map(math.isfinite, v)) and any(v)]
    units = {i: np.array(rows[i][1], np.float32).astype(float) for i in usable}
    units = {i: v / np.linalg.norm(v) for i, v in units.items()}
    links = {i: [] for i in range(len(rows))}
    for i in usable:
        for j in usable:
            if i != j and len(units[i]) == len(units[j]) and units[i] @ units[j] >= min_cosine:
                links[i].append(j)
    found, group = [], {}
    for i in links:
        if i not in group:
            members, todo = {i}, [i]
            while todo:
                new = set(links[todo.pop()]) - members
                members |= new
                todo += new
            group |= dict.fromkeys(members, min((rows[m][0] for m in members if rows[m][0] is not None), default=None))
        found.append((rows[i][0], len(links[i]), group[i], rows[i][0] == group[i]))
    return found


def made_up_vectors(rng, n, size, spread=0.15):
    """Single vectors, and groups of similar ones around a few centres."""
    centres = rng.normal(size=(n // 20, size))
    near = np.concatenate([c + spread * rng.normal(size=(rng.integers(1, 12), size)) for c in centres])
    return np.concatenate([rng.normal(size=(n - len(near), size)), near]).astype(np.float32).tolist()


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 0, 1, "x") for i, v in rows], SCHEMA)


@pytest.mark.parametrize("shard_numbers", [1 << 24, 1000])
def test_matches_full_comparison(spark, shard_numbers):
    rng = np.random.default_rng(3)
    vectors = made_up_vectors(rng, 500, 16)
    vectors += vectors[-3:] + [vectors[-1]] * 30 + [[2 * x for x in vectors[0]], [1e-30] * 16]
    vectors += [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16, [1.0], [2.0], [1.0, 0.0]]
    ids = rng.permutation(10 * len(vectors))[:len(vectors)].tolist()
    ids[7] = ids[8]
    ids[-20] = ids[-1] = ids[-9] = None
    rows = list(zip(ids, vectors))
    found = embedding_dedup.near_duplicates(frame(spark, rows), shard_numbers=shard_numbers)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert Counter(map(tuple, found.collect())) == Counter(compared_in_full(rows))


def test_graph_search_finds_links(spark):
    rng = np.random.default_rng(5)
    vectors = np.array(made_up_vectors(rng, 6000, 32))
    rng.shuffle(vectors)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shard = embedding_dedup.Shard(vectors, 0.95)
    beam = shard.sufficient_beam(vectors, 0.99)
    assert 64 * beam < len(vectors)  # the graph is searched, not the whole shard
    exact, found = (set(zip(*map(np.ndarray.tolist, x))) for x in (shard.compared(vectors), shard.searched(vectors, beam)))
    assert found <= exact and len(found) > 0.98 * len(exact) and len(exact) > 7000


def test_graph_survives_storage():
    import pyarrow as pa
    vectors = np.random.default_rng(1).normal(size=(3000, 8)).astype(np.float32)
    layers = SmallWorld(vectors).layers
    links = [np.concatenate([layer[i] for layer in layers[::-1] if i < len(layer)]) for i in range(len(vectors))]
    again = embedding_dedup.stored_layers(pa.table({"links": pa.array(links, pa.list_(pa.int32()))}))
    assert len(again) == len(layers) and all(map(np.array_equal, again, layers))


def test_empty_table(spark):
    assert embedding_dedup.near_duplicates(frame(spark, [])).count() == 0
    assert embedding_dedup.near_duplicates(frame(spark, [(1, None)])).collect() == [(1, 0, 1, True)]
