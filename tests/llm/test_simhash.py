"""SimHash groups against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelstats.llm import simhash


def plain_fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, max_bits):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    ordered = sorted(root)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            if (a ^ b).bit_count() <= max_bits:
                root[find(b)] = find(a)
    return {v: find(v) for v in root}


def test_fingerprint_matches_plain_count():
    rng = random.Random(3)
    texts = ["", None, " \n\t", "One", "two Words", "ÉTÉ É été", "a b c d", "x " * 70_000]
    texts += [" ".join(rng.choices("alpha Beta gamma delta,epsilon\x0bzeta".split(" "), k=n)) for n in range(1, 40)]
    for text in texts:
        assert simhash.fingerprint_of(None if text is None else text.encode()) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("node_size", [20_000, 12])
def test_links_keep_all_components(spark, node_size):
    rng = random.Random(5)
    values = {0, 1, (1 << 64) - 1, 1 << 63}
    for _ in range(12):
        centre = rng.getrandbits(64)
        values.add(centre)
        for _ in range(40):  # a dense group, with chains of links
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = np.array(sorted(values), dtype=np.uint64).view(np.int64).tolist()
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits bigint"), 2, node_size)
    pairs = [(a % (1 << 64), b % (1 << 64)) for a, b in links.collect()]
    assert all((a ^ b).bit_count() > 0 for a, b in pairs)
    expected = components(values, 2)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in pairs:
        assert expected[a] == expected[b]
        root[find(a)] = find(b)
    assert len({find(v) for v in values}) == len(set(expected.values()))


def test_groups_of_documents(make_docs):
    base = " ".join(f"word{i}" for i in range(300))
    texts = [None, "", base, base.upper(), base + " tail", "something else entirely", " ", "something else entirely"]
    docs = make_docs(texts, [9, 7, 5, 4, 6, 3, None, 3]).withColumn("fingerprint", F.lit("own column"))
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in zip([9, 7, 5, 4, 6, 3, None, 3], texts)}
    groups = components(set(prints.values()), 2)
    for i, value in prints.items():
        smallest = min(j for j, v in prints.items() if j is not None and groups[v] == groups[value])
        assert found[i, f"{value:016x}"] == smallest
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect())[:2] == [(False, 3), (False, 3)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
