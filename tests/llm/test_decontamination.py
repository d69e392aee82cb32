"""Block-max WAND against scoring every item, and planted benchmark items."""

import random

import pytest
from pyspark.sql import functions as F

from reelstats.llm import decontamination as D

WORDS = [f"w{i}" for i in range(400)] + ["the", "of", "and"] * 40


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n)).capitalize()


def test_search_finds_all_items_above_threshold():
    rng = random.Random(4)
    items = [(i, sentence(rng, rng.randint(4, 70))) for i in range(600)]
    benchmark = D.Benchmark(items)
    for _ in range(200):
        query = set(sentence(rng, 40).lower().split()) | set(rng.choice(items)[1].lower().split()[:rng.randint(2, 60)])
        terms = {benchmark.terms[w] for w in query if w in benchmark.terms}
        for index in benchmark.indexes:
            plain = {}
            for term in terms & set(index.postings):
                for item, weight in zip(index.postings[term].items, index.postings[term].weights):
                    plain[item] = plain.get(item, 0) + weight
            for least in (0.2, 0.6):
                found = dict(index.search(terms, least))
                assert found == pytest.approx({i: s for i, s in plain.items() if s >= least})


def test_planted_items(make_docs, spark):
    rng = random.Random(6)
    items = [(i, f"{sentence(rng, 12 + i)}? {sentence(rng, 6)}.") for i in range(40)] + [(40, None), (41, ""), (0, "Ünique çase")]
    filler = [sentence(rng, 300) for _ in range(12)]
    texts = [f"{filler[0]} {items[3][1].upper()} {filler[1]}", items[39][1], filler[2], None, "",
             f"{filler[3]} {items[5][1].split('?')[0]}? {filler[4]}",  # the question without its answer
             f"{filler[5]} ÜNIQUE, çase", f"{items[7][1]} {filler[6]} {items[8][1]}"]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = make_docs(texts).withColumn("item_id", F.lit("own column"))
    expected = {(0, 3), (1, 39), (6, 0), (7, 7), (7, 8)}
    for per_block in (10_000, 7):
        found = D.contaminated(docs, benchmark, per_block)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    kept = D.without_benchmark_items(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4, 5}
    assert D.contaminated(docs, benchmark.limit(0)).count() == 0 == D.contaminated(docs.limit(0), benchmark).count()


def test_one_block_of_items_is_held_at_a_time(make_docs, spark, monkeypatch):
    rng = random.Random(8)
    items = [(i, f"{sentence(rng, 20)}? {sentence(rng, 6)}.") for i in range(12)]
    docs = make_docs([text for _, text in items])
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    steps = []
    collect, stored = type(docs).collect, D.stored
    monkeypatch.setattr(type(docs), "collect", lambda df: steps.append("collect") or collect(df))
    monkeypatch.setattr(D, "stored", lambda df, name: steps.append("store") or stored(df, name))
    found = D.contaminated(docs, benchmark, letters_per_block=sum(len(text) for _, text in items) // 3 + 1)
    monkeypatch.undo()
    assert [step for step in steps if step == "store"] == ["store"] * 3
    assert steps[-6:] == ["collect", "store"] * 3
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(12)}


def test_one_changed_word_does_not_hide_a_short_item(make_docs, spark):
    rng = random.Random(12)
    items = [(n, f"{sentence(rng, n)}? {sentence(rng, 6)}.") for n in range(10, 32)]
    texts = []
    for n, text in items:
        words = text.split()
        words[n // 2] = "altered"
        texts += [f"{sentence(rng, 200)} {' '.join(words)} {sentence(rng, 200)}", f"{sentence(rng, 200)} {' '.join(words[:n])} {sentence(rng, 200)}"]
    found = D.contaminated(make_docs(texts), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2 * i, n) for i, (n, _) in enumerate(items)}


def test_share_in_order():
    part = tuple("what colour is the old bridge over there".split())
    assert D.share_in_order(part, ("so", *part, "then")) == 1
    assert D.share_in_order(part, (*part[:3], "a", *part[4:])) == D.share_in_order(part, part[1:]) == 7 / 8
    assert D.share_in_order(part, tuple(reversed(part))) < 0.5
