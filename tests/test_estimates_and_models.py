"""Approximate, sampled, graph and learned analyses against brute-force answers."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelstats.functions.text import search_key_text, tag_key_text
from reelstats.plans import catalog, ratings, sketches, user_tags
from reelstats.sources.tables import read_table, table_path


@pytest.fixture(scope="module")
def t01(spark, sf001):
    names = ["movies", "ratings", "user_tags", "genome_tags", "genome_scores"]
    return {n: read_table(spark, sf001, n) for n in names} | {
        f"{n}_rows": pq.read_table(table_path(sf001, n)).to_pylist() for n in names}


def test_distinct_raters_estimate_within_five_percent(t01):
    exact = (ratings.valid_ratings(t01["ratings"], t01["movies"])
             .join(catalog.movie_genre_sets(t01["movies"]), "movie_id")
             .groupBy("genre").agg(F.count_distinct("user_id").alias("n")))
    est = sketches.approx_distinct_raters_per_genre(t01["ratings"], t01["movies"])
    joined = exact.join(est, "genre", "full").collect()
    assert joined and all(abs(r.n_users_est - r.n) <= 0.05 * r.n for r in joined)


def test_median_estimate_rank(t01):
    cur = ratings.current_ratings(t01["ratings"], t01["movies"])
    values = defaultdict(list)
    for r in cur.select("movie_id", "rating").collect():
        values[r.movie_id].append(r.rating)
    est = sketches.approx_median_rating_per_movie(t01["ratings"], t01["movies"]).collect()
    assert {r.movie_id for r in est} == set(values)
    for r in est:
        vals = sorted(values[r.movie_id])
        n = len(vals)
        assert r.n_ratings == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.median_est]
        assert any(abs(k - math.ceil(n / 2)) <= 0.01 * n + 1 for k in ranks)


def test_heavy_hitters(t01):
    counts = defaultdict(int)
    for r in t01["ratings_rows"]:
        counts[r["movie_id"]] += 1
    n = sum(counts.values())
    got = sketches.approx_most_rated_movies(t01["ratings"]).collect()
    got_ids = {r.movie_id for r in got}
    assert all(m in got_ids for m, c in counts.items() if c > 0.01 * n)
    assert all(abs(r.count_est - counts[r.movie_id]) <= 0.001 * n for r in got)
    assert [r.count_est for r in got] == sorted((r.count_est for r in got), reverse=True)
    assert all(r.count_est <= counts[r.movie_id] for r in got)


def test_sample_is_stratified_and_repeatable(t01):
    sample = sketches.sample_ratings_by_genre(t01["ratings"], t01["movies"], fraction=0.2, seed=3)
    again = sketches.sample_ratings_by_genre(t01["ratings"], t01["movies"], fraction=0.2, seed=3)
    assert sorted(sample.collect()) == sorted(again.collect())
    population = (ratings.clean_ratings(t01["ratings"], t01["movies"])
                  .join(catalog.movie_genre_sets(t01["movies"]), "movie_id")
                  .groupBy("genre").agg(F.count("*").alias("n")))
    drawn = sample.groupBy("genre").agg(F.count("*").alias("k"))
    for r in population.join(drawn, "genre", "left").collect():
        if r.n >= 2000:
            assert abs((r.k or 0) / r.n - 0.2) < 0.03


def test_tag_key_and_search_key():
    # made-up tag spellings for the test
    assert tag_key_text("  Dark  COMEDY ") == "dark comedy"
    assert tag_key_text(unicodedata.normalize("NFD", "Rivière")) == "rivière"
    assert search_key_text("Rivière  Noire") == "riviere noire"
    assert tag_key_text("Straße") == "strasse"


def test_normalised_tags_match_python(t01):
    expected = defaultdict(lambda: [None, 0])
    for r in t01["user_tags_rows"]:
        key = tag_key_text(r["tag"]) if r["tag"] is not None else None
        if not key:
            continue
        e = expected[(r["user_id"], r["movie_id"], key)]
        e[0] = r["ts"] if e[0] is None else min(e[0], r["ts"])
        e[1] += 1
    got = {(r.user_id, r.movie_id, r.tag_norm): [r.ts, r.n_raw]
           for r in user_tags.normalize_user_tags(t01["user_tags"]).collect()}
    assert got == dict(expected)


def test_tag_groups_match_union_find(t01):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    members = defaultdict(set)
    for r in t01["user_tags_rows"]:
        key = tag_key_text(r["tag"]) if r["tag"] is not None else None
        if key:
            members[(r["user_id"], key)].add(r["movie_id"])
            find(r["movie_id"])
    for group in members.values():
        first = min(group)
        for m in group:
            parent[find(m)] = find(first)
    comps = defaultdict(list)
    for m in list(parent):
        comps[find(m)].append(m)
    expected = {m: (min(c), len(c)) for c in comps.values() for m in c}
    got = {r.movie_id: (r.group_id, r.group_size)
           for r in user_tags.tag_linked_movie_groups(t01["user_tags"]).collect()}
    assert got == expected


def test_duplicate_titles_and_search_match_python(t01):
    keys = defaultdict(list)
    for r in t01["movies_rows"]:
        keys[tag_key_text(r["title"])].append(r["movie_id"])
    expected = {m: (k, len(v), min(v)) for k, v in keys.items() if len(v) > 1 for m in v}
    got = {r.movie_id: (r.title_key, r.group_size, r.first_movie_id)
           for r in catalog.duplicate_titles(t01["movies"]).collect()}
    assert got == expected
    hits = {r.movie_id for r in catalog.title_search(t01["movies"], "  HARBOUR ").collect()}
    assert hits == {r["movie_id"] for r in t01["movies_rows"] if "harbour" in search_key_text(r["title"])}


def test_frequent_genre_sets_match_brute_force(t01):
    sets = []
    for r in t01["movies_rows"]:
        g = r["genres"]
        pieces = [p for p in (g or "").rstrip("|").split("|") if p] if g else []
        sets.append(frozenset(pieces) or frozenset(["(no genres listed)"]))
    n = len(sets)
    counts = defaultdict(int)
    for s in sets:
        for size in range(1, len(s) + 1):
            for combo in combinations(sorted(s), size):
                counts[combo] += 1
    expected = {c: v for c, v in counts.items() if v >= 0.01 * n}
    got = {tuple(r.genres): r.n_movies for r in catalog.frequent_genre_sets(t01["movies"]).collect()}
    assert got == expected


def _catalogue(t01):
    return {m["movie_id"] for m in t01["movies_rows"]}


def test_tag_genome_agreement_matches_python(t01):
    from reelstats.functions.text import fold_name_text

    tagged_by_norm = defaultdict(set)
    for r in t01["user_tags_rows"]:
        key = tag_key_text(r["tag"]) if r["tag"] is not None else None
        if key:
            tagged_by_norm[key].add(r["movie_id"])
    relevance = {}
    for r in t01["genome_scores_rows"]:
        k = (r["movie_id"], r["tag_id"])
        relevance[k] = max(relevance.get(k, r["relevance"]), r["relevance"])
    expected = {}
    for t in t01["genome_tags_rows"]:
        norm = fold_name_text(t["tag"])
        if norm not in tagged_by_norm:
            continue
        scored = {m: v for (m, tag_id), v in relevance.items() if tag_id == t["tag_id"]}
        inside = [v for m, v in scored.items() if m in tagged_by_norm[norm]]
        outside = [v for m, v in scored.items() if m not in tagged_by_norm[norm]]
        if inside:
            expected[t["tag_id"]] = (norm, len(inside), sum(inside) / len(inside), len(outside),
                                     sum(outside) / len(outside) if outside else None)
    got = {r.tag_id: (r.tag_norm, r.n_tagged, r.mean_tagged, r.n_untagged, r.mean_untagged) for r in
           user_tags.user_tag_genome_agreement(t01["user_tags"], t01["genome_scores"], t01["genome_tags"]).collect()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        g = got[k]
        assert g[0] == e[0] and g[1] == e[1] and g[3] == e[3]
        assert abs(g[2] - e[2]) < 1e-9 and (e[4] is None and g[4] is None or abs(g[4] - e[4]) < 1e-9)
