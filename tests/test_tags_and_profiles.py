"""Standard genre names, tags that mark a genre, opinions behind tags, and whole movie records."""

import pytest

import reelstats.queries as Q
from reelstats.functions.text import tag_key_text
from reelstats.plans import catalog, publish, user_tags
from reelstats.sources.tables import read_table

MOVIES = "movie_id bigint, title string, genres string"
RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"
TAGS = "user_id bigint, movie_id bigint, tag string, ts bigint"
T = 1_000_000_000


def test_genres_get_their_known_names(spark):
    stored = {1: "Comedy|Drama", 2: " comedy |DRAMA||Comedy", 3: "Children's|sci-fi|Space Opera| Space Opera|noir", 4: None, 5: "",
              6: "(no genres listed)", 7: "Space Opera", 8: "Children|CHILDREN", 9: "Drama|"}
    movies = spark.createDataFrame([(m, "t", g) for m, g in stored.items()], MOVIES)
    result = catalog.standardize_genres(movies)
    rows = {r.movie_id: tuple(r)[1:] for r in result.collect()}
    none = "(no genres listed)"
    assert rows == {1: ("Comedy|Drama", [], False), 2: ("Comedy|Drama", [], True),
                    3: ("Children|Sci-Fi", ["Space Opera", "noir"], True), 4: (none, [], True), 5: (none, [], True),
                    6: (none, [], False), 7: (none, ["Space Opera"], True), 8: ("Children", [], True), 9: ("Drama", [], True)}
    again = catalog.standardize_genres(result).collect()
    assert not any(r.changed or r.unknown for r in again)


def test_opinions_behind_tags(spark):
    movies = spark.createDataFrame([(1, "a", "War"), (2, "b", "Drama")], MOVIES)
    ratings = spark.createDataFrame([
        (1, 1, 2.0, T), (1, 1, 3.0, T + 10), (1, 1, 4.0, T + 10), (1, 1, 5.0, T + 30),  # the 4.0 counts at T + 20
        (2, 1, 1.0, T + 50), (3, 2, 4.5, T), (3, 2, 4.7, T + 5)] * 2, RATINGS)
    given = spark.createDataFrame([(1, 1, "Slow ", T + 20), (1, 1, "slow", T + 40), (2, 1, "SLOW", T + 49), (2, 1, "loud", T + 50),
                                   (3, 2, "slow", T + 9), (3, 7, "slow", T), (3, 7, "lost", T), (3, 2, " ", T), (3, 2, None, T)] * 2, TAGS)
    rows = {r.tag_norm: tuple(r)[1:] for r in user_tags.tag_opinions(given, ratings, movies).collect()}
    assert rows == {"slow": (4, 2, 4.25, (3.0 + 4.5) / 2), "loud": (1, 1, 1.0, 3.0), "lost": (1, 0, None, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_opinions_on_the_tables(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    clean, uses = {}, {}
    for r in Q.clean_ratings(spark, path).collect():
        clean.setdefault((r.user_id, r.movie_id), []).append((r.ts, r.rating))
    for r in read_table(spark, path, "user_tags").collect():
        if tag_key_text(r.tag):
            key = r.user_id, r.movie_id, tag_key_text(r.tag)
            uses[key] = min(r.ts, uses.get(key, r.ts))
    means = {r.movie_id: r.mean_rating for r in Q.movie_rating_stats(spark, path).collect()}
    expected = {}
    for (user, movie, tag), ts in uses.items():
        before = [x for x in clean.get((user, movie), []) if x[0] <= ts]
        expected.setdefault(tag, []).append((max(before)[1], means[movie]) if before else None)
    found = {r.tag_norm: r for r in Q.tag_opinions(spark, path).collect()}
    assert set(found) == set(expected)
    for tag, opinions in expected.items():
        known = [x for x in opinions if x]
        assert (found[tag].n_uses, found[tag].n_rated) == (len(opinions), len(known))
        for name, values in zip(("mean_rating", "mean_expected"), zip(*known)):
            assert getattr(found[tag], name) == pytest.approx(sum(values) / len(values))


def test_unfinished_profiles_stay_unseen(spark, tmp_path):
    root = str(tmp_path / "profiles")
    first = publish.publish_profiles(spark.range(3), root)
    assert first.count() == 3
    stopped = tmp_path / "profiles" / "version=99999999T000000000000-made-up"  # a later version without its marker
    stopped.mkdir()
    assert spark.read.parquet(publish.current_version(spark, root)).count() == 3
