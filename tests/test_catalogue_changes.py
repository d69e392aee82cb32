"""Catalogue versions, the effect of an update, films listed twice, and tags over the years.

All movies, feed lines, ratings and tags are made up for the test.
"""

from __future__ import annotations

import datetime

import pytest

from reelstats.plans import catalogue_changes, rating_batches, ratings, trends
from reelstats.sources.tables import read_table
from tests.compare import assert_same_rows

FIRST, SECOND = datetime.datetime(2016, 7, 1), datetime.datetime(2016, 8, 1)
YEAR_2001, YEAR_2003 = 980_000_000, 1_050_000_000


@pytest.fixture
def movies(spark):
    return spark.createDataFrame([(1, "Harbour (1999)", "Drama"), (2, "HARBOUR  (1999)", "Comedy||Drama"),
                                  (3, "Keys (2001)", None), (4, None, "Drama"), (5, None, "")],
                                 "movie_id bigint, title string, genres string")


@pytest.fixture
def lines(spark):
    rows = [(1, FIRST, "3,Keys (2001),"), (2, FIRST, "1,Harbour (1999),Comedy"), (3, FIRST, "1,Harbour (1999),Drama|War"),
            (4, SECOND, "1,Harbour (1999),Drama|War"), (5, SECOND, "9,New (2016),War"), (5, SECOND, "9,New (2016),War"),
            (6, SECOND, "broken")]
    return spark.createDataFrame([(i, "a.csv", i + 1, value, at) for i, at, value in rows],
                                 "line_id bigint, file_name string, line_no bigint, value string, received_at timestamp")


@pytest.fixture
def rated(spark):
    return spark.createDataFrame([(1, 1, 4.0, YEAR_2001), (1, 2, 2.0, YEAR_2003), (2, 2, 5.0, YEAR_2001), (2, 2, 5.0, YEAR_2001),
                                  (2, 9, 3.0, YEAR_2001), (3, 3, None, YEAR_2001)],
                                 "user_id bigint, movie_id bigint, rating double, ts bigint")


def test_history_opens_a_version_only_for_a_change(movies, lines):
    assert_same_rows(catalogue_changes.catalogue_history(movies, lines).collect(), [
        (1, 1, "Harbour (1999)", "Drama", None, FIRST, None), (1, 2, "Harbour (1999)", "Drama|War", FIRST, None, 3),
        (2, 1, "HARBOUR  (1999)", "Comedy||Drama", None, None, None), (3, 1, "Keys (2001)", None, None, None, None),
        (4, 1, None, "Drama", None, None, None), (5, 1, None, None, None, None, None),
        (9, 1, "New (2016)", "War", SECOND, None, 5)])


def test_update_impact_counts_genres_before_and_after(movies, lines, rated):
    assert_same_rows(catalogue_changes.catalogue_update_impact(movies, lines, rated).collect(), [
        ("Drama", 3, 3, 4, 4, 4.0, 4.0, 1, 2), ("Comedy", 1, 1, 3, 3, 4.0, 4.0, 1, 2), ("", 1, 1, 3, 3, 4.0, 4.0, 1, 2),
        ("(no genres listed)", 2, 2, 0, 0, None, None, None, None), ("War", 0, 2, 0, 2, None, 3.5, None, 1)])


def test_films_listed_twice_are_judged_whole(movies, rated):
    assert_same_rows(catalogue_changes.consolidate_duplicate_movies(movies, rated).collect(), [
        (1, "Harbour (1999)", 2, "Comedy|Drama", 2, 3.5), (3, "Keys (2001)", 1, "(no genres listed)", 0, None),
        (4, None, 1, "Drama", 0, None), (5, None, 1, "(no genres listed)", 0, None)])


def test_tags_drift_towards_the_genome(spark):
    tags = [(1, 1, "Slow ", YEAR_2001), (1, 1, "slow", YEAR_2003), (2, 1, "odd", YEAR_2001), (2, 1, "SLOW", YEAR_2003),
            (3, 1, "epic", YEAR_2003), (3, 1, None, YEAR_2003), (3, 2, "odd", YEAR_2003), (3, 2, "odd", 5)]
    user_tags = spark.createDataFrame(tags, "user_id bigint, movie_id bigint, tag string, ts bigint")
    genome = spark.createDataFrame([(1, "slow"), (2, "Epic"), (3, "epic")], "tag_id bigint, tag string")
    scores = spark.createDataFrame([(1, 1, 0.2), (1, 2, 0.4), (1, 3, 0.8)], "movie_id bigint, tag_id bigint, relevance double")
    assert_same_rows(trends.tag_relevance_drift(user_tags, scores, genome).collect(), [
        (1, 2001, 2, None, None, 0.2, None), (1, 2003, 2, 2001, 1 / 3, 0.5, 0.3), (2, 2003, 1, None, None, None, None)])


def test_merged_ratings_equal_current_ratings_after_a_stop(spark, sf001, tmp_path):
    rated, movies = read_table(spark, sf001, "ratings"), read_table(spark, sf001, "movies")
    clean = ratings.clean_ratings(rated, movies)
    root = str(tmp_path / "table")
    parts = [clean.where(f"pmod(xxhash64(user_id, ts), 3) = {i}") for i in range(3)]
    rating_batches.merge_batch(parts[2], root, 1)
    (tmp_path / "table" / "batch=2-stopped").mkdir()  # a merge that stopped before it was complete
    for number, part in enumerate([parts[2], parts[0], parts[1], parts[0]], 1):  # the last one arrives again
        rating_batches.merge_batch(part, root, number)
    assert_same_rows(rating_batches.read_merged_ratings(spark, root).collect(), ratings.current_ratings(rated, movies).collect())
    log = {r.batch: r for r in rating_batches.merge_log(spark, root).collect()}
    assert log[4].n_inserted == log[4].n_updated == 0 and log[4].n_current == ratings.current_ratings(rated, movies).count()


def test_late_rows_of_merged_years_are_merged(spark, movies, tmp_path):
    root, schema = str(tmp_path / "table"), "user_id bigint, movie_id bigint, rating double, ts bigint"
    first = spark.createDataFrame([(1, 1, 4.0, YEAR_2001), (2, 1, 3.0, YEAR_2003)], schema)
    late = spark.createDataFrame([(1, 1, 2.0, YEAR_2001 + 5), (3, 2, 5.0, YEAR_2001), (2, 1, 1.0, YEAR_2003 - 5)], schema)
    assert_same_rows(rating_batches.merge_yearly(first, movies, root).collect(), [(2001, 1, 1, 0, 0, 1), (2003, 1, 1, 0, 0, 2)])
    assert_same_rows(rating_batches.merge_yearly(late, movies, root).collect(), [(2001, 2, 1, 1, 1, 3), (2003, 1, 0, 0, 0, 3)])
    assert_same_rows(rating_batches.read_merged_ratings(spark, root).collect(),
                     ratings.current_ratings(first.union(late), movies).collect())
    # a third delivery that stopped after its first year
    rating_batches.merge_batch(first.where(f"ts = {YEAR_2001}"), root, 2 * rating_batches.DELIVERY + 2001)
    assert [r.batch_year for r in rating_batches.merge_yearly(first, movies, root).collect()] == [2001, 2003]
    assert max(rating_batches.merged_batches(spark, root)) == 3 * rating_batches.DELIVERY - 1


def test_genres_count_as_they_were_when_a_movie_was_rated(spark, sf001):
    import random
    from datetime import datetime, timezone

    rng, start = random.Random(4), int(datetime(2016, 1, 1, tzinfo=timezone.utc).timestamp())
    movies = spark.createDataFrame([(1, "A (2000)", "Drama"), (2, "B (2000)", "War|Drama")], "movie_id bigint, title string, genres string")
    stated = [(1, "Comedy", 10), (1, "Comedy|War", 30), (3, "Crime", 20), (2, "War|Drama", 25)]
    lines = [(i, "f", i, f"{m},{'AB-C'[i % 4]} (2000),{g}", datetime.fromtimestamp(start + 86400 * day, timezone.utc))
             for i, (m, g, day) in enumerate(stated, 1)]
    feed = spark.createDataFrame(lines, "line_id bigint, file_name string, line_no int, value string, received_at timestamp")
    rows = [(u, rng.choice([1, 1, 1, 2, 3, 4]), rng.choice([1.0, 2.5, 4.0, 9.0, None]), start + 8640 * rng.randrange(500)) for u in range(600)]
    rows += [(1, 1, 4.0, start + 86400 * 10), (1, 1, 4.0, start + 86400 * 10 - 1)]
    totals = {}
    for _, movie, rating, ts in rows:
        genres = {1: "Drama", 2: "War|Drama"}.get(movie)
        for m, g, day in sorted(stated, key=lambda s: s[2]):
            genres = g if m == movie and ts >= start + 86400 * day else genres
        if rating in (1.0, 2.5, 4.0) and genres:
            for genre in genres.split("|"):
                totals.setdefault(genre, []).append(rating)
    found = catalogue_changes.genre_avg_rating_as_of(movies, feed, spark.createDataFrame(
        rows, "user_id bigint, movie_id bigint, rating double, ts bigint")).collect()
    assert {tuple(r) for r in found} == {(g, sum(x) / len(x), len(x)) for g, x in totals.items()}
