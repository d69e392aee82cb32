"""Gateway scores against a dense solution, and the months in which ratings shifted."""

import datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

import reelstats.queries as Q
from reelstats.plans.trends import gateway_scores, movie_rating_shifts

LINKS = "movie_id bigint, next_movie_id bigint, n_steps bigint"
RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"


def solved_directly(links, damping):
    """movie -> score, with all movies that nothing leads to sharing theirs out in equal parts."""
    nodes = sorted({m for link in links for m in link[:2]})
    at, n = {m: i for i, m in enumerate(nodes)}, len(nodes)
    passes = np.zeros((n, n))
    for movie, following, weight in links:
        passes[at[movie], at[following]] += weight
    sums = passes.sum(axis=0)
    passes = np.where(sums > 0, passes / np.where(sums > 0, sums, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - damping * passes, np.full(n, (1 - damping) / n))
    return dict(zip(nodes, scores))


def check(found, links, damping):
    expected = solved_directly(links, damping)
    assert {r.movie_id for r in found} == set(expected) and len(found) == len(expected)
    assert sum(r.score for r in found) == pytest.approx(1)
    for r in found:
        assert r.score == pytest.approx(expected[r.movie_id], rel=1e-3) and r.score > 0
        assert r.n_next == sum(link[0] == r.movie_id for link in links)


def test_gateways_of_the_tables(spark, sf001):
    links = [(r.movie_id, r.next_movie_id, r.n_steps) for r in Q.next_rated_movies(spark, sf001).collect()]
    check(Q.gateway_movies(spark, sf001).collect(), links, 0.85)


@pytest.mark.parametrize("links", [
    [(1, 2, 9)], [(1, 2, 5), (1, 3, 50), (2, 3, 7), (3, 4, 6), (4, 3, 5), (5, 1, 8)],
    [(m, 0, 5 + m) for m in range(1, 30)] + [(0, m, 5) for m in range(1, 11)]])
def test_gateways_of_small_graphs(spark, links):
    found = gateway_scores(spark.createDataFrame(links, LINKS)).collect()
    check(found, links, 0.85)


def test_gateways_without_links(spark):
    assert gateway_scores(spark.createDataFrame([], LINKS)).collect() == []


def month_start(i):
    return int(datetime.datetime(2001 + i // 12, i % 12 + 1, 1, tzinfo=datetime.UTC).timestamp())


def rated(spark, series):
    """Ratings from movie -> list of the ratings of each month."""
    rows = [(u, m, float(r), month_start(i) + u) for m, months in series.items()
            for i, month in enumerate(months) for u, r in enumerate(month)]
    movies = spark.createDataFrame([(m, f"m{m}", "Drama") for m in series], "movie_id bigint, title string, genres string")
    return spark.createDataFrame(rows, RATINGS), movies


def test_planted_shift_ties_and_limits(spark):
    series = {1: [[4, 5] * 5] * 6 + [[1, 2] * 5] * 5,  # falls in the seventh month
              2: [[3] * 10] * 8,  # never changes
              3: [[3] * 10] * 3,  # too few on one side
              4: [[2, 4] * 5] * 4,  # every split fits as well
              5: [[1] * 20, [5] * 20]}
    ratings, movies = rated(spark, series)
    found = {r.movie_id: r for r in movie_rating_shifts(ratings.unionByName(ratings).orderBy(F.desc("ts")), movies).collect()}
    assert set(found) == {1, 2, 4, 5}
    assert tuple(found[1])[1:6] == (datetime.date(2001, 7, 1), 60, 4.5, 50, 1.5) and 0 < found[1].unexplained < 0.15
    assert found[2].month == found[4].month == datetime.date(2001, 3, 1)
    assert found[2].unexplained is None and found[4].unexplained == 1
    assert found[5].unexplained == 0


def test_shifts_equal_trying_every_month(spark):
    rng = np.random.default_rng(3)
    series = {m: [list(rng.integers(1, 11, rng.integers(1, 9)) / 2) for _ in range(14)] for m in range(12)}
    found = {r.movie_id: r for r in movie_rating_shifts(*rated(spark, series), min_ratings=5).collect()}
    error = lambda side: sum(x * x for x in side) - sum(side) ** 2 / len(side)
    for movie, months in series.items():
        exact = [[Fraction(float(r)) for r in month] for month in months]
        splits = [(error(before) + error(after), i) for i in range(1, len(exact))
                  for before, after in [(sum(exact[:i], []), sum(exact[i:], []))] if min(len(before), len(after)) >= 5]
        least, i = min(splits)
        assert found[movie].month == datetime.date(2001 + i // 12, i % 12 + 1, 1)
        assert found[movie].unexplained == pytest.approx(float(least / error(sum(exact, []))))
