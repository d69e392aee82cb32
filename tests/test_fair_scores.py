"""Bias-adjusted scores against a direct solution of the same linear system."""

import numpy as np
import pytest

import reelstats.queries as Q
from reelstats.plans.fair_scores import bias_adjusted_movie_scores


def solved_directly(rows, penalty):
    """movie -> mean of all ratings + the movie's offset, from (user, movie, rating) rows."""
    users, movies = ({x: i for i, x in enumerate(sorted({r[side] for r in rows}))} for side in (0, 1))
    size, mean = len(users) + len(movies), np.mean([r for *_, r in rows])
    system, right = penalty * np.eye(size), np.zeros(size)
    for user, movie, rating in rows:
        i, j = users[user], len(users) + movies[movie]
        system[[i, i, j, j], [i, j, i, j]] += 1
        right[[i, j]] += rating - mean
    offsets = np.linalg.solve(system, right)
    return {movie: mean + offsets[len(users) + j] for movie, j in movies.items()}


def test_matches_direct_solution_on_tables(spark, sf001):
    current = [(r.user_id, r.movie_id, r.rating) for r in Q.current_ratings(spark, sf001).collect()]
    if len({r[0] for r in current}) > 4000:
        pytest.skip("too many users for a direct solution")
    expected = solved_directly(current, 5)
    found = Q.bias_adjusted_movie_scores(spark, sf001).collect()
    assert {r.movie_id for r in found} == set(expected)
    for r in found:
        assert r.adjusted_rating == pytest.approx(expected[r.movie_id], rel=5e-4)
    assert sum(r.n_ratings for r in found) == len(current)


@pytest.mark.parametrize("penalty", [0.5, 5.0])
def test_separates_harsh_raters_from_bad_movies(spark, penalty):
    # made-up ratings: users 0-9 give two stars less than the others; each movie has one group only, but for movie 0
    rows = [(u, m, 4.5 - 2 * (u < 10)) for u in range(20) for m in range(9) if m == 0 or (m % 2 == 0) == (u < 10)]
    ratings = spark.createDataFrame([(u, m, r, 1_000_000_000 + u) for u, m, r in rows], "user_id bigint, movie_id bigint, rating double, ts bigint")
    movies = spark.createDataFrame([(m, f"m{m}", "Drama") for m in range(9)], "movie_id bigint, title string, genres string")
    found = {r.movie_id: r for r in bias_adjusted_movie_scores(ratings.unionByName(ratings), movies, penalty).collect()}
    expected = solved_directly(rows, penalty)
    for m, r in found.items():
        assert r.adjusted_rating == pytest.approx(expected[m], abs=1e-3)
    assert found[1].mean_rating - found[2].mean_rating == 2
    assert found[1].adjusted_rating - found[2].adjusted_rating < 1.6


def test_no_ratings_and_equal_ratings(spark):
    schema = "user_id bigint, movie_id bigint, rating double, ts bigint"
    movies = spark.createDataFrame([(1, "a", None), (2, "b", None)], "movie_id bigint, title string, genres string")
    assert bias_adjusted_movie_scores(spark.createDataFrame([], schema), movies).count() == 0
    same = spark.createDataFrame([(1, 1, 3.0, 1_000_000_000), (2, 2, 3.0, 1_000_000_000)], schema)
    assert {tuple(r) for r in bias_adjusted_movie_scores(same, movies).collect()} == {(1, 1, 3.0, 3.0), (2, 1, 3.0, 3.0)}
