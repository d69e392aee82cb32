"""Approximate and sampled views of the ratings, for quick exploration at scale.

* Distinct raters per genre use HyperLogLog++ (``approx_count_distinct``)
  inside the hash aggregation: each task keeps one register array per genre,
  so only (tasks x genres) small register arrays are shuffled, whatever the
  number of ratings or users.
* Medians use ``percentile_approx``, a bounded-size quantile summary per movie.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``): each task
  keeps a fixed number of counters, whatever the number of movies.
* Samples are Bernoulli draws decided by a hash of the row and the stratum,
  so a rerun or a retried task draws exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.genres import genre_set
from reelstats.plans.ratings import current_ratings, valid_ratings


def approx_distinct_raters_per_genre(ratings: DataFrame, movies: DataFrame,
                                     relative_sd: float = 0.01) -> DataFrame:
    """genre, n_users_est: estimated distinct users who rated a movie of the genre.

    ``relative_sd`` 0.01 keeps every estimate well within 5% of the exact count.
    """
    genres = movies.select("movie_id", F.explode(genre_set("genres")).alias("genre"))
    return (valid_ratings(ratings, movies).select("movie_id", "user_id")
            .join(genres, "movie_id")
            .groupBy("genre")
            .agg(F.approx_count_distinct("user_id", relative_sd).cast("double").alias("n_users_est")))


def approx_median_rating_per_movie(ratings: DataFrame, movies: DataFrame,
                                   accuracy: int = 1000) -> DataFrame:
    """movie_id, n_ratings, median_est over current ratings (rank error at most n / accuracy)."""
    return (current_ratings(ratings, movies).groupBy("movie_id")
            .agg(F.count("*").alias("n_ratings"),
                 F.percentile_approx("rating", 0.5, accuracy).alias("median_est")))


def approx_most_rated_movies(ratings: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """movie_id, count_est: the ``k`` movies with most rating rows (repeats counted).

    Counts are exact while there are fewer than about ``tracked`` movies, and
    otherwise off by a small share of all rows at most.
    """
    top = ratings.agg(F.expr(f"approx_top_k(movie_id, {int(k)}, {int(tracked)})").alias("top"))
    counts = top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("movie_id"), F.col("t.count").alias("count_est"))
    return counts.orderBy(F.desc("count_est"), F.asc("movie_id")).limit(k)


def sample_ratings_by_genre(ratings: DataFrame, movies: DataFrame, fraction: float = 0.1,
                            seed: int = 42) -> DataFrame:
    """genre, user_id, movie_id, rating, ts: about ``fraction`` of each genre's clean ratings.

    Every (rating, genre) pair is kept independently with probability
    ``fraction``, so each genre is sampled at the same rate however large it is.
    The draw depends on the row alone, so exact repeats are dropped after it.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    rows = valid_ratings(ratings, movies).join(
        movies.select("movie_id", F.explode(genre_set("genres")).alias("genre")), "movie_id")
    draw = F.pmod(F.xxhash64("user_id", "movie_id", "rating", "ts", "genre", F.lit(seed)),
                  F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < fraction).select("genre", "user_id", "movie_id", "rating", "ts").distinct()
