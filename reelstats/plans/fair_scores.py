"""Movie scores that take into account how harshly or generously each rater judges.

Every user and every movie gets an offset from the mean rating; together they predict the ratings as well as a
penalty on large offsets allows. These offsets solve a linear system with one row per user and movie. The users'
part is eliminated, and what remains, one row per movie, is solved by conjugate gradients: each step carries a
value from the movies to their raters and back, as two joins and two aggregations over the ratings. The ratings are
stored in buckets, by user and by movie, so only the sums travel: each task adds up what it has for a user or movie.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.spreading import bucketed
from reelstats.plans.ratings import current_ratings
from reelstats.session import checkpointed

#: Furthest that a score may lie from the exact solution, in stars.
TOLERANCE = 1e-4
#: Large buckets hold more ratings of the same user or movie, and so send fewer sums.
ROWS_PER_BUCKET = 1 << 23


def _from_raters(by_user: DataFrame, n_buckets: int, valued: DataFrame, penalty: float) -> DataFrame:
    """movie_id, back: the sum, over a movie's raters, of each rater's penalised mean of ``value``."""
    raters = valued.groupBy("user_id").agg((F.sum("value") / (F.count("*") + penalty)).alias("offset"))
    raters = raters.repartition(n_buckets, "user_id").hint("shuffle_hash")  # so they go to the ratings, not the reverse
    return by_user.join(raters, "user_id").groupBy("movie_id").agg(F.sum("offset").alias("back"))


def bias_adjusted_movie_scores(ratings: DataFrame, movies: DataFrame, penalty: float = 5.0,
                               tolerance: float = TOLERANCE) -> DataFrame:
    """movie_id, n_ratings, mean_rating, adjusted_rating of every movie with a current rating.

    The remaining error of any score is at most the largest residual divided by ``penalty``, since in each row of the
    system the diagonal exceeds the other entries' sum by no less; steps go on until that is within ``tolerance``.
    """
    n_buckets = max(ratings.sparkSession.sparkContext.defaultParallelism, math.ceil(ratings.count() / ROWS_PER_BUCKET))
    rated = current_ratings(ratings, movies).select("user_id", "movie_id", "rating")
    with bucketed(rated, n_buckets, "user_id") as by_user, bucketed(by_user, n_buckets, "movie_id") as by_movie:
        return _solved(by_user, by_movie, n_buckets, penalty, tolerance)


def _solved(by_user: DataFrame, by_movie: DataFrame, n_buckets: int, penalty: float, tolerance: float) -> DataFrame:
    """The scores from the current ratings, stored once by user and once by movie."""
    mean = by_user.agg(F.avg("rating")).first()[0] or 0.0
    per_movie = by_movie.groupBy("movie_id").agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("total"))
    explained = _from_raters(by_user, n_buckets, by_user.select("user_id", (F.col("rating") - mean).alias("value")), penalty)
    weight = F.col("n_ratings") + penalty
    sizes = F.max(F.abs("residual")), F.sum(F.col("residual") ** 2 / weight)
    state = checkpointed(per_movie.join(explained, "movie_id")
                         .withColumn("residual", F.col("total") - F.col("n_ratings") * mean - F.col("back"))
                         .select("movie_id", "n_ratings", "total", F.lit(0.0).alias("offset"), "residual",
                                 (F.col("residual") / weight).alias("direction")))
    largest, fit = state.select(*sizes).first()
    while largest and largest > tolerance * penalty:
        directions = state.select("movie_id", F.col("direction").alias("value")).repartition(n_buckets, "movie_id").hint("shuffle_hash")
        carried = _from_raters(by_user, n_buckets, by_movie.join(directions, "movie_id"), penalty)
        moved = checkpointed(state.join(carried, "movie_id").withColumn("change", weight * F.col("direction") - F.col("back")))
        length = fit / moved.agg(F.sum(F.col("direction") * F.col("change"))).first()[0]
        moved = (moved.withColumn("offset", F.col("offset") + length * F.col("direction"))
                 .withColumn("residual", F.col("residual") - length * F.col("change")))
        largest, new_fit = moved.select(*sizes).first()
        state = moved.withColumn("direction", F.col("residual") / weight + new_fit / fit * F.col("direction")).select(state.columns)
        fit = new_fit
    return state.select("movie_id", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("mean_rating"),
                        (F.col("offset") + mean).alias("adjusted_rating"))
