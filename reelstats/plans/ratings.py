"""Analyses of ratings joined to the catalogue.

Shape of every plan here:

* Row-local validity checks run inside the scan stage; the catalogue check is
  a semi join on ``movie_id``. The catalogue is the small side, so the planner
  broadcasts it when its measured size is under
  ``spark.sql.autoBroadcastJoinThreshold`` and otherwise uses a sort-merge join
  that adaptive execution splits for hot movies.
* Per-genre results aggregate ratings *per movie* first (sum and count, with a
  map-side partial aggregation that absorbs hot movies) and only then join the
  per-movie rows to the exploded genre lists. The join therefore sees at most
  one row per movie, never one per rating.
* Clean and "current" ratings (latest per user and movie) shuffle the valid rows
  once on ``(user_id, movie_id)``, into more tasks the more rows there are; the
  de-duplication and the per-pair winner both reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.genres import genre_list, genre_set, render_list
from reelstats.functions.ratings import (RATING_GRID, key_rating, key_ts, latest_key, on_grid, row_is_valid,
                                         row_problem, utc_month, utc_year)
from reelstats.functions.titles import decade, release_year
from reelstats.operators.aggregates import merged_mean, share, sum_count
from reelstats.operators.ranking import rank_within_groups, top_k, top_k_per_group
from reelstats.operators.spreading import spread_by
from reelstats.session import checkpointed

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


# ---------------------------------------------------------------- validity

def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """user_id, movie_id, rating, ts, reason: every unusable row with its first problem."""
    known = movies.select("movie_id", F.lit(True).alias("_known"))
    checked = ratings.join(known, "movie_id", "left")
    return (checked.select(*RATING_COLUMNS, row_problem("rating", "ts", "_known").alias("reason"))
                   .where(F.col("reason").isNotNull()))


def valid_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows on the rating grid, in the time window, for catalogue movies (repeats kept)."""
    return (ratings.where(row_is_valid("rating", "ts"))
                   .join(movies.select("movie_id"), "movie_id", "left_semi")
                   .select(*RATING_COLUMNS))


def clean_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The distinct valid rows: exact repeats once, re-ratings all kept."""
    return spread_by(valid_ratings(ratings, movies), ratings.count(), "user_id", "movie_id").distinct()


def _current_pairs(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (user, movie): winning rating and ts, n_versions, and the pair's first ts."""
    return (clean_ratings(ratings, movies)
            .groupBy("user_id", "movie_id")
            .agg(F.max(latest_key("ts", "rating")).alias("w"),
                 F.count("*").alias("n_versions"),
                 F.min("ts").alias("first_ts"))
            .select("user_id", "movie_id", key_rating("w").alias("rating"),
                    key_ts("w").alias("ts"), "n_versions", "first_ts"))


def current_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """user_id, movie_id, rating, ts, n_versions: the latest valid rating of each pair.

    The winner has the greatest ts, then the greatest rating, so the result
    does not depend on arrival order.
    """
    return _current_pairs(ratings, movies).drop("first_ts")


# ---------------------------------------------------------------- per genre

def movie_rating_sums(ratings: DataFrame) -> DataFrame:
    """movie_id, sum, rest, n over non-null ratings (repeats counted): the input of the genre means.

    Ratings are summed as multiples of 2^-16, which doubles add without rounding, in whatever order tasks
    finish. ``rest`` sums what is left of each value; it is 0 for ratings in half steps.
    """
    rating = F.col("rating")
    coarse = F.when(F.abs(rating) < float(1 << 36), F.floor(rating * 65536) / 65536.0).otherwise(rating)
    rest = F.when(F.abs(rating) < float(1 << 36), rating - coarse).otherwise(0.0)
    return (ratings.where(rating.isNotNull()).select("movie_id", coarse.alias("rating"), rest.alias("rest"))
            .groupBy("movie_id").agg(F.sum("rating").alias("sum"), F.sum("rest").alias("rest"), F.count("*").alias("n")))


def mean_of_sums() -> Column:
    """The mean rating of a group of rows of :func:`movie_rating_sums`."""
    return (F.sum("sum") + F.sum("rest")) / F.sum("n")


def genre_avg_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """genre, avg_rating, n_ratings: rating-weighted mean per genre piece, lowest first."""
    return genre_avg_from_sums(movie_rating_sums(ratings), movies)


def genre_avg_from_sums(per_movie: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`genre_avg_rating` from per-movie rating sums."""
    pieces = movies.select("movie_id", F.explode(genre_list("genres")).alias("genre"))
    return (per_movie.join(pieces, "movie_id")
                     .groupBy("genre")
                     .agg(mean_of_sums().alias("avg_rating"), F.sum("n").alias("n_ratings"))
                     .orderBy("avg_rating", "genre"))


def genre_combo_avg_rating(ratings: DataFrame, movies: DataFrame, min_genres: int = 2) -> DataFrame:
    """combo, avg_rating, n_ratings: mean per whole genre list of ``min_genres``+ pieces, best first."""
    return combo_avg_from_sums(movie_rating_sums(ratings), movies, min_genres)


def combo_avg_from_sums(per_movie: DataFrame, movies: DataFrame, min_genres: int = 2) -> DataFrame:
    """:func:`genre_combo_avg_rating` from per-movie rating sums."""
    combos = (movies.select("movie_id", genre_list("genres").alias("g"))
                    .where(F.size("g") >= min_genres)
                    .select("movie_id", render_list("g").alias("combo")))
    return (per_movie.join(combos, "movie_id")
                     .groupBy("combo")
                     .agg(mean_of_sums().alias("avg_rating"), F.sum("n").alias("n_ratings"))
                     .orderBy(F.desc("avg_rating"), "combo"))


def top_genre_combos(ratings: DataFrame, movies: DataFrame, k: int = 3) -> DataFrame:
    """rank, combo, avg_rating, n_ratings: the ``k`` best combinations (ties by combo)."""
    combos = genre_combo_avg_rating(ratings, movies)
    best = top_k(combos, [F.desc("avg_rating"), F.asc("combo")], k)
    return best.select(F.col("rank").cast("int"), "combo", "avg_rating", "n_ratings")


def _genre_sets(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", F.explode(genre_set("genres")).alias("genre"))


def genre_avg_rating_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """genre, rating_year, n_ratings, avg_rating over clean ratings."""
    per_movie_year = sum_count(clean_ratings(ratings, movies)
                               .withColumn("rating_year", utc_year("ts")),
                               ["movie_id", "rating_year"], "rating")
    return (per_movie_year.join(_genre_sets(movies), "movie_id")
                          .groupBy("genre", "rating_year")
                          .agg(F.sum("n").alias("n_ratings"), merged_mean().alias("avg_rating")))


def genre_avg_rating_by_decade(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """genre, decade, n_ratings, avg_rating, n_movies over clean ratings."""
    per_movie = sum_count(clean_ratings(ratings, movies), ["movie_id"], "rating")
    movie_side = movies.select("movie_id", decade(release_year("title")).alias("decade"),
                               F.explode(genre_set("genres")).alias("genre"))
    return (per_movie.join(movie_side, "movie_id")
                     .groupBy("genre", "decade")
                     .agg(F.sum("n").alias("n_ratings"), merged_mean().alias("avg_rating"),
                          F.count("*").alias("n_movies")))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """genre, n_ratings, n_movies, mean_rating, stddev_rating, median_rating, share_top.

    Current ratings take one of the ten grid values, so each movie is reduced
    to ten counts (one per value) in a single aggregation; per genre the
    counts are summed, and every statistic, including the exact lower median,
    follows from those ten sums. No step sorts ratings.
    """
    counts = [f"c{i}" for i in range(len(RATING_GRID))]
    per_movie = (current_ratings(ratings, movies).groupBy("movie_id")
                 .agg(*[F.count_if(F.col("rating") == v).alias(c) for c, v in zip(counts, RATING_GRID)]))
    per_genre = (per_movie.join(_genre_sets(movies), "movie_id")
                          .groupBy("genre")
                          .agg(F.count("*").alias("n_movies"), *[F.sum(c).alias(c) for c in counts]))
    n = sum((F.col(c) for c in counts[1:]), F.col(counts[0]))
    mean = sum((F.col(c) * v for c, v in zip(counts[1:], RATING_GRID[1:])),
               F.col(counts[0]) * RATING_GRID[0]) / F.col("n_ratings")
    squares = sum((F.col(c) * (v - F.col("mean_rating")) ** 2 for c, v in zip(counts, RATING_GRID)), F.lit(0.0))
    half = F.ceil(F.col("n_ratings") / 2)
    cumulative = [sum((F.col(c) for c in counts[1:i + 1]), F.col(counts[0])) for i in range(len(counts))]
    median = F.coalesce(*[F.when(cum >= half, F.lit(v)) for cum, v in zip(cumulative, RATING_GRID)])
    return (per_genre.withColumn("n_ratings", n)
                     .withColumn("mean_rating", mean)
                     .select("genre", "n_ratings", "n_movies", "mean_rating",
                             F.when(F.col("n_ratings") > 1,
                                    F.sqrt(squares / (F.col("n_ratings") - 1))).alias("stddev_rating"),
                             median.alias("median_rating"),
                             share(F.col(counts[-1]), F.col("n_ratings")).alias("share_top")))


# ---------------------------------------------------------------- per movie

def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, n_ratings, mean_rating, stddev_rating, min_rating, max_rating, n_users."""
    return (current_ratings(ratings, movies).groupBy("movie_id")
            .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"),
                 F.stddev_samp("rating").alias("stddev_rating"), F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"), F.count("user_id").alias("n_users")))


def top_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 10,
                     min_ratings: int = 50) -> DataFrame:
    """rank, movie_id, title, mean_rating, n_ratings: best mean among often-rated movies."""
    stats = movie_rating_stats(ratings, movies).where(F.col("n_ratings") >= min_ratings)
    best = top_k(stats, [F.desc("mean_rating"), F.desc("n_ratings"), F.asc("movie_id")], k)
    return (best.join(movies.select("movie_id", "title"), "movie_id", "left")
                .select(F.col("rank").cast("int"), "movie_id", "title", "mean_rating", "n_ratings"))


def most_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """rank, movie_id, title, n_ratings: the movies with most current ratings."""
    counts = current_ratings(ratings, movies).groupBy("movie_id").agg(F.count("*").alias("n_ratings"))
    best = top_k(counts, [F.desc("n_ratings"), F.asc("movie_id")], k)
    return (best.join(movies.select("movie_id", "title"), "movie_id", "left")
                .select(F.col("rank").cast("int"), "movie_id", "title", "n_ratings"))


def top_rated_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 10,
                        min_ratings: int = 20) -> DataFrame:
    """genre, rank, movie_id, mean_rating, n_ratings: best movies inside each genre."""
    stats = (current_ratings(ratings, movies).groupBy("movie_id")
             .agg(F.avg("rating").alias("mean_rating"), F.count("*").alias("n_ratings"))
             .where(F.col("n_ratings") >= min_ratings))
    ranked = top_k_per_group(stats.join(_genre_sets(movies), "movie_id"), ["genre"],
                             [F.desc("mean_rating"), F.desc("n_ratings"), F.asc("movie_id")], k)
    return ranked.select("genre", F.col("rank").cast("int"), "movie_id", "mean_rating", "n_ratings")


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """movie_id, title: catalogue movies without a single valid rating row."""
    rated = ratings.where(row_is_valid("rating", "ts")).select("movie_id").distinct()  # a task sends a movie once
    return movies.join(rated, "movie_id", "left_anti").select("movie_id", "title")


def ratings_before_release(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Clean rows dated in a calendar year before the movie's release year."""
    released = (movies.select("movie_id", release_year("title").alias("release_year"))
                      .where(F.col("release_year") != 0))
    return (valid_ratings(ratings, movies).join(released, "movie_id")
            .withColumn("years_early", F.col("release_year") - utc_year("ts"))
            .where(F.col("years_early") > 0)
            .select(*RATING_COLUMNS, "release_year", F.col("years_early").cast("int"))
            .distinct())


def movie_rating_moving_average(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, month, n_month, n_12m, avg_12m: trailing twelve-month figures per movie."""
    monthly = (clean_ratings(ratings, movies)
               .withColumn("month", utc_month("ts"))
               .groupBy("movie_id", "month")
               .agg(F.count("*").alias("n_month"), F.sum("rating").alias("s_month")))
    month_index = F.year("month") * 12 + F.month("month")
    trailing = (Window.partitionBy("movie_id").orderBy("mi").rangeBetween(-11, 0))
    return (monthly.withColumn("mi", month_index)
                   .withColumn("n_12m", F.sum("n_month").over(trailing))
                   .withColumn("s_12m", F.sum("s_month").over(trailing))
                   .select("movie_id", "month", "n_month", "n_12m",
                           (F.col("s_12m") / F.col("n_12m")).alias("avg_12m")))


def movie_yearly_rank_change(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, rating_year, n_ratings, rank, prev_rank, rank_change by yearly volume."""
    yearly = (clean_ratings(ratings, movies).withColumn("rating_year", utc_year("ts"))
              .groupBy("movie_id", "rating_year").agg(F.count("*").alias("n_ratings")))
    ranked = rank_within_groups(yearly, ["rating_year"], [F.desc("n_ratings"), F.asc("movie_id")])
    years = Window.partitionBy("movie_id").orderBy("rating_year")
    prev_rank = F.when(F.lag("rating_year").over(years) == F.col("rating_year") - 1, F.lag("rank").over(years))
    return (ranked.withColumn("prev_rank", prev_rank)
                  .select("movie_id", "rating_year", "n_ratings", "rank", "prev_rank",
                          (F.col("prev_rank") - F.col("rank")).alias("rank_change")))


# ---------------------------------------------------------------- per user

def user_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """user_id, n_ratings, mean_rating, share_top, first_ts, last_ts, n_genres.

    One aggregation per user over the current pairs: each pair carries its
    movie's sorted genre set, and the user's distinct genres are the union of
    the distinct sets, so the per-user state holds at most one entry per genre
    combination of the catalogue.
    """
    pairs = _current_pairs(ratings, movies)
    sets = movies.select("movie_id", F.array_sort(genre_set("genres")).alias("genre_set"))
    return (pairs.join(sets, "movie_id")
                 .groupBy("user_id")
                 .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"),
                      F.avg(F.when(F.col("rating") == 5.0, 1.0).otherwise(0.0)).alias("share_top"),
                      F.min("first_ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                      F.size(F.array_distinct(F.flatten(F.collect_set("genre_set")))).cast("bigint")
                      .alias("n_genres")))


def user_genre_preferences(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """user_id, genre, n_ratings, mean_rating, affinity (genre mean minus the user's mean).

    Current ratings are joined to their movies' genre sets once. A rating
    appears once per genre of its movie; counting it only on its movie's
    first genre also gives the user's overall sum and count from the same
    rows, so the user's mean comes from a window over the user's per-genre
    rows (one per genre), without a second pass over the ratings.
    """
    sets = movies.select("movie_id", genre_set("genres").alias("gs"))
    rows = (current_ratings(ratings, movies).select("user_id", "movie_id", "rating")
            .join(sets, "movie_id")
            .select("user_id", "rating", F.posexplode("gs").alias("pos", "genre")))
    first = F.col("pos") == 0
    per_genre = rows.groupBy("user_id", "genre").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"),
        F.sum(F.when(first, F.col("rating")).otherwise(0.0)).alias("once_sum"),
        F.count_if(first).alias("once_n"))
    by_user = Window.partitionBy("user_id")
    user_mean = F.sum("once_sum").over(by_user) / F.sum("once_n").over(by_user)
    return per_genre.select("user_id", "genre", "n_ratings", "mean_rating",
                            (F.col("mean_rating") - user_mean).alias("affinity"))


def user_sessions(ratings: DataFrame, movies: DataFrame, gap_seconds: int = 1800,
                  bucket_seconds: int = 3600) -> DataFrame:
    """user_id, session_no, start_ts, end_ts, n_ratings, n_movies.

    A session ends when the next clean rating of the user comes more than
    ``gap_seconds`` after the previous one. A single user may account for a
    large share of all rows, so sessions are first found inside (user,
    ``bucket_seconds`` time bucket) groups, which one shuffle spreads over
    the cluster; runs of ratings that go on across bucket edges are then
    stitched using one summary row per run. Where a session spans several
    runs, its number goes back to their rows to count its distinct movies.
    Each of these steps gets more tasks the more ratings there are.
    """
    n_rows = ratings.count()
    bucketed = valid_ratings(ratings, movies).withColumn("bucket", F.floor(F.col("ts") / bucket_seconds))
    rows = (spread_by(bucketed, n_rows, "user_id", "bucket")
            .distinct()
            .select("user_id", "bucket", "movie_id", "ts"))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("ts")
    run = ["user_id", "bucket", "run_no"]
    run_movies = (rows.withColumn("new", F.coalesce((F.col("ts") - F.lag("ts").over(in_bucket)) > gap_seconds, F.lit(True)))
                      .withColumn("run_no", F.sum(F.col("new").cast("int")).over(
                          in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
                      .groupBy(*run, "movie_id")
                      .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n")))
    runs = run_movies.groupBy(*run).agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                                        F.sum("n").alias("n"), F.count("*").alias("n_movies"))
    session = ["user_id", "session_no"]
    by_user = Window.partitionBy("user_id").orderBy("bucket", "run_no")
    starts = F.coalesce((F.col("start_ts") - F.lag("end_ts").over(by_user)) > gap_seconds, F.lit(True)).cast("int")
    numbered = checkpointed(
        spread_by(runs, n_rows, "user_id").withColumn("starts", starts)
            .withColumn("session_no", F.sum("starts").over(by_user.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
            .withColumn("n_runs", F.count("*").over(Window.partitionBy(*session))))
    in_sessions = (spread_by(run_movies.select(*run, "movie_id"), n_rows, *run)
                   .join(numbered.where(F.col("n_runs") > 1).select(*run, "session_no"), run)
                   .select(*session, "movie_id"))
    stitched = (spread_by(in_sessions, n_rows, *session).distinct()
                .groupBy(*session).agg(F.count("*").alias("n_distinct")))
    return (spread_by(numbered, n_rows, *session).groupBy(*session)
                    .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                         F.sum("n").alias("n_ratings"), F.sum("n_movies").alias("n_movies"))
                    .join(stitched, session, "left")
                    .select("user_id", "session_no", "start_ts", "end_ts", "n_ratings",
                            F.coalesce("n_distinct", "n_movies").alias("n_movies")))


def user_cohort_retention(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """cohort, months_since, n_active, cohort_size, retention by first-activity month."""
    active = (clean_ratings(ratings, movies).select("user_id", utc_month("ts").alias("month"))
              .distinct())
    counts = (active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
                    .withColumn("months_since", F.months_between("month", "cohort").cast("int"))
                    .groupBy("cohort", "months_since").agg(F.count("*").alias("n_active")))
    # every user is active in the first month
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_size", size)
                  .select("cohort", "months_since", "n_active", "cohort_size",
                          share("n_active", F.col("cohort_size")).alias("retention")))


def suspicious_raters(ratings: DataFrame, min_ratings: int = 1000,
                      min_share: float = 0.9) -> DataFrame:
    """user_id, n_rows, top_value, top_share, n_repeats for users rating like a bot."""
    copies = (ratings.where(F.col("rating").isNotNull())
              .groupBy(*RATING_COLUMNS).agg(F.count("*").alias("c")))
    per_value = (copies.groupBy("user_id", "rating")
                       .agg(F.sum("c").alias("c"), F.sum(F.col("c") - 1).alias("extra")))
    per_user = per_value.groupBy("user_id").agg(
        F.sum("c").alias("n_rows"), F.max(F.struct("c", "rating")).alias("top"),
        F.sum("extra").alias("n_repeats"))
    return (per_user.select("user_id", "n_rows", F.col("top.rating").alias("top_value"),
                            (F.col("top.c") / F.col("n_rows")).alias("top_share"), "n_repeats")
                    .where((F.col("n_rows") >= min_ratings) & (F.col("top_share") >= min_share)))


# ---------------------------------------------------------------- distributions

def rating_histogram(ratings: DataFrame) -> DataFrame:
    """rating, n_rows, on_grid, share: every delivered rating value, nulls last."""
    total = ratings.select(F.count("*")).scalar()
    return (ratings.groupBy("rating").agg(F.count("*").alias("n_rows"))
                   .select("rating", "n_rows", on_grid("rating").alias("on_grid"),
                           share("n_rows", total).alias("share"))
                   .orderBy(F.asc_nulls_last("rating")))


def ratings_per_month(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """month, n_ratings, mean_rating, n_users, n_movies over clean ratings."""
    return (clean_ratings(ratings, movies).withColumn("month", utc_month("ts"))
            .groupBy("month")
            .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("movie_id").alias("n_movies")))

