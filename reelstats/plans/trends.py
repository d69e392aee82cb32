"""Trends over time: the catalogue's genre mix, rating spikes and shifts, changing tastes and tags, ways from movie to movie.

All of them aggregate first (per movie and day, per user, year and genre) and
only then apply windows or self-joins to those small per-key rows; windows
are partitioned by movie or user over days or years, so a group holds at most
one row per day or year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.genres import genre_set
from reelstats.functions.ratings import ts_in_range, utc_date, utc_month, utc_year
from reelstats.functions.text import tag_key
from reelstats.functions.titles import release_year
from reelstats.operators.aggregates import share
from reelstats.operators.ranking import top_k_per_group
from reelstats.operators.spreading import spread_by
from reelstats.plans.ratings import clean_ratings
from reelstats.plans.user_tags import normalize_user_tags
from reelstats.session import checkpointed


def genre_share_by_release_year(movies: DataFrame) -> DataFrame:
    """year, genre, n_movies, share: each genre's share among the movies released in a year.

    Movies without a readable year take no part; a movie counts once per genre
    of its genre set, so shares within a year can sum to more than 1.
    """
    dated = movies.select(release_year("title").alias("year"), genre_set("genres").alias("g")).where(F.col("year") != 0)
    per_year = dated.groupBy("year").agg(F.count("*").alias("n_year"))
    per_genre = (dated.select("year", F.explode("g").alias("genre"))
                      .groupBy("year", "genre").agg(F.count("*").alias("n_movies")))
    return (per_genre.join(per_year, "year")
                     .select("year", "genre", "n_movies", share("n_movies", F.col("n_year")).alias("share")))


def movie_rating_spikes(ratings: DataFrame, movies: DataFrame, window_days: int = 28, factor: float = 5.0,
                        min_ratings: int = 5) -> DataFrame:
    """movie_id, day, n_ratings, trailing_avg, ratio: days a movie got far more ratings than usual.

    ``trailing_avg`` is the mean daily count over the ``window_days`` days
    before ``day`` (days without ratings count as zero). A day is a spike when
    it has at least ``min_ratings`` clean ratings and at least ``factor``
    times the trailing mean; a day with no earlier ratings has ratio null and
    is a spike on ``min_ratings`` alone.
    """
    daily = (clean_ratings(ratings, movies).withColumn("day", utc_date("ts"))
             .groupBy("movie_id", "day").agg(F.count("*").alias("n_ratings")))
    before = (Window.partitionBy("movie_id").orderBy(F.unix_date("day"))
              .rangeBetween(-window_days, -1))
    scored = (daily.withColumn("trailing_avg", F.coalesce(F.sum("n_ratings").over(before), F.lit(0)) / window_days)
                   .withColumn("ratio", F.when(F.col("trailing_avg") > 0,
                                               F.col("n_ratings") / F.col("trailing_avg"))))
    return (scored.where((F.col("n_ratings") >= min_ratings) &
                         (F.col("ratio").isNull() | (F.col("ratio") >= factor)))
                  .select("movie_id", "day", "n_ratings", "trailing_avg", "ratio"))


def user_taste_drift(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """user_id, rating_year, genre, n_ratings, affinity, prev_affinity, change.

    ``affinity`` is the user's mean clean rating of the genre in a calendar
    year minus the user's mean over all genres that year; ``prev_affinity``
    is the same for the year before (null when the user did not rate the
    genre then) and ``change`` their difference.
    """
    rows = (clean_ratings(ratings, movies).withColumn("rating_year", utc_year("ts"))
            .select("user_id", "movie_id", "rating_year", "rating"))
    per_year = rows.groupBy("user_id", "rating_year").agg(F.avg("rating").alias("year_mean"))
    genres = movies.select("movie_id", F.explode(genre_set("genres")).alias("genre"))
    per_genre = (rows.join(genres, "movie_id")
                     .groupBy("user_id", "rating_year", "genre")
                     .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("genre_mean")))
    current = (per_genre.join(per_year, ["user_id", "rating_year"])
                        .select("user_id", "rating_year", "genre", "n_ratings",
                                (F.col("genre_mean") - F.col("year_mean")).alias("affinity")))
    years = Window.partitionBy("user_id", "genre").orderBy("rating_year")
    previous = F.when(F.lag("rating_year").over(years) == F.col("rating_year") - 1, F.lag("affinity").over(years))
    return (current.withColumn("prev_affinity", previous)
                   .select("user_id", "rating_year", "genre", "n_ratings", "affinity", "prev_affinity",
                           (F.col("affinity") - F.col("prev_affinity")).alias("change")))


def tag_relevance_drift(user_tags: DataFrame, scores: DataFrame, tags: DataFrame) -> DataFrame:
    """movie_id, tag_year, n_tags, prev_year, overlap, genome_fit, fit_change of each movie's tags per year.

    A user's tag counts in the year of its first use. ``overlap`` is the share of tags found in both
    this year and the last one with tags; ``genome_fit`` the mean genome relevance, for the movie, of
    the year's tags (null if the genome knows none of them), and ``fit_change`` its change.
    """
    used = checkpointed(normalize_user_tags(user_tags.where(ts_in_range("ts")))
                        .groupBy("movie_id", utc_year("ts").alias("tag_year"), "tag_norm")
                        .agg(F.count("*").alias("n_uses")))
    in_time = Window.partitionBy("movie_id").orderBy("tag_year")
    years = (used.groupBy("movie_id", "tag_year").agg(F.count("*").alias("n_tags"))
             .withColumn("prev_year", F.lag("tag_year").over(in_time))
             .withColumn("prev_tags", F.lag("n_tags").over(in_time)))
    names = tags.select("tag_id", tag_key("tag").alias("tag_norm"))
    relevance = (scores.join(names, "tag_id").groupBy("movie_id", "tag_norm")
                 .agg(F.max("relevance").alias("relevance")))
    last_used = F.lag("tag_year").over(Window.partitionBy("movie_id", "tag_norm").orderBy("tag_year"))
    known = F.when(F.col("relevance").isNotNull(), F.col("n_uses"))
    per_year = (used.withColumn("last_used", last_used).join(relevance, ["movie_id", "tag_norm"], "left")
                .join(years, ["movie_id", "tag_year"])
                .groupBy("movie_id", "tag_year", "n_tags", "prev_year", "prev_tags")
                .agg(F.count_if(F.col("last_used") == F.col("prev_year")).alias("shared"),
                     F.try_divide(F.sum(F.col("relevance") * F.col("n_uses")), F.sum(known)).alias("genome_fit")))
    return per_year.select("movie_id", "tag_year", "n_tags", "prev_year",
                           (F.col("shared") / (F.col("n_tags") + F.col("prev_tags") - F.col("shared"))).alias("overlap"),
                           "genome_fit", (F.col("genome_fit") - F.lag("genome_fit").over(in_time)).alias("fit_change"))


def next_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 10, min_steps: int = 5) -> DataFrame:
    """movie_id, rank, next_movie_id, n_steps, lift: the movies that users rate right after a movie.

    Users' first ratings of each movie, in order of time, make the steps. ``lift`` tells how much more
    often a step occurs than if the next movie didn't depend on the one before.
    """
    n_rows = ratings.count()
    first = clean_ratings(ratings, movies).groupBy("user_id", "movie_id").agg(F.min("ts").alias("ts"))
    following = F.lead("movie_id").over(Window.partitionBy("user_id").orderBy("ts", "movie_id"))
    steps = (spread_by(first, n_rows, "user_id").select("movie_id", following.alias("next_movie_id"))
             .where(F.col("next_movie_id").isNotNull()))
    pairs = checkpointed(spread_by(steps, n_rows, "movie_id", "next_movie_id")
                         .groupBy("movie_id", "next_movie_id").agg(F.count("*").alias("n_steps")))
    leaving = pairs.groupBy("movie_id").agg(F.sum("n_steps").alias("n_leaving"))
    entering = pairs.groupBy("next_movie_id").agg(F.sum("n_steps").alias("n_entering"))
    # for one movie, lift is in proportion to this quotient, which is the same double for equal fractions
    closeness = F.col("n_steps") / F.col("n_entering")
    best = top_k_per_group(pairs.where(F.col("n_steps") >= min_steps).join(entering, "next_movie_id")
                           .withColumn("closeness", closeness),
                           ["movie_id"], [F.desc("closeness"), F.desc("n_steps"), F.asc("next_movie_id")], k)
    total = pairs.select(F.sum("n_steps")).scalar()
    return best.join(leaving, "movie_id").select(
        "movie_id", F.col("rank").cast("int"), "next_movie_id", "n_steps",
        (F.col("closeness") * total / F.col("n_leaving")).alias("lift"))


def gateway_movies(ratings: DataFrame, movies: DataFrame, damping: float = 0.85, tolerance: float = 4e-4) -> DataFrame:
    """movie_id, n_next, score: how much the movies of :func:`next_rated_movies` are reached from each movie."""
    return gateway_scores(next_rated_movies(ratings, movies), damping, tolerance)


def gateway_scores(links: DataFrame, damping: float = 0.85, tolerance: float = 4e-4, steps: int = 8) -> DataFrame:
    """movie_id, n_next, score from links (``movie_id``, ``next_movie_id``, ``n_steps``): a PageRank against their direction.

    What movies without a link to them give away goes to all movies alike, so it only scales the scores. They are
    therefore computed without it, each movie starting from 1, and brought to a sum of 1 at the end. Until then scores
    only grow, and each step adds at most ``damping`` times as much as the one before. So the growth over ``steps``
    steps bounds what is still missing, which may be at most ``tolerance`` of any score.
    """
    links = checkpointed(links.select("movie_id", "next_movie_id", "n_steps"))
    entering = links.groupBy("next_movie_id").agg(F.sum("n_steps").alias("n_entering"))
    passed = checkpointed(links.join(entering, "next_movie_id").select(
        "movie_id", F.col("next_movie_id").alias("source"), (damping * F.col("n_steps") / F.col("n_entering")).alias("part")))
    nodes = checkpointed(links.select("movie_id", F.lit(1).alias("n"))
                         .unionByName(links.select(F.col("next_movie_id").alias("movie_id"), F.lit(0).alias("n")))
                         .groupBy("movie_id").agg(F.sum("n").alias("n_next")))
    start = nodes.select("movie_id", F.lit(1.0).alias("score"))
    scores, total, missing = start, float(nodes.count()), tolerance + 1
    while missing > tolerance:
        for _ in range(steps):
            received = (passed.join(scores.withColumnRenamed("movie_id", "source"), "source")
                        .select("movie_id", (F.col("part") * F.col("score")).alias("score")))
            scores = start.unionByName(received).groupBy("movie_id").agg(F.sum("score").alias("score"))
        scores = checkpointed(scores)
        grown = scores.agg(F.sum("score")).first()[0] or 0.0
        missing, total = (grown - total) * damping ** steps / (1 - damping ** steps), grown
    return nodes.join(scores, "movie_id").select("movie_id", "n_next", (F.col("score") / total).alias("score"))


def movie_rating_shifts(ratings: DataFrame, movies: DataFrame, min_ratings: int = 20) -> DataFrame:
    """movie_id, month, n_before, mean_before, n_after, mean_after, unexplained: when each movie's reception changed most.

    Of the months that leave ``min_ratings`` clean ratings on each side, the one is taken from whose start on a mean of
    its own fits the ratings best. ``unexplained`` is the share of their variation that the two means leave. Ratings are
    added up per month as whole half stars, so errors are exact fractions and equal ones go to the earliest month.
    """
    half_stars = (F.col("rating") * 2).cast("bigint")
    monthly = (clean_ratings(ratings, movies).groupBy("movie_id", utc_month("ts").alias("month"))
               .agg(F.count("*").alias("n"), F.sum(half_stars).alias("s"), F.sum(half_stars * half_stars).alias("q")))
    whole = Window.partitionBy("movie_id")
    earlier = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = monthly.select("movie_id", "month", *(F.sum(c).over(w).cast("decimal(20,0)").alias(f"{c}_{side}")
                                                 for side, w in (("all", whole), ("before", earlier)) for c in "nsq"))
    sides = sums.select("*", *((F.col(f"{c}_all") - F.col(f"{c}_before")).cast("decimal(20,0)").alias(f"{c}_after") for c in "nsq"))

    def spread(side: str):
        """Squared differences from the side's mean, times its number of ratings."""
        return (F.col(f"n_{side}") * F.col(f"q_{side}") - F.col(f"s_{side}") * F.col(f"s_{side}")).cast("decimal(38,0)")

    split = (sides.where((F.col("n_before") >= min_ratings) & (F.col("n_after") >= min_ratings))
             .withColumn("over", (spread("before") * F.col("n_after") + spread("after") * F.col("n_before")).cast("decimal(38,0)"))
             .withColumn("under", (F.col("n_before") * F.col("n_after")).cast("decimal(38,0)"))
             .withColumn("error", F.col("over").cast("double") / F.col("under").cast("double"))
             .withColumn("all_error", spread("all").cast("double") / F.col("n_all").cast("double")))

    def better(a, b):
        exact = F.try_multiply(a["over"], b["under"]) < F.try_multiply(b["over"], a["under"])
        return F.coalesce(exact, a["error"] < b["error"])  # beyond 38 digits

    months = split.groupBy("movie_id").agg(F.array_sort(F.collect_list(F.struct(
        "month", "n_before", "s_before", "n_after", "s_after", "over", "under", "error", "all_error"))).alias("months"))
    best = months.select("movie_id", F.reduce("months", F.get("months", F.lit(0)),
                                              lambda best, x: F.when(better(x, best), x).otherwise(best)).alias("x")).select("movie_id", "x.*")
    return best.select("movie_id", "month", *(c for side in ("before", "after") for c in (
        F.col(f"n_{side}").cast("bigint").alias(f"n_{side}"),
        (F.col(f"s_{side}").cast("double") / F.col(f"n_{side}").cast("double") / 2).alias(f"mean_{side}"))),
        F.try_divide("error", "all_error").alias("unexplained"))
