"""Lines of any length, ranks that don't hang on the plan, and reports that can be repeated."""

import datetime

from pyspark.sql import functions as F

from reelstats.operators.ranking import rank_within_groups
from reelstats.plans import ratings as ratings_plans

FEED_SCHEMA = "line_id bigint, file_name string, line_no int, value string, received_at timestamp"
ARRIVED = datetime.datetime(2016, 7, 1, 12)


def _feed(spark, *lines):
    return spark.createDataFrame([(n, "f.csv", n, line, ARRIVED) for n, line in enumerate(lines, 1)], FEED_SCHEMA)


def test_ranks_without_shuffle_reuse(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 5000).alias("v"))
    settings = {"spark.sql.exchange.reuse": "false", "spark.sql.execution.rangeExchange.sampleSizePerPartition": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = [tuple(r) for r in rank_within_groups(rows, ["g"], [F.asc("v")]).select("g", "v", "rank").collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = [(g, v, n) for g in range(3)
                for n, v in enumerate(sorted(i * 7919 % 5000 for i in range(5000) if i % 3 == g), 1)]
    assert sorted(got) == expected


def test_means_do_not_depend_on_partitions(spark):
    rated = spark.range(20_000).select(F.col("id").alias("user_id"), (F.col("id") % 7).alias("movie_id"),
                                       F.when(F.col("id") % 11 == 0, 3.7).otherwise(F.col("id") % 10 / 2 + 0.1).alias("rating"),
                                       F.lit(1_000_000_000).cast("bigint").alias("ts"))
    movies = spark.range(7).select(F.col("id").alias("movie_id"), F.lit("t").alias("title"), F.lit("A|B").alias("genres"))
    means = [{tuple(r) for r in ratings_plans.genre_avg_rating(rated.repartition(n), movies).collect()} for n in (1, 5, 17)]
    assert means[0] == means[1] == means[2]


def test_rated_movies_and_automated_raters(spark):
    # made-up ratings: one user gives 1,200 movies the same value
    rated = spark.range(1200).select(F.lit(1).cast("bigint").alias("user_id"), F.col("id").alias("movie_id"),
                                     F.lit(5.0).alias("rating"), F.lit(1_000_000_000).cast("bigint").alias("ts"))
    movies = spark.createDataFrame([(3, "Seen (1999)", None), (5000, "Unseen (1999)", None)],
                                   "movie_id bigint, title string, genres string")
    assert [r.movie_id for r in ratings_plans.unrated_movies(movies, rated).collect()] == [5000]
    assert [tuple(r) for r in ratings_plans.suspicious_raters(rated).collect()] == [(1, 1200, 5.0, 1.0, 0)]


def test_genre_means_take_any_value_as_given(spark):
    movies = spark.createDataFrame([(1, "A (2000)", "Drama|War"), (2, "B (2000)", "Comedy"), (3, "C (2000)", "Crime"),
                                    (4, "D (2000)", "Horror"), (5, "E (2000)", "IMAX")], "movie_id bigint, title string, genres string")
    rows = [(1, 1e11), (1, 3.7), (1, None), (2, 1e-9), (2, 3e-9), (3, float("nan")), (3, 4.0), (4, float("inf")), (4, 1.0), (5, None)]
    rated = spark.createDataFrame([(n, m, r, 1) for n, (m, r) in enumerate(rows)], "user_id bigint, movie_id bigint, rating double, ts bigint")
    found = {r.genre: (r.avg_rating, r.n_ratings) for r in ratings_plans.genre_avg_rating(rated, movies).collect()}
    assert str(found.pop("Crime")) == "(nan, 2)"
    assert found == {"Drama": ((1e11 + 3.7) / 2, 2), "War": ((1e11 + 3.7) / 2, 2), "Comedy": (2e-9, 2), "Horror": (float("inf"), 2)}
