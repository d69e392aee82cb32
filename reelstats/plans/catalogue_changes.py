"""How the catalogue changes: versions over time, effect on the reports, films listed twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.genres import NO_GENRES, genre_list
from reelstats.functions.ratings import key_rating, latest_key, row_is_valid
from reelstats.functions.text import tag_key
from reelstats.operators.spreading import spread_by
from reelstats.plans.feed import parsed_feed_rows, upsert_catalogue
from reelstats.plans.ratings import clean_ratings, movie_rating_sums
from reelstats.session import checkpointed, new_work_dir


def catalogue_history(movies: DataFrame, feed: DataFrame) -> DataFrame:
    """movie_id, version_no, title, genres, valid_from, valid_to, line_id of every version of a movie.

    A movie's versions start with its stored entry, which has no ``valid_from``. A feed line opens a
    new version where its title or genres differ from the statement before it; of lines received at
    the same time only the one with the highest ``line_id`` counts.
    """
    stored = movies.select("movie_id", F.lit(None).cast("timestamp").alias("valid_from"),
                           F.lit(None).cast("bigint").alias("line_id"), "title", F.col("genres").alias("genres"))
    stated = (parsed_feed_rows(feed).groupBy("movie_id", F.col("received_at").alias("valid_from"))
              .agg(F.max(F.struct("line_id", "title", F.col("genres_raw").alias("genres"))).alias("w"))
              .select("movie_id", "valid_from", "w.*"))
    in_time = Window.partitionBy("movie_id").orderBy(F.asc_nulls_first("valid_from"))
    content = F.struct("title", "genres")
    versions = (stored.unionByName(stated).withColumn("genres", F.nullif("genres", F.lit("")))
                .withColumn("before", F.lag(content).over(in_time))
                .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(content)))
    return versions.select("movie_id", F.row_number().over(in_time).alias("version_no"), "title", "genres", "valid_from",
                           F.lead("valid_from").over(in_time).alias("valid_to"), "line_id")


def catalogue_update_impact(movies: DataFrame, feed: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: movies, ratings, mean and rank (lowest mean first) before and after applying the feed.

    Means within 1e-9 of each other share a rank. A genre without ratings has neither mean nor rank.
    """
    def pieces(catalogue: DataFrame, after: bool) -> DataFrame:
        return catalogue.select("movie_id", F.lit(after).alias("after"), F.explode(genre_list("genres")).alias("genre"))

    both = pieces(movies, False).unionByName(pieces(upsert_catalogue(movies, feed), True))
    rated = both.join(movie_rating_sums(ratings), "movie_id", "left")

    def figures(after: bool) -> list[Column]:
        name, here = ("after" if after else "before"), F.col("after") == after
        n_ratings = F.coalesce(F.sum(F.when(here, F.col("n"))), F.lit(0))
        return [F.count_if(here).alias(f"n_movies_{name}"), n_ratings.alias(f"n_ratings_{name}"),
                F.try_divide(F.sum(F.when(here, F.col("sum"))) + F.sum(F.when(here, F.col("rest"))), n_ratings).alias(f"avg_rating_{name}")]

    def rank(name: str) -> Column:
        lower = F.expr(f"count({name}) OVER (ORDER BY {name} RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-9D PRECEDING)")
        return F.when(F.col(name).isNotNull(), (lower + 1).cast("int"))

    per_genre = rated.groupBy("genre").agg(*figures(False), *figures(True))  # few rows, so one task may rank them
    return per_genre.select("genre", "n_movies_before", "n_movies_after", "n_ratings_before", "n_ratings_after",
                            "avg_rating_before", "avg_rating_after", rank("avg_rating_before").alias("rank_before"),
                            rank("avg_rating_after").alias("rank_after"))


def genre_avg_rating_as_of(movies: DataFrame, feed: DataFrame, ratings: DataFrame, salts: int = 16) -> DataFrame:
    """genre, avg_rating, n_ratings: like the mean per genre, with the genres that a movie had when it was rated.

    Valid ratings of movies that the catalogue held at the time count. Each version of a movie stands ready for
    ``salts`` groups of users, so that the ratings of one movie are looked up in several tasks.
    These copies are merged with the ratings, as no task could hold all of them for a large catalogue.
    """
    seconds = lambda time: F.unix_timestamp(time)
    versions = catalogue_history(movies, feed).select(
        "movie_id", F.col("version_no"), "genres", seconds("valid_from").alias("since"), seconds("valid_to").alias("until"))
    ready = versions.drop("genres").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    at_the_time = (F.col("since").isNull() | (F.col("ts") >= F.col("since"))) & (F.col("until").isNull() | (F.col("ts") < F.col("until")))
    salted = ratings.where(row_is_valid("rating", "ts")).withColumn("salt", F.pmod(F.xxhash64("user_id"), F.lit(salts)).cast("int"))
    per_version = (spread_by(salted, ratings.count(), "movie_id", "salt")
                   .join(ready.hint("merge"), ["movie_id", "salt"]).where(at_the_time)
                   .groupBy("movie_id", "version_no").agg(F.sum("rating").alias("sum"), F.count("*").alias("n")))
    pieces = versions.select("movie_id", "version_no", F.explode(genre_list("genres")).alias("genre"))
    return (per_version.join(pieces, ["movie_id", "version_no"]).groupBy("genre")
            .agg((F.sum("sum") / F.sum("n")).alias("avg_rating"), F.sum("n").alias("n_ratings")).orderBy("avg_rating", "genre"))


def film_entries(movies: DataFrame) -> DataFrame:
    """movie_id, film_id, title, genres: each catalogue entry with the smallest id among equal titles.

    Titles are compared without regard to case and spacing; an entry without a title is a film of its own.
    """
    keyed = checkpointed(movies.select("movie_id", "title", "genres", tag_key("title").alias("title_key")))
    films = keyed.groupBy("title_key").agg(F.min("movie_id").alias("film_id"))
    return (keyed.join(films, "title_key", "left")
            .select("movie_id", F.coalesce("film_id", "movie_id").alias("film_id"), "title", "genres"))


def film_ratings(ratings: DataFrame, movies: DataFrame, entries: DataFrame) -> DataFrame:
    """user_id, film_id, rating: each user's latest clean rating of a film, under any of its entries."""
    return (clean_ratings(ratings, movies).join(entries.select("movie_id", "film_id"), "movie_id")
            .groupBy("user_id", "film_id").agg(F.max(latest_key("ts", "rating")).alias("w"))
            .select("user_id", "film_id", key_rating("w").alias("rating")))


def consolidate_duplicate_movies(movies: DataFrame, ratings: DataFrame, root: str | None = None) -> DataFrame:
    """movie_id, title, n_entries, genres, n_ratings, mean_rating of each film, its entries merged.

    Writes :func:`film_entries` and :func:`film_ratings` as tables below ``root`` (by default a new
    folder in the shared checkpoint folder) for jobs that go on with whole films.
    """
    spark = movies.sparkSession
    root = root or new_work_dir(spark, "films")
    film_entries(movies).write.parquet(f"{root}/entries")
    entries = spark.read.parquet(f"{root}/entries")
    film_ratings(ratings, movies, entries).write.parquet(f"{root}/ratings")
    judged = (spark.read.parquet(f"{root}/ratings").groupBy("film_id")
              .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")))
    pieces = F.filter(genre_list("genres"), lambda g: (g != "") & (g != NO_GENRES))
    films = entries.groupBy("film_id").agg(
        F.min_by("title", "movie_id").alias("title"), F.count("*").alias("n_entries"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set(pieces)))), "|").alias("genres"))
    return films.join(judged, "film_id", "left").select(
        F.col("film_id").alias("movie_id"), "title", "n_entries",
        F.when(F.col("genres") == "", NO_GENRES).otherwise(F.col("genres")).alias("genres"),
        F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_rating")
