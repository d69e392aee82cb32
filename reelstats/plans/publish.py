"""Jobs that write their results as tables: cleaned ratings, versioned catalogues and movie profiles.

A published table is a folder of versions named by their UTC write time. Spark
writes each version through its commit protocol and adds the ``_SUCCESS``
marker last; the current version is the newest one that has the marker, so
readers switch from the old to the new version in one step and never see a
partial one. Nothing is deleted: earlier versions stay for audit or rollback.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.genres import NO_GENRES, genre_set
from reelstats.functions.titles import release_year
from reelstats.plans import feed, genome, ratings, user_tags
from reelstats.sources.files import HadoopFiles


def write_clean_ratings(ratings_df: DataFrame, movies: DataFrame, clean_path: str,
                        rejected_path: str) -> None:
    """Writes the clean ratings and, separately, every unusable row with its reason."""
    ratings.clean_ratings(ratings_df, movies).write.parquet(clean_path)
    ratings.validate_ratings(ratings_df, movies).write.parquet(rejected_path)


def publish_catalogue(movies: DataFrame, feed_lines: DataFrame, root: str, quarantine_path: str) -> str:
    """Merges the feed into the catalogue, writes it as a new version and makes it current.

    Bad feed lines go to ``quarantine_path``. Returns the new version folder.
    """
    version = _new_version(root)
    feed.quarantine_catalogue_lines(feed_lines).write.parquet(quarantine_path)
    feed.upsert_catalogue(movies, feed_lines).write.parquet(version)
    return version


def movie_profiles(movies: DataFrame, ratings_df: DataFrame, tags_given: DataFrame, scores: DataFrame,
                   genome_tags: DataFrame) -> DataFrame:
    """movie_id, title, year, genres, n_ratings, mean_rating, top_tags, user_tags: one whole record per movie."""
    stats = ratings.movie_rating_stats(ratings_df, movies).select("movie_id", "n_ratings", "mean_rating")
    top_tags = genome.ranked_tag_lists(scores, genome_tags).select("movie_id", F.col("items.tag").alias("top_tags"))
    given = (user_tags.top_user_tags_per_movie(tags_given).groupBy("movie_id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "tag_norm"))).alias("items"))
             .select("movie_id", F.col("items.tag_norm").alias("user_tags")))
    none = F.array().cast("array<string>")
    return (movies.join(stats, "movie_id", "left").join(top_tags, "movie_id", "left").join(given, "movie_id", "left")
            .select("movie_id", "title", F.nullif(release_year("title"), F.lit(0)).alias("year"),
                    F.filter(genre_set("genres"), lambda g: g != NO_GENRES).alias("genres"),
                    F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_rating",
                    F.coalesce("top_tags", none).alias("top_tags"), F.coalesce("user_tags", none).alias("user_tags")))


def publish_profiles(profiles: DataFrame, root: str) -> DataFrame:
    """Writes the profiles as a new version below ``root`` and returns the version that readers now see."""
    profiles.write.parquet(_new_version(root))
    return profiles.sparkSession.read.parquet(current_version(profiles.sparkSession, root))


VERSION_PREFIX = "version="


def _new_version(root: str) -> str:
    stamp = datetime.datetime.now(datetime.UTC).strftime("%Y%m%dT%H%M%S%f")
    return f"{root}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str) -> str:
    """Path of the newest complete version under ``root``."""
    files = HadoopFiles(spark, root)
    complete = sorted(n for n in files.list_names(root)
                      if n.startswith(VERSION_PREFIX) and files.exists(f"{root}/{n}/_SUCCESS"))
    if not complete:
        raise FileNotFoundError(f"no complete catalogue version under {root}")
    return f"{root}/{complete[-1]}"


def read_current_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete catalogue version."""
    return spark.read.parquet(current_version(spark, root))
