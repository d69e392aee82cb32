"""Analyses of free-text user tags.

Tags are normalised once (NFC, case folding, white space collapsed) so that
spelling variants of a tag become one value, and then handled as ordinary
grouping keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.ratings import key_rating, latest_key
from reelstats.functions.text import fold_name, tag_key, tag_key_text
from reelstats.operators.ranking import top_k_per_group
from reelstats.plans.ratings import clean_ratings, movie_rating_stats


def normalize_user_tags(user_tags: DataFrame) -> DataFrame:
    """user_id, movie_id, tag_norm, ts (earliest), n_raw (raw rows, repeats included)."""
    keyed = (user_tags.where(F.col("tag").isNotNull())
                      .select("user_id", "movie_id", tag_key("tag").alias("tag_norm"), "ts")
                      .where(F.col("tag_norm") != ""))
    return (keyed.groupBy("user_id", "movie_id", "tag_norm")
                 .agg(F.min("ts").alias("ts"), F.count("*").alias("n_raw")))


def _tag_uses(user_tags: DataFrame) -> DataFrame:
    return normalize_user_tags(user_tags).select("user_id", "movie_id", "tag_norm")


def user_tag_counts(user_tags: DataFrame) -> DataFrame:
    """tag_norm, n_uses, n_users, n_movies, most used first."""
    return (_tag_uses(user_tags).groupBy("tag_norm")
            .agg(F.count("*").alias("n_uses"), F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("movie_id").alias("n_movies"))
            .orderBy(F.desc("n_uses"), "tag_norm"))


def movies_user_tagged_as(user_tags: DataFrame, movies: DataFrame, word: str = "comedy") -> DataFrame:
    """movie_id, title, n_users: movies whose normalised tags contain ``word``."""
    needle = tag_key_text(word) or ""
    matches = _tag_uses(user_tags).where(F.col("tag_norm").contains(needle))
    per_movie = matches.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n_users"))
    return (per_movie.join(movies.select("movie_id", "title"), "movie_id", "left")
                     .select("movie_id", "title", "n_users"))


def top_user_tags_per_movie(user_tags: DataFrame, k: int = 5) -> DataFrame:
    """movie_id, rank, tag_norm, n_users: each movie's most used normalised tags."""
    per_tag = _tag_uses(user_tags).groupBy("movie_id", "tag_norm").agg(F.count("*").alias("n_users"))
    ranked = top_k_per_group(per_tag, ["movie_id"], [F.desc("n_users"), F.asc("tag_norm")], k)
    return ranked.select("movie_id", F.col("rank").cast("int"), "tag_norm", "n_users")


def tag_links(user_tags: DataFrame) -> DataFrame:
    """src, dst: movie edges of the tag graph.

    All movies one user gave one tag are linked to each other. Instead of all
    pairs of such a group, each member is linked to the group's smallest
    movie: the same connected components with one edge per member.
    """
    uses = _tag_uses(user_tags)
    anchors = uses.groupBy("user_id", "tag_norm").agg(F.min("movie_id").alias("anchor"))
    return (uses.join(anchors, ["user_id", "tag_norm"])
                .where(F.col("movie_id") != F.col("anchor"))
                .select(F.col("movie_id").alias("src"), F.col("anchor").alias("dst"))
                .distinct())


def tag_linked_movie_groups(user_tags: DataFrame) -> DataFrame:
    """movie_id, group_id, group_size: connected components of the tag graph."""
    from reelstats.operators.graph import connected_components

    vertices = _tag_uses(user_tags).select(F.col("movie_id").alias("id")).distinct()
    labels = connected_components(vertices, tag_links(user_tags))
    sizes = labels.groupBy("component").agg(F.count("*").alias("group_size"))
    return (labels.join(sizes, "component")
                  .select(F.col("id").alias("movie_id"), F.col("component").alias("group_id"),
                          "group_size"))


def user_tag_genome_agreement(user_tags: DataFrame, scores: DataFrame, tags: DataFrame) -> DataFrame:
    """tag_id, tag_norm, n_tagged, mean_tagged, n_untagged, mean_untagged per matching genome tag."""
    from reelstats.session import checkpointed

    genome_names = tags.select("tag_id", fold_name("tag").alias("tag_norm"))
    tagged = checkpointed(_tag_uses(user_tags).select("movie_id", "tag_norm").distinct()
                          .join(genome_names, "tag_norm"))
    matching = tagged.select("tag_id", "tag_norm").distinct()
    pair_rel = (scores.join(matching.select("tag_id"), "tag_id", "left_semi")
                      .groupBy("movie_id", "tag_id").agg(F.max("relevance").alias("relevance")))
    marked = pair_rel.join(tagged.select("movie_id", "tag_id", F.lit(True).alias("_tagged")).distinct(),
                           ["movie_id", "tag_id"], "left")
    is_tagged = F.col("_tagged").isNotNull()
    per_tag = marked.groupBy("tag_id").agg(
        F.count_if(is_tagged).alias("n_tagged"),
        F.avg(F.when(is_tagged, F.col("relevance"))).alias("mean_tagged"),
        F.count_if(~is_tagged).alias("n_untagged"),
        F.avg(F.when(~is_tagged, F.col("relevance"))).alias("mean_untagged"))
    return (per_tag.where(F.col("n_tagged") > 0).join(matching, "tag_id")
                   .select("tag_id", "tag_norm", "n_tagged", "mean_tagged", "n_untagged",
                           "mean_untagged"))


def tag_opinions(user_tags: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """tag_norm, n_uses, n_rated, mean_rating, mean_expected: how users had rated the movies that they gave a tag.

    The opinion behind a use is the user's last clean rating of the movie up to then. Uses and ratings of a user and
    movie are put in one order of time, so no use is paired with every rating. ``mean_expected`` is what all users
    think of the same movies: a tag goes with praise if ``mean_rating`` lies above it.
    """
    uses = normalize_user_tags(user_tags).select("user_id", "movie_id", "ts", "tag_norm", F.lit(None).cast("bigint").alias("opinion"))
    rated = clean_ratings(ratings, movies).select("user_id", "movie_id", "ts", F.lit(None).cast("string").alias("tag_norm"),
                                                  latest_key().alias("opinion"))
    so_far = Window.partitionBy("user_id", "movie_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    per_movie = (uses.unionByName(rated).withColumn("rating", key_rating(F.max("opinion").over(so_far)))
                 .where(F.col("tag_norm").isNotNull()).groupBy("movie_id", "tag_norm")
                 .agg(F.count("*").alias("n_uses"), F.count("rating").alias("n_rated"), F.sum("rating").alias("total")))
    expected = movie_rating_stats(ratings, movies).select("movie_id", F.col("mean_rating").alias("expected"))
    return (per_movie.join(expected, "movie_id", "left").groupBy("tag_norm")
            .agg(F.sum("n_uses").alias("n_uses"), F.sum("n_rated").alias("n_rated"), F.sum("total").alias("total"),
                 F.sum(F.col("expected") * F.col("n_rated")).alias("expected"))
            .select("tag_norm", "n_uses", "n_rated", F.try_divide("total", "n_rated").alias("mean_rating"),
                    F.when(F.col("n_rated") > 0, F.try_divide("expected", "n_rated")).alias("mean_expected")))
