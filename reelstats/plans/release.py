"""Releases of the data set: movies, ratings and tags as three CSV files that fit together.

A release is a folder of its own. Its files are written first, its summary last; readers take the newest release
whose summary is complete, so a stopped run leaves nothing visible. Each file is a folder of parts that follow one
another in the order of their names, so that many tasks can write it; only the first part has the header.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.genres import NO_GENRES
from reelstats.operators.numbering import with_row_numbers
from reelstats.plans.ratings import current_ratings
from reelstats.session import checkpointed
from reelstats.sources.files import HadoopFiles

HEADERS = {"movies.csv": "movieId,title,genres", "ratings.csv": "userId,movieId,rating,timestamp",
           "tags.csv": "userId,movieId,tag,timestamp"}
MIN_RATINGS = 20
SUMMARY = "summary.json"
_PREFIX = "release="


def csv_field(text: str | Column) -> Column:
    """A text as a CSV field: in double quotes only if it holds a comma, a double quote or a line break."""
    value = F.col(text) if isinstance(text, str) else text
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[,"\r\n]'), quoted).otherwise(value)


def release_tables(movies: DataFrame, ratings: DataFrame, user_tags: DataFrame,
                   min_ratings: int = MIN_RATINGS) -> dict[str, DataFrame]:
    """The rows of each file: current ratings and usable tags of users with enough ratings, and their movies."""
    current = checkpointed(current_ratings(ratings, movies).select("user_id", "movie_id", "rating", "ts"))
    users = current.groupBy("user_id").count().where(F.col("count") >= min_ratings).select("user_id")
    rated = checkpointed(current.join(users, "user_id", "left_semi"))
    tagged = checkpointed(user_tags.where(F.col("tag").rlike(r"(?U)\S")).join(users, "user_id", "left_semi")
                          .join(movies.select("movie_id"), "movie_id", "left_semi")
                          .select("user_id", "movie_id", "tag", "ts").distinct())
    used = rated.select("movie_id").unionByName(tagged.select("movie_id")).distinct()
    return {"movies.csv": movies.join(used, "movie_id", "left_semi"), "ratings.csv": rated, "tags.csv": tagged}


def release_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """file, line of all files in the order of their lines, the headers first."""
    user, movie, ts = F.col("user_id"), F.col("movie_id"), F.col("ts")
    no_number, no_text = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    genres = F.coalesce(F.nullif("genres", F.lit("")), F.lit(NO_GENRES))

    def lines(file: str, order: list[Column], *fields: str | Column) -> DataFrame:
        return tables[file].select(F.lit(file).alias("file"), F.lit(1).alias("part"),
                                   *(key.alias(name) for key, name in zip(order, "abcd")), F.concat_ws(",", *fields).alias("line"))

    headers = tables["movies.csv"].sparkSession.createDataFrame(
        [(file, 0, None, None, None, None, header) for file, header in HEADERS.items()],
        "file string, part int, a bigint, b bigint, c bigint, d string, line string")
    return (headers
            .unionByName(lines("movies.csv", [movie, no_number, no_number, no_text], movie, csv_field("title"), csv_field(genres)))
            .unionByName(lines("ratings.csv", [user, movie, no_number, no_text], user, movie, F.format_string("%.1f", "rating"), ts))
            .unionByName(lines("tags.csv", [user, movie, ts, F.col("tag")], user, movie, csv_field("tag"), ts))
            .orderBy("file", "part", "a", "b", "c", "d").select("file", "line"))


def release_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """n_ratings, n_tags, n_movies, n_users, first_date, last_date in one row."""
    ratings, tags, movies = tables["ratings.csv"], tables["tags.csv"], tables["movies.csv"]
    events = ratings.select("user_id", "ts", F.lit(1).alias("rating"), F.lit(0).alias("tag")).unionByName(
        tags.select("user_id", "ts", F.lit(0).alias("rating"), F.lit(1).alias("tag")))
    per_user = events.groupBy("user_id").agg(F.sum("rating").alias("r"), F.sum("tag").alias("t"), F.min("ts").alias("a"),
                                             F.max("ts").alias("b"))
    day = lambda ts: F.to_date(F.timestamp_seconds(ts))
    return per_user.agg(F.coalesce(F.sum("r"), F.lit(0)).alias("n_ratings"), F.coalesce(F.sum("t"), F.lit(0)).alias("n_tags"),
                        F.lit(movies.count()).alias("n_movies"), F.count("*").alias("n_users"),
                        day(F.min("a")).alias("first_date"), day(F.max("b")).alias("last_date"))


def publish_release(movies: DataFrame, ratings: DataFrame, user_tags: DataFrame, root: str) -> DataFrame:
    """Writes a new release below ``root`` and makes it the current one.

    Returns file, line_no, line: the lines of its files, numbered from 1.
    """
    stamp = datetime.datetime.now(datetime.UTC).strftime("%Y%m%dT%H%M%S%f")
    folder = f"{root}/{_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    tables = release_tables(movies, ratings, user_tags)
    ordered = checkpointed(release_lines(tables))  # keeps the order of its partitions
    for file in HEADERS:
        ordered.where(F.col("file") == file).select("line").write.text(f"{folder}/{file}")
    release_summary(tables).coalesce(1).write.json(f"{folder}/{SUMMARY}")
    numbered = with_row_numbers(ordered, "n")
    starts = numbered.groupBy("file").agg(F.min("n").alias("start"))
    return numbered.join(F.broadcast(starts), "file").select("file", (F.col("n") - F.col("start") + 1).alias("line_no"), "line")


def current_release(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest whole release below ``root``, if there is one."""
    files = HadoopFiles(spark, root)
    whole = sorted(n for n in files.list_names(root)
                   if n.startswith(_PREFIX) and files.exists(f"{root}/{n}/{SUMMARY}/_SUCCESS"))
    return f"{root}/{whole[-1]}" if whole else None
