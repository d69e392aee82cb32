"""The original reports' readings of raw catalogue lines, kept for comparison.

The original jobs split each catalogue line at every comma without honouring
CSV quotes and dropped trailing empty pieces. For titles holding a comma this
shifts the fields, which changes the year and genre counts. These functions
reproduce those readings exactly from raw lines (``value`` ordered by
``line_id``), so old reports can be reconciled with the corrected analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.csv_lines import split_like_java

# Year of the original reading: an optionally signed integer between the last
# "(" (or the start) and the last ")" of the second comma piece.
COMPAT_YEAR_PATTERN = r"(?:^|\()([+-]?[0-9]+)\)[^()]*$"
# The raw text between the first and the last comma of a line.
COMPAT_TITLE_PATTERN = r"^[^,]*,(.*),[^,]*$"


def _without_first_line_copies(lines: DataFrame) -> DataFrame:
    """Drops every line whose text equals the first line's (the header)."""
    first = lines.select(F.min_by("value", "line_id")).scalar()
    return lines.where(~F.col("value").eqNullSafe(first))


def movies_per_year_compat(lines: DataFrame) -> DataFrame:
    """year, n_movies over every raw line, fewest first, as the original year count."""
    second = F.get(split_like_java("value", ","), 1)
    year = F.coalesce(F.regexp_extract(second, COMPAT_YEAR_PATTERN, 1).try_cast("int"), F.lit(0))
    return (lines.groupBy(year.alias("year")).agg(F.count("*").alias("n_movies"))
                 .orderBy("n_movies", "year"))


def genre_count_per_movie_compat(lines: DataFrame) -> DataFrame:
    """movie_id (raw text), n_genres read from the third comma piece of each data line."""
    pieces = split_like_java("value", ",")
    data = (_without_first_line_copies(lines)
            .select(pieces.alias("p"))
            .where(F.size("p") >= 3))
    third = F.get(F.col("p"), 2)
    n_genres = (F.when(third.rlike(r"^\|+$"), F.lit(0))
                 .otherwise(F.size(split_like_java(third, r"\|"))))
    return data.select(F.get(F.col("p"), 0).alias("movie_id"), n_genres.cast("int").alias("n_genres"))


def avg_genres_per_movie_compat(lines: DataFrame) -> DataFrame:
    """avg_genres: mean of :func:`genre_count_per_movie_compat` (null when no line qualifies)."""
    return genre_count_per_movie_compat(lines).agg(F.avg("n_genres").cast("double").alias("avg_genres"))


def movie_tag_summary_compat(lines: DataFrame, tag_lists: DataFrame) -> DataFrame:
    """title, tags: raw title text with the movie's ranked tag names, one row per line and movie.

    ``tag_lists`` is the output of :func:`reelstats.plans.genome.ranked_tag_lists`.
    """
    data = (_without_first_line_copies(lines)
            .where(F.col("value").rlike(r"^[0-9]+,.*,"))
            .select(F.regexp_extract("value", r"^([0-9]+),", 1).try_cast("bigint").alias("movie_id"),
                    F.regexp_extract("value", COMPAT_TITLE_PATTERN, 1).alias("title")))
    return (data.join(tag_lists, "movie_id")
                .select("title", F.array_join(F.col("items.tag"), ", ").alias("tags")))
