"""Analyses of the movie catalogue alone: years, genres, combinations, titles, quality.

All of them scan ``movies`` once (a few scan twice) and aggregate with a
partial (map-side) aggregation before the shuffle, so the shuffled volume is
bounded by the number of distinct keys, not by the number of movies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.edits import other_keys, own_keys
from reelstats.functions.genres import NO_GENRES, genre_list, genre_set, known_genre, render_list, trimmed_pieces
from reelstats.functions.text import ascii_lower, search_key, tag_key
from reelstats.functions.titles import OPEN_OR_RANGED_YEAR_PATTERN, YEAR_PATTERN, decade, release_year
from reelstats.operators.aggregates import share
from reelstats.session import checkpointed


def movie_release_year(movies: DataFrame) -> DataFrame:
    """movie_id, year, has_year: the year read from each title, 0 when unreadable."""
    year = release_year("title")
    return movies.select("movie_id", year.alias("year"), (year != 0).alias("has_year"))


def movies_per_year(movies: DataFrame) -> DataFrame:
    """year, n_movies: movies per release year, fewest first (then by year)."""
    return (movies.groupBy(release_year("title").alias("year"))
                  .agg(F.count("*").alias("n_movies"))
                  .orderBy("n_movies", "year"))


def genre_count_per_movie(movies: DataFrame) -> DataFrame:
    """movie_id, n_genres: length of each movie's genre list as written."""
    return movies.select("movie_id", F.size(genre_list("genres")).alias("n_genres"))


def avg_genres_per_movie(movies: DataFrame) -> DataFrame:
    """avg_genres: mean genre-list length over all movies (null for no movies)."""
    return movies.agg(F.avg(F.size(genre_list("genres"))).cast("double").alias("avg_genres"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """movie_id, pos, genre: the exploded genre list with 1-based source position."""
    return (movies.select("movie_id", F.posexplode(genre_list("genres")).alias("pos0", "genre"))
                  .select("movie_id", (F.col("pos0") + 1).cast("int").alias("pos"), "genre"))


def movie_genre_sets(movies: DataFrame) -> DataFrame:
    """movie_id, genre: one row per distinct non-empty genre of each movie."""
    return movies.select("movie_id", F.explode(genre_set("genres")).alias("genre"))


def movies_per_genre(movies: DataFrame) -> DataFrame:
    """genre, n_movies: occurrences of each genre piece, most common first."""
    return (movies.select(F.explode(genre_list("genres")).alias("genre"))
                  .groupBy("genre").agg(F.count("*").alias("n_movies"))
                  .orderBy(F.desc("n_movies"), "genre"))


def movies_matching_genre(movies: DataFrame, pattern: str = "comedy") -> DataFrame:
    """movie_id, genre_list: movies whose rendered genre list contains ``pattern``, ASCII case ignored."""
    rendered = render_list(genre_list("genres"))
    return (movies.select("movie_id", rendered.alias("genre_list"))
                  .where(ascii_lower("genre_list").contains(ascii_lower(F.lit(pattern)))))


def count_matching_genre(movies: DataFrame, pattern: str = "comedy") -> DataFrame:
    """n_movies: number of rows of :func:`movies_matching_genre`."""
    return movies_matching_genre(movies, pattern).agg(F.count("*").alias("n_movies"))


def genre_combo_counts(movies: DataFrame) -> DataFrame:
    """combo, n_genres, n_movies: movies per whole genre list in source order."""
    listed = movies.select(genre_list("genres").alias("g"))
    return (listed.groupBy(render_list("g").alias("combo"))
                  .agg(F.max(F.size("g")).cast("int").alias("n_genres"),
                       F.count("*").alias("n_movies"))
                  .orderBy(F.desc("n_movies"), "combo"))


def genre_count_distribution(movies: DataFrame) -> DataFrame:
    """n_genres, n_movies, share: how many movies have one, two, three ... genres."""
    total = movies.select(F.count("*")).scalar()
    return (genre_count_per_movie(movies).groupBy("n_genres")
            .agg(F.count("*").alias("n_movies"))
            .withColumn("share", share("n_movies", total))
            .orderBy("n_genres"))


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """genre_a, genre_b, n_movies: movies carrying both genres of an unordered pair.

    Pairs are formed inside each movie's own (small) genre set, never across
    movies, and counted with a partial aggregation.
    """
    sets = movies.where(F.col("genres").isNotNull()).select(F.array_sort(genre_set("genres")).alias("g"))
    pairs = sets.select(F.explode(F.flatten(F.transform(
        "g", lambda a, i: F.transform(F.slice("g", i + 2, F.size("g")),
                                      lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))
    ))).alias("p"))
    return (pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
                 .agg(F.count("*").alias("n_movies")))


def movies_per_decade_genre(movies: DataFrame) -> DataFrame:
    """decade, genre, n_movies: movies per release decade and genre (genre set)."""
    return (movies.select(decade(release_year("title")).alias("decade"),
                          F.explode(genre_set("genres")).alias("genre"))
                  .groupBy("decade", "genre").agg(F.count("*").alias("n_movies")))


def genre_year_rollup(movies: DataFrame) -> DataFrame:
    """genre, year, level, n_movies: counts per (genre, year), per genre, and overall.

    The genre set holds each genre once per movie and a movie has one year, so
    plain counts are distinct-movie counts at levels 0 and 1; the grand total
    is the number of movies, computed from the catalogue itself.
    """
    pairs = (movies.select(F.explode(genre_set("genres")).alias("genre"),
                           release_year("title").alias("year"))
                   .groupBy("genre", "year").agg(F.count("*").alias("n_movies")))
    level0 = pairs.select("genre", "year", F.lit(0).alias("level"), "n_movies")
    level1 = (pairs.groupBy("genre").agg(F.sum("n_movies").alias("n_movies"))
                   .select("genre", F.lit(None).cast("int").alias("year"), F.lit(1).alias("level"),
                           "n_movies"))
    level2 = movies.agg(F.count("*").alias("n_movies")).select(
        F.lit(None).cast("string").alias("genre"), F.lit(None).cast("int").alias("year"),
        F.lit(2).alias("level"), "n_movies")
    return level0.unionByName(level1).unionByName(level2)


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """movie_id, title_key, group_size, first_movie_id: entries sharing a normalised title.

    Group sizes come from a partial aggregation; only groups of two or more are
    joined back, so a very common title never has to be sorted in one task.
    """
    keyed = checkpointed(movies.select("movie_id", tag_key("title").alias("title_key")))
    groups = (keyed.groupBy("title_key")
                   .agg(F.count("*").alias("group_size"), F.min("movie_id").alias("first_movie_id"))
                   .where(F.col("group_size") > 1))
    return keyed.join(groups, "title_key").select("movie_id", "title_key", "group_size",
                                                  "first_movie_id")


def similar_titles(movies: DataFrame, max_share: float = 0.1) -> DataFrame:
    """title_a, title_b, n_edits, n_movies_a, n_movies_b: different titles of one year that few edits apart.

    Titles are compared without regard to case and spacing; ``max_share`` limits the edits to a share of the
    longer title's length. Only titles that share a key are compared, see ``functions.edits``. Most titles end
    in their year, which says nothing among titles of that year, so among those it gives no keys. A title has many
    keys, so both sides of their join are shuffled, however small the catalogue's estimated size is. An edit changes at
    most two of the letters that a title holds, which rules out most pairs before their edits are counted.
    """
    keyed = movies.select(tag_key("title").alias("title"), release_year("title").alias("year")).where("title is not null")
    ending = F.concat(F.lit("("), F.lpad(F.col("year").cast("string"), 4, "0"), F.lit(")"))
    letters = F.expr("aggregate(split(title, ''), 0L, (found, c) -> found | shiftleft(1L, ascii(c) % 64))")
    titles = checkpointed(keyed.groupBy("title", "year").agg(F.count("*").alias("n_movies"))
                          .withColumns({"dated": F.endswith("title", ending), "letters": letters}))
    undated_text = F.expr("if(dated, left(title, length(title) - 6), title)")

    def keys(made_by: Callable[[Column, Column, Column], Column], dated: str, undated: str) -> DataFrame:
        share = F.lit(max_share)
        kinds = [(F.when(F.col("dated"), "dated").otherwise("undated"), made_by(undated_text, F.expr("if(dated, 6, 0)"), share)),
                 (F.when(F.col("dated"), dated).otherwise(undated), made_by(F.col("title"), F.lit(0), share))]
        found = F.inline(F.array(*[F.struct(k.alias("kind"), x.alias("found")) for k, x in kinds]))
        kept = ["title", "year", "n_movies", "letters"]
        return titles.select(*kept, found).select(*kept, "kind", F.explode("found").alias("key"))

    own = keys(own_keys, "dated is shorter", "undated is shorter")
    other = keys(other_keys, "undated is shorter", "dated is shorter").withColumnsRenamed(
        {"title": "longer", "n_movies": "n_longer", "letters": "other_letters"})
    allowed = F.floor(max_share * F.greatest(F.length("title"), F.length("longer")) + 1e-9).cast("int")
    n_edits = F.expr("case when title <> longer and bit_count(letters ^ other_letters) <= 2 * allowed "
                     "then levenshtein(title, longer, allowed) else -1 end")
    pairs = (own.join(other.hint("merge"), ["year", "kind", "key"])
             .withColumn("allowed", allowed).withColumn("n_edits", n_edits).where("n_edits >= 0"))
    first = F.col("title") < F.col("longer")
    return pairs.select(F.least("title", "longer").alias("title_a"), F.greatest("title", "longer").alias("title_b"), "n_edits",
                        F.when(first, F.col("n_movies")).otherwise(F.col("n_longer")).alias("n_movies_a"),
                        F.when(first, F.col("n_longer")).otherwise(F.col("n_movies")).alias("n_movies_b")).distinct()


def title_search(movies: DataFrame, q: str = "harbour") -> DataFrame:
    """movie_id, title: titles containing ``q`` ignoring case, accents and spacing."""
    from reelstats.functions.text import search_key_text

    needle = search_key_text(q) or ""
    return (movies.select("movie_id", "title")
                  .where(search_key("title").contains(needle) if needle else F.lit(True)))


def frequent_genre_sets(movies: DataFrame, min_support: float = 0.01) -> DataFrame:
    """genres, size, n_movies, support: genre sets held by at least ``min_support`` of movies.

    Uses Spark's parallel FP-growth; every movie, with or without genres,
    counts in the denominator.
    """
    baskets = movies.select(genre_set("genres").alias("items"))
    total = movies.select(F.count("*")).scalar()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("genres"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("n_movies"),
        share(F.col("freq"), total).alias("support"))


CATALOGUE_ISSUES = ["no_year", "open_or_ranged_year", "title_edge_blank", "null_genres",
                    "no_genres_listed", "trailing_pipe", "empty_piece", "piece_edge_blank",
                    "shared_title"]


def catalogue_quality_report(movies: DataFrame) -> DataFrame:
    """issue, n_movies, share: data-quality issues of the catalogue, each listed even at zero."""
    g = F.col("genres")
    flags = {
        "no_year": ~F.col("title").rlike(YEAR_PATTERN),
        "open_or_ranged_year": F.col("title").rlike(OPEN_OR_RANGED_YEAR_PATTERN),
        "title_edge_blank": F.col("title").rlike(r"(?U)^\s|\s$"),
        "null_genres": g.isNull(),
        "no_genres_listed": g == NO_GENRES,
        "trailing_pipe": g.endswith("|"),
        "empty_piece": g.contains("||"),
        "piece_edge_blank": g.rlike(r"(?U)(^|\|)\s|\s($|\|)"),
    }
    per_issue = movies.agg(
        F.count("*").alias("total"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in flags.items()])
    shared = (movies.groupBy("title").agg(F.count("*").alias("n"))
                    .select(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)))
                    .scalar())
    stacked = ", ".join(f"'{k}', {k}" for k in CATALOGUE_ISSUES)
    return (per_issue.withColumn("shared_title", shared)
                     .selectExpr("total", f"stack({len(CATALOGUE_ISSUES)}, {stacked}) as (issue, n_movies)")
                     .select("issue", F.col("n_movies").cast("bigint").alias("n_movies"),
                             share("n_movies", F.col("total")).alias("share")))


def standardize_genres(movies: DataFrame) -> DataFrame:
    """movie_id, genres, unknown, changed: each movie's genres under their known names, and the pieces that have none."""
    pieces = movies.select("movie_id", F.col("genres").alias("stored"), trimmed_pieces("genres").alias("pieces"))
    known = F.array_distinct(F.filter(F.transform("pieces", known_genre), lambda g: g.isNotNull()))
    named = pieces.select("movie_id", "stored", known.alias("known"),
                          F.array_distinct(F.filter("pieces", lambda g: known_genre(g).isNull())).alias("unknown"))
    genres = F.when(F.size("known") > 0, F.array_join("known", "|")).otherwise(NO_GENRES)
    return named.select("movie_id", genres.alias("genres"), "unknown", (~genres.eqNullSafe(F.col("stored"))).alias("changed"))
