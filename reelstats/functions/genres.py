"""Expressions over the pipe-separated ``genres`` field of the catalogue.

Two readings of the field are used:

* the genre *list*, exactly as written: trailing pipes removed, then every
  piece between pipes kept in source order, empty and repeated pieces
  included. This is what the original reports count and render.
* the genre *set*: the same pieces with empty ones dropped and repeats kept
  once (first occurrence order). Analyses that count movies or ratings per
  genre use it so a movie never counts twice for one genre.

A null or empty field stands for the single genre ``(no genres listed)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.columns import as_col
from reelstats.functions.text import ascii_lower

NO_GENRES = "(no genres listed)"
# The genre names of the catalogue's documentation.
KNOWN_GENRES = ["Action", "Adventure", "Animation", "Children", "Comedy", "Crime", "Documentary", "Drama", "Fantasy",
                "Film-Noir", "Horror", "IMAX", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western"]
# Other names in use for them.
GENRE_ALIASES = {"Children's": "Children"}


def strip_trailing_pipes(genres: str | Column = "genres") -> Column:
    """The genres field without its trailing pipe characters."""
    return F.regexp_replace(as_col(genres), r"\|+$", "")


def genre_list(genres: str | Column = "genres") -> Column:
    """array<string>: the pieces as written, in source order (at least one)."""
    trimmed = strip_trailing_pipes(genres)
    return (F.when(trimmed.isNull() | (trimmed == ""), F.array(F.lit(NO_GENRES)))
            .otherwise(F.split(trimmed, r"\|", -1)))


def genre_set(genres: str | Column = "genres") -> Column:
    """array<string>: distinct non-empty pieces, first occurrence order (at least one)."""
    pieces = F.array_distinct(F.filter(genre_list(genres), lambda g: g != ""))
    return F.when(F.size(pieces) == 0, F.array(F.lit(NO_GENRES))).otherwise(pieces)


def render_list(items: str | Column) -> Column:
    """``[A, B, C]``: the array joined by a comma and a blank inside brackets."""
    return F.concat(F.lit("["), F.array_join(as_col(items), ", "), F.lit("]"))


def trimmed_pieces(genres: str | Column = "genres") -> Column:
    """array<string>: the pieces that name something, without white space around them (null gives none)."""
    pieces = F.transform(F.split(F.coalesce(as_col(genres), F.lit("")), r"\|", -1),
                         lambda g: F.regexp_replace(g, r"(?U)^\s+|\s+$", ""))
    return F.filter(pieces, lambda g: (g != "") & (g != NO_GENRES))


def known_genre(piece: str | Column) -> Column:
    """The known genre that a piece stands for, whatever the case of its letters; else null."""
    names = {name: name for name in KNOWN_GENRES} | GENRE_ALIASES
    return F.try_element_at(F.create_map(*(F.lit(x) for written, name in names.items() for x in (written.lower(), name))),
                            ascii_lower(piece))
