"""Validity rules for rating rows.

A usable rating lies on the half-star grid 0.5 .. 5.0 and carries an epoch
timestamp in seconds between 1995-01-01 (inclusive) and 2017-01-01 UTC
(exclusive); the range rejects zeros and millisecond timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.columns import as_col

# The ten valid rating values: 0.5 to 5.0 in half steps.
RATING_GRID = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
# Valid rating times, epoch seconds: 1995-01-01T00:00:00Z <= ts < 2017-01-01T00:00:00Z.
TS_MIN = 788918400
TS_MAX = 1483228800


def on_grid(rating: str | Column = "rating") -> Column:
    """boolean, never null: the rating is one of the ten grid values."""
    return F.coalesce(as_col(rating).isin(RATING_GRID), F.lit(False))


def ts_in_range(ts: str | Column = "ts") -> Column:
    """boolean, never null: the timestamp is in the valid window."""
    t = as_col(ts)
    return F.coalesce((t >= TS_MIN) & (t < TS_MAX), F.lit(False))


def row_is_valid(rating: str | Column = "rating", ts: str | Column = "ts") -> Column:
    """The row-local part of validity (the movie check needs the catalogue).

    Written as plain comparisons (null counts as not valid in a filter), so
    Parquet scans can skip row groups by their statistics.
    """
    r, t = as_col(rating), as_col(ts)
    return r.isin(RATING_GRID) & (t >= TS_MIN) & (t < TS_MAX)


def latest_key(ts: str | Column = "ts", rating: str | Column = "rating") -> Column:
    """bigint ordering valid rows by (ts, rating): ``ts * 16 + rating * 2``.

    Valid ratings are the ten grid values, so ``rating * 2`` is an integer in
    1..10 and the pair fits one long. Its maximum is a hash-aggregable
    stand-in for "latest rating, then greatest".
    """
    return as_col(ts) * 16 + (as_col(rating) * 2).cast("bigint")


def key_ts(key: str | Column) -> Column:
    """The ts packed into a :func:`latest_key` value."""
    return F.shiftright(as_col(key), 4)


def key_rating(key: str | Column) -> Column:
    """The rating packed into a :func:`latest_key` value."""
    return (as_col(key).bitwiseAND(15) / 2.0).cast("double")


def row_problem(rating: str | Column = "rating", ts: str | Column = "ts",
                movie_known: str | Column | None = None) -> Column:
    """string: the first reason a row is unusable, or null for a good row."""
    r, t = as_col(rating), as_col(ts)
    reason = (F.when(r.isNull(), "null_rating")
              .when(~on_grid(r), "rating_off_grid")
              .when(t.isNull(), "null_ts")
              .when(~ts_in_range(t), "ts_out_of_range"))
    if movie_known is not None:
        reason = reason.when(~F.coalesce(as_col(movie_known), F.lit(False)), "unknown_movie")
    return reason


def utc_date(ts: str | Column = "ts") -> Column:
    """date: the UTC calendar day of an epoch-seconds time.

    Computed from whole days since the epoch, so it does not depend on the
    session time zone.
    """
    return F.date_from_unix_date(F.floor(as_col(ts) / 86400).cast("int"))


def utc_month(ts: str | Column = "ts") -> Column:
    """date: first day of the UTC calendar month of an epoch-seconds time."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: str | Column = "ts") -> Column:
    """int: the UTC calendar year of an epoch-seconds time."""
    return F.year(utc_date(ts)).cast("int")
