"""CSV and text connectors on small made-up files with awkward content."""

from __future__ import annotations

import pytest

from reelstats.plans import catalog, ratings


def _write(tmp_path, name, text):
    path = tmp_path / name
    path.write_text(text)
    return str(path)


def test_one_genre_set_in_two_orders_gives_two_combinations(spark, tmp_path):
    # made-up rows for the test
    movies = spark.createDataFrame([(1, "A (2000)", "Drama|Comedy"), (2, "B (2000)", "Comedy|Drama")],
                                   "movie_id bigint, title string, genres string")
    rated = spark.createDataFrame([(1, 1, 4.0, 1_000_000_000), (1, 2, 2.0, 1_000_000_000)],
                                  "user_id bigint, movie_id bigint, rating double, ts bigint")
    combos = {r.combo: r.avg_rating for r in ratings.genre_combo_avg_rating(rated, movies).collect()}
    assert combos == {"[Drama, Comedy]": 4.0, "[Comedy, Drama]": 2.0}
    pairs = [tuple(r) for r in catalog.genre_pair_counts(movies).collect()]
    assert pairs == [("Comedy", "Drama", 2)]
