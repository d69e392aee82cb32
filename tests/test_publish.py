"""Writing clean ratings with their rejects, and publishing catalogue versions."""

from __future__ import annotations

from reelstats.plans import publish
from reelstats.sources.tables import read_table


def test_clean_and_rejected_cover_the_input(spark, sf001, tmp_path):
    ratings, movies = read_table(spark, sf001, "ratings"), read_table(spark, sf001, "movies")
    publish.write_clean_ratings(ratings, movies, str(tmp_path / "clean"), str(tmp_path / "rejected"))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert clean.count() == clean.distinct().count()
    assert set(rejected.columns) == {"user_id", "movie_id", "rating", "ts", "reason"}
    good_rows = ratings.count() - rejected.count()
    assert clean.count() <= good_rows
