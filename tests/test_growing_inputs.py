"""Steps that must not put more rows into one task, or compute them more often, as the tables grow."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstats.operators import spreading
from reelstats.plans import catalogue_changes, fair_scores, rating_batches, ratings as ratings_plans, trends
from reelstats.sources.tables import TABLE_SCHEMAS
from reelstats.streaming import jobs


def _tables(spark, n):
    rated = spark.range(n).select((F.col("id") % 50).alias("user_id"), (F.col("id") % 97).alias("movie_id"),
                                  F.lit(4.0).alias("rating"), (F.col("id") + 1_000_000_000).alias("ts"))
    return rated, spark.range(97).select(F.col("id").alias("movie_id"), F.lit("t").alias("title"), F.lit("A").alias("genres"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ratings_are_spread_over_more_tasks_the_more_there_are(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    for n in (2000, 4000):
        for plan in (ratings_plans.clean_ratings, ratings_plans.current_ratings):
            assert plan(*_tables(spark, n)).rdd.getNumPartitions() == n // 100


def test_sessions_are_spread_over_more_tasks_the_more_ratings_there_are(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    for n in (2000, 4000):
        assert ratings_plans.user_sessions(*_tables(spark, n)).rdd.getNumPartitions() == n // 100


def test_steps_between_movies_are_spread_over_more_tasks_the_more_ratings_there_are(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    kept = []
    monkeypatch.setattr(trends, "checkpointed", lambda df: kept.append(df) or df)
    for n in (2000, 4000):
        trends.next_rated_movies(*_tables(spark, n))
        assert kept.pop().rdd.getNumPartitions() == n // 100


def test_ratings_meet_catalogue_versions_in_more_tasks_the_more_there_are(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    feed = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in TABLE_SCHEMAS["catalogue_feed"]))
    for n in (2000, 4000):
        rated, movies = _tables(spark, n)
        plan = _plan(catalogue_changes.genre_avg_rating_as_of(movies, feed, rated))
        assert f", {n // 100}), REPARTITION_BY_NUM" in plan and "SortMergeJoin [movie_id" in plan


def test_steps_to_fair_scores_do_not_shuffle_the_ratings(spark, monkeypatch):
    monkeypatch.setattr(fair_scores, "ROWS_PER_BUCKET", 500)
    plans, real = [], fair_scores._from_raters
    monkeypatch.setattr(fair_scores, "_from_raters", lambda *args: plans.append(_plan(real(*args))) or real(*args))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert fair_scores.bias_adjusted_movie_scores(*_tables(spark, 4000)).count() == 97
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans and all(plan.count("Bucketed: true") == 2 for plan in plans)


def test_merging_a_batch_does_not_shuffle_the_stored_ratings(spark, tmp_path, monkeypatch):
    plans, real = [], rating_batches.write_buckets
    monkeypatch.setattr(rating_batches, "write_buckets", lambda df, *args: plans.append(_plan(df)) or real(df, *args))
    rated, root = _tables(spark, 2000)[0], str(tmp_path / "it's merged")
    for batch in (1, 2, 3):
        rating_batches.merge_batch(rated.where(F.col("ts") % 3 == batch - 1), root, batch)
    assert all("Bucketed: true" in plan and plan.count("Exchange") == 1 for plan in plans) and len(plans) == 3
    assert rating_batches.read_merged_ratings(spark, root).agg(F.sum("n_versions")).first()[0] == 2000


def test_state_is_kept_in_few_parts(spark, tmp_path):
    _tables(spark, 100)[0].write.parquet(str(tmp_path / "landing"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = jobs.start_ratings_dedup(jobs.landing_stream(spark, str(tmp_path / "landing"), "ratings"),
                                         jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint")))
        jobs.await_all(query)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert query.recentProgress[0].stateOperators[0].numShufflePartitions == 16
    assert spark.read.parquet(str(tmp_path / "out")).count() == 100
