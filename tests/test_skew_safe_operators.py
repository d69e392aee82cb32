"""Operators that split large groups give the same answers as their one-group forms."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from reelstats.operators.ranking import rank_within_groups
from reelstats.plans import ratings
from reelstats.plans.reference_sql import reference_sql
from reelstats.sources.tables import TABLE_SCHEMAS, read_table, table_path
from tests.compare import assert_same_rows


@pytest.mark.parametrize("bucket_seconds", [60, 900, 86400 * 365])
def test_sessions_do_not_depend_on_bucket_size(spark, sf001, bucket_seconds):
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(sf001, name)}')")
    expected = con.execute(reference_sql("user_sessions")).fetchall()
    got = ratings.user_sessions(read_table(spark, sf001, "ratings"), read_table(spark, sf001, "movies"),
                                bucket_seconds=bucket_seconds)
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_rank_within_groups_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 1000).alias("v"),
                                     F.col("id")).repartition(13)
    order = [F.desc("v"), F.asc("id")]
    got = rank_within_groups(df, ["g"], order).select("g", "id", "rank")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("int"))
    assert_same_rows(got.collect(), want.select("g", "id", "rank").collect())


def test_sessions_count_a_movie_once_across_time_buckets(spark):
    start = 277_778 * 3600  # a full hour
    rows = [(1, 7, 3.0, start), (1, 7, 4.0, start + 1700), (1, 8, 3.0, start + 3400), (1, 7, 5.0, start + 5100),
            (1, 7, 5.0, start + 6901), (2, 7, 2.0, start)]
    table = spark.createDataFrame(rows * 2, "user_id bigint, movie_id bigint, rating double, ts bigint")
    movies = spark.createDataFrame([(7, "a", None), (8, "b", None)], "movie_id bigint, title string, genres string")
    assert {tuple(r) for r in ratings.user_sessions(table, movies).collect()} == {
        (1, 1, start, start + 5100, 4, 2), (1, 2, start + 6901, start + 6901, 1, 1), (2, 1, start, start, 1, 1)}
