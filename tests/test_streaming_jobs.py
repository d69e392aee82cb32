"""Streaming jobs on small landing folders written by the test, in several arrivals."""

from __future__ import annotations

from datetime import datetime

import pytest

from reelstats.streaming import jobs
from tests.compare import assert_same_rows

HOUR = 3600
BASE = 1_300_000_000 - 1_300_000_000 % 86400  # a UTC midnight in 2011


def _land(spark, folder, name, rows):
    # made-up rating rows for the test
    spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint") \
        .coalesce(1).write.parquet(f"{folder}/{name}")


def _run(spark, landing, start, paths):
    stream = jobs.landing_stream(spark, f"{landing}/*", "ratings")
    jobs.await_all(start(stream, paths))


def test_hourly_windows_drop_rows_behind_the_watermark(spark, tmp_path):
    landing = str(tmp_path / "landing")
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "cp"))

    def start(s, p):
        return jobs.start_windowed_counts(s, p, lateness="2 hours")

    _land(spark, landing, "a", [(1, 1, 4.0, BASE + 10 * HOUR + 5), (2, 1, 3.0, BASE + 10 * HOUR + 50),
                                (3, 2, 5.0, BASE + 12 * HOUR + 1)])
    _run(spark, landing, start, paths)
    _land(spark, landing, "b", [(4, 2, 2.0, BASE + 11 * HOUR + 30),   # late, within two hours: counted
                                (5, 3, 1.0, BASE + 7 * HOUR),         # behind the watermark: dropped
                                (6, 3, 1.0, BASE + 20 * HOUR)])
    _run(spark, landing, start, paths)
    _land(spark, landing, "c", [(7, 4, 3.5, BASE + 30 * HOUR)])
    _run(spark, landing, start, paths)
    got = {(r.window_start.hour, r.n_ratings) for r in spark.read.parquet(paths.output).collect()}
    assert (10, 2) in got and (11, 1) in got and (12, 1) in got
    assert all(hour != 7 for hour, _ in got)


def test_current_ratings_merge_late_rows_across_restarts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "cp"))
    quarantine = jobs.StreamPaths(str(tmp_path / "bad"), str(tmp_path / "bad-cp"))
    movies = spark.createDataFrame([(1, "A (2000)", "Drama"), (2, "B (2001)", "Comedy")],
                                   "movie_id bigint, title string, genres string")

    def start(s, p):
        return jobs.start_current_ratings(s, movies, p, quarantine)

    day = 1_200_000_000
    _land(spark, landing, "a", [(1, 1, 4.0, day + 100), (1, 1, 4.0, day + 100), (1, 2, 3.0, day)])
    _run(spark, landing, start, paths)
    _land(spark, landing, "b", [(1, 1, 2.0, day + 50),      # older: must not win
                                (1, 2, 5.0, day + 10),      # newer: wins
                                (1, 9, 5.0, day),           # unknown movie: quarantined
                                (2, 1, 3.3, day)])          # off the grid: quarantined
    _run(spark, landing, start, paths)
    got = jobs.read_current_ratings(spark, paths.output).collect()
    assert_same_rows(got, [(1, 1, 4.0, day + 100, 2), (1, 2, 5.0, day + 10, 2)])
    reasons = sorted(r.reason for r in spark.read.parquet(quarantine.output).collect())
    assert reasons == ["rating_off_grid", "unknown_movie"]


@pytest.mark.parametrize("arrivals", [1, 3])
def test_genre_means_do_not_depend_on_batching(spark, tmp_path, arrivals):
    movies = spark.createDataFrame([(1, "A (2000)", "Drama|Comedy"), (2, "B (2001)", None)],
                                   "movie_id bigint, title string, genres string")
    rows = [(u, 1 + u % 2, 0.5 * (1 + u % 10), 1_200_000_000 + u) for u in range(30)] + [(99, 7, 4.0, 1)]
    landing = str(tmp_path / "landing")
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "cp"))
    size = len(rows) // arrivals + 1
    for i in range(arrivals):
        _land(spark, landing, f"part{i}", rows[i * size:(i + 1) * size])
        _run(spark, landing, lambda s, p: jobs.start_genre_avg_rating(s, movies, p), paths)
    got = {r.genre: (r.avg_rating, r.n_ratings) for r in jobs.read_genre_avg_rating(spark, paths.output).collect()}
    drama = [r for _, m, r, _ in rows if m == 1]
    none = [r for _, m, r, _ in rows if m == 2]
    assert got["Drama"] == pytest.approx((sum(drama) / len(drama), len(drama)))
    assert got["Comedy"] == got["Drama"]
    assert got["(no genres listed)"] == pytest.approx((sum(none) / len(none), len(none)))
    assert len(got) == 3


def test_ratings_wait_for_their_movie_across_restarts(spark, tmp_path):
    movies = spark.createDataFrame([(1, "A (2000)", "Drama")], "movie_id bigint, title string, genres string")
    held, released, first = (jobs.StreamPaths(str(tmp_path / n), str(tmp_path / f"{n}-cp")) for n in ("held", "released", "first"))
    ts = 1_200_000_000

    def arrive(name, rows, lines):
        _land(spark, str(tmp_path / "ratings"), name, rows)
        # made-up lines of update files
        spark.createDataFrame([(i, "f.csv", i, value, datetime(2016, 7, day)) for i, value, day in lines],
                              "line_id bigint, file_name string, line_no int, value string, received_at timestamp") \
            .coalesce(1).write.parquet(str(tmp_path / "feed" / name))
        jobs.await_all(jobs.start_held_ratings(jobs.landing_stream(spark, str(tmp_path / "ratings" / "*"), "ratings"), movies, held))
        jobs.await_all(jobs.start_releases(jobs.landing_stream(spark, held.output, "ratings", 100),
                                           jobs.landing_stream(spark, str(tmp_path / "feed" / "*"), "catalogue_feed"), released, first))
        return sorted(tuple(r) for r in spark.read.schema("user_id bigint, movie_id bigint, rating double, ts bigint")
                      .parquet(released.output).collect())

    early = [(u, 7, 4.0, ts) for u in range(40)]
    assert arrive("a", [*early, early[0], (1, 1, 4.0, ts), (1, 8, 3.3, ts), (1, 8, 3.0, ts), (1, 9, 2.0, 5)],
                  [(2, "broken", 1), (3, "6,Six (2001),War", 1)]) == []
    # movie 7 arrives after its ratings, movie 6 came before them; a row delivered again is no new rating
    assert arrive("b", [early[3], (5, 6, 1.0, ts)], [(12, "7,Seven (2002),War", 9)]) == sorted([*early, (5, 6, 1.0, ts)])
    # an older line arrives late: nothing is released twice, but it is the one that brought the movie
    assert arrive("c", [(50, 7, 5.0, ts)], [(14, '7,"Seven, The (2002)",War', 8), (15, "7,VII (2002),", 8)]) == \
        sorted([*early, (5, 6, 1.0, ts), (50, 7, 5.0, ts)])
    assert_same_rows(jobs.read_held_ratings(spark, held.output, first.output).collect(),
                     [(*r, 14, "Seven, The (2002)") for r in [*early, (50, 7, 5.0, ts)]]
                     + [(5, 6, 1.0, ts, 3, "Six (2001)"), (1, 8, 3.0, ts, None, None)])


def test_state_is_kept_on_disk_and_settings_stay(spark, tmp_path):
    rows = [(1, 2, 3.0, 1_000_000_000)] * 2 + [(1, 2, 4.0, 1_000_000_000)]
    spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint").write.parquet(str(tmp_path / "landing"))
    before = {name: spark.conf.get(name, None) for name in jobs.STATE_SETTINGS}
    paths = jobs.StreamPaths(str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    jobs.await_all(jobs.start_ratings_dedup(jobs.landing_stream(spark, str(tmp_path / "landing"), "ratings"), paths))
    assert spark.read.parquet(paths.output).count() == 2
    assert [*(tmp_path / "checkpoint" / "state").rglob("*.changelog")]
    assert {name: spark.conf.get(name, None) for name in jobs.STATE_SETTINGS} == before
