"""Releases of the data set: readable CSV files that fit together and appear at once."""

import csv
import glob
import json

from reelstats.plans import release


def tables(spark):
    movies = spark.createDataFrame([(m, t, g) for m, t, g in [
        (10, 'Say "Yes", Ann (1999)', "Drama|War"), (2, "Two\nLines (2001)", None), (3, "Unused (2002)", ""), (4, "Tagged (2003)", "")]]
        + [(100 + i, f"Film {i} (1990)", "Drama") for i in range(20)], "movie_id bigint, title string, genres string")
    ratings = [(u, 100 + i, 4.0, 1_000_000_000 + i) for u in (1, 2) for i in range(20 - (u == 2))] + [
        (1, 10, 3.5, 1_000_000_100), (1, 10, 4.5, 1_000_000_200), (1, 2, 0.5, 1_000_000_100), (2, 3, 9.0, 1_000_000_100)]
    tags = [(1, 4, "naïve, \"odd\"", 1_000_000_300), (1, 4, " \t ", 5), (1, 4, None, 5), (1, 999, "unknown film", 5),
            (2, 3, "by a user with few ratings", 5), (1, 4, "naïve, \"odd\"", 1_000_000_300), (1, 4, "b", 1_000_000_300)]
    return (movies, spark.createDataFrame(ratings + ratings[:3], "user_id bigint, movie_id bigint, rating double, ts bigint"),
            spark.createDataFrame(tags, "user_id bigint, movie_id bigint, tag string, ts bigint"))


def test_files_read_back_as_the_tables(spark, tmp_path):
    lines = release.publish_release(*tables(spark), str(tmp_path)).collect()
    folder = release.current_release(spark, str(tmp_path))
    read = {}
    for file, header in release.HEADERS.items():
        text = "".join(open(part, newline="").read() for part in sorted(glob.glob(f"{folder}/{file}/part-*")))
        numbered = sorted((r for r in lines if r.file == file), key=lambda r: r.line_no)
        assert [r.line_no for r in numbered] == list(range(1, len(numbered) + 1)) and numbered[0].line == header
        assert text == "".join(f"{r.line}\n" for r in numbered)
        read[file] = list(csv.reader(text.splitlines(keepends=True)))[1:]
    assert read["movies.csv"][:3] == [["2", "Two\nLines (2001)", "(no genres listed)"], ["4", "Tagged (2003)", "(no genres listed)"],
                                      ["10", 'Say "Yes", Ann (1999)', "Drama|War"]]
    assert len(read["movies.csv"]) == 23 and len(read["ratings.csv"]) == 22
    assert read["ratings.csv"][:2] == [["1", "2", "0.5", "1000000100"], ["1", "10", "4.5", "1000000200"]]
    assert read["tags.csv"] == [["1", "4", "b", "1000000300"], ["1", "4", 'naïve, "odd"', "1000000300"]]
    summary = json.loads("".join(open(part).read() for part in glob.glob(f"{folder}/summary.json/part-*")))
    assert summary == {"n_ratings": 22, "n_tags": 2, "n_movies": 23, "n_users": 1, "first_date": "2001-09-09", "last_date": "2001-09-09"}


def test_a_stopped_run_leaves_the_last_release_in_place(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    assert release.current_release(spark, root) is None
    release.publish_release(*tables(spark), root)
    before = release.current_release(spark, root)

    def stop(_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(release, "release_summary", stop)
    try:
        release.publish_release(*tables(spark), root)
    except RuntimeError:
        pass
    assert release.current_release(spark, root) == before and len(glob.glob(f"{root}/release=*")) == 2
    monkeypatch.undo()
    release.publish_release(*tables(spark), root)
    assert release.current_release(spark, root) > before


def test_empty_tables(spark, tmp_path):
    lines = release.publish_release(*(t.limit(0) for t in tables(spark)), str(tmp_path)).collect()
    assert sorted((r.file, r.line_no, r.line) for r in lines) == [(file, 1, header) for file, header in release.HEADERS.items()]
