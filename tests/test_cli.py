"""The command line: report, restart, a single analysis, and a plan."""

from __future__ import annotations

from reelstats.__main__ import main


def test_report_resume_run_and_explain(spark, data_root, tmp_path, capsys):
    data = f"{data_root}/sf0.001"
    target = str(tmp_path / "report")
    assert main(["report", "--data-dir", data, "--target", target]) == 0
    assert "wrote 10 outputs" in capsys.readouterr().out
    assert main(["report", "--data-dir", data, "--target", target, "--resume"]) == 0
    assert "none (all complete)" in capsys.readouterr().out
    out = str(tmp_path / "top")
    assert main(["run", "top_rated_movies", "--data-dir", data, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["rank", "movie_id", "title", "mean_rating", "n_ratings"]
    assert main(["explain", "genre_avg_rating", "--data-dir", data]) == 0
    assert "Physical Plan" in capsys.readouterr().out
