"""Command line: ``python -m reelstats report|run|explain ...``.

``report`` writes the ten text outputs of the seven original analyses under a
target folder (``--resume`` restarts a stopped run); ``run`` writes one
analysis from ``reelstats.queries`` as Parquet; ``explain`` prints the
physical plan Spark chose for one analysis.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelstats.session import get_session


def _query_names() -> list[str]:
    import reelstats.queries as Q

    return sorted(n for n, f in inspect.getmembers(Q, inspect.isfunction)
                  if f.__module__ == Q.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    """Parses the command line, runs the report or one analysis, and returns the exit code."""
    parser = argparse.ArgumentParser(prog="reelstats", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="write the ten report outputs")
    rep.add_argument("--data-dir", required=True, help="folder of <table>.parquet files, or CSV exports with --csv")
    rep.add_argument("--target", required=True, help="folder to write the outputs under")
    rep.add_argument("--csv", action="store_true", help="read movies.csv, ratings.csv, genome-*.csv")
    rep.add_argument("--resume", action="store_true", help="keep finished outputs of a stopped run")
    rep.add_argument("--compat", action="store_true",
                     help="with --csv: the original comma-splitting reading of movies.csv for the four outputs it affects")
    exp = sub.add_parser("explain", help="print the formatted physical plan of one analysis")
    exp.add_argument("name", choices=_query_names())
    exp.add_argument("--data-dir", required=True)
    run = sub.add_parser("run", help="write one analysis as Parquet")
    run.add_argument("name", choices=_query_names())
    run.add_argument("--data-dir", required=True)
    run.add_argument("--out", required=True)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8] (default: from spark-submit)")
    args = parser.parse_args(argv)

    spark = get_session(master=args.master)
    if args.command == "report":
        from reelstats.plans import report
        from reelstats.sources.tables import read_table
        from reelstats.sources.text_files import read_csv_tables

        if args.csv:
            t = read_csv_tables(spark, args.data_dir)
        else:
            t = {n: read_table(spark, args.data_dir, n) for n in ["movies", "ratings", "genome_scores", "genome_tags"]}
        if args.compat:
            if not args.csv:
                parser.error("--compat reads the raw movies.csv lines; use it with --csv")
            from reelstats.sources.text_files import CSV_FILES, read_lines

            raw = read_lines(spark, f"{args.data_dir.rstrip('/')}/{CSV_FILES['movies']}", drop_header=False)
            outputs = report.compat_report_outputs(raw, t["genome_scores"], t["genome_tags"])
        else:
            outputs = report.report_outputs(t["movies"], t["ratings"], t["genome_scores"], t["genome_tags"])
        written = report.write_report(outputs, args.target, resume=args.resume)
        print(f"wrote {len(written)} outputs: {', '.join(written) or 'none (all complete)'}")
    elif args.command == "explain":
        import reelstats.queries as Q

        getattr(Q, args.name)(spark, args.data_dir).explain("formatted")
    else:
        import reelstats.queries as Q

        getattr(Q, args.name)(spark, args.data_dir).write.parquet(args.out)
        print(f"wrote {args.name} to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
