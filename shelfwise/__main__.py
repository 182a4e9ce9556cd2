"""Command line: list the jobs, or run one over a folder of raw tables.

    python -m shelfwise list
    python -m shelfwise run monthly_report /data/raw --show 20
    python -m shelfwise run sales_trend_load /data/raw --output /data/out/trend
"""

from __future__ import annotations

import argparse

from shelfwise.plans.catalog import jobs
from shelfwise.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir", help="folder with one Parquet dataset per raw table")
    run.add_argument("--output", help="write the result here as Parquet instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:45s} {summary}")
        return
    spark = build_session(f"shelfwise-{args.job}", args.master)
    result = catalog[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
