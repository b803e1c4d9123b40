"""Run one named job from the command line.

    python -m subscriber_analytics JOB TABLES_DIR [--out PATH] [--show N] [--master URL]
    spark-submit --py-files subscriber_analytics.zip subscriber_analytics/__main__.py JOB TABLES_DIR --out PATH

The job is any function of `subscriber_analytics.plans.queries` taking
(spark, tables_dir). Its result is written to `--out` as Parquet when given,
and otherwise shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from subscriber_analytics.plans import queries
from subscriber_analytics.session import build_session


def available_jobs() -> dict:
    """Public functions of the queries module with a (spark, tables_dir) signature."""
    jobs = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
            jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="subscriber_analytics", description="Run one subscriber analytics job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --out is given")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
