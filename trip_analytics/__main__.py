"""Run one job from the command line.

    python -m trip_analytics trips_by_date /data/taxi --out /data/reports/trips_by_date
    spark-submit --py-files trip_analytics.zip trip_analytics/__main__.py top_routes /data/taxi
    python -m trip_analytics --list

The job reads its input tables from the given folder; with ``--out`` the
result is written there as Parquet (the folder must not exist yet),
otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from trip_analytics import jobs


def available_jobs() -> dict:
    """Public functions of ``trip_analytics.jobs`` that run from (spark, root)
    alone and return a DataFrame."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        params = list(sig.parameters.values())
        returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
        runnable = [p.name for p in params[:2]] == ["spark", "root"] and all(
            p.default is not inspect.Parameter.empty for p in params[2:]
        )
        if runnable and returns_frame:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trip_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--table", help="stored curated trip table to read instead of the raw feed")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables:
        parser.error(f"give a job ({', '.join(sorted(registry))}) and the tables folder")

    if args.table and "table" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} doesn't read the curated table")

    spark = SparkSession.builder.appName(f"trip_analytics {args.job}").getOrCreate()
    options = {"table": args.table} if args.table else {}
    result = registry[args.job](spark, args.tables, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
