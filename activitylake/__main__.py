"""Command line: run one job over a folder of tables.

    python -m activitylake zero_commit_devs_per_day /data/tables --show 20
    python -m activitylake actor_activity_profile /data/tables --output /data/out/profiles

With ``--output`` the result is written as Parquet to a new folder;
otherwise ``--show`` rows are printed. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from activitylake import queries


def jobs() -> dict[str, object]:
    """Every public job of ``activitylake.queries`` taking (spark, tables_dir)."""
    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="activitylake", description="Run one activitylake job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"give a job ({', '.join(sorted(available))}) and a tables folder")
    spark = SparkSession.builder.appName(f"activitylake-{args.job}").getOrCreate()
    result: DataFrame = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
