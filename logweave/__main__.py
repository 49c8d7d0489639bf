"""Run one ready-made job from the command line.

    python -m logweave JOB DATA_DIR [--out PATH] [--show N]

``JOB`` is a function of ``logweave.jobs`` (for example ``top_endpoints``),
``DATA_DIR`` the folder holding the parquet tables.  With ``--out`` the
result is written there as parquet; otherwise the first rows are shown.
``python -m logweave --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from logweave import jobs


def available() -> dict:
    """Public functions of ``logweave.jobs`` that take ``(spark, data_dir)``."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or not inspect.isfunction(fn):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logweave", description="Run a logweave job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. top_endpoints")
    parser.add_argument("data_dir", nargs="?", help="folder holding the parquet tables")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    spark = SparkSession.builder.appName(f"logweave {args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
