"""Run one job from the command line.

    python -m ledgerlens <job> <tables_dir> [--show N] [--out PATH [--format parquet|json|csv]] [--ui]

``<job>`` is a function of :mod:`ledgerlens.plans.jobs` (``--list`` prints
them).  Without ``--out`` the first ``N`` rows are shown; with it the whole
result is written.  Spark settings come from ``spark-submit`` or the
environment as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerlens import session
from ledgerlens.plans import jobs


def job_names() -> list[str]:
    """Public job functions taking ``(spark, tables_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            if list(inspect.signature(fn).parameters) == ["spark", "d"]:
                names.append(name)
    return names


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerlens", description="Run a ledgerlens job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the whole result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.tables_dir:
        parser.error("job and tables_dir are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    builder = SparkSession.builder.appName(f"ledgerlens-{args.job}")
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    session.configure(spark)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
