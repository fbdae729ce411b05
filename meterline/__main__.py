"""Run one job from the command line.

    python -m meterline JOB DATA_DIR [--out PATH] [--show N] [--master URL]

JOB is a function of ``meterline.plans.jobs`` (``python -m meterline --list`` prints them).
Without ``--out`` the first N rows are shown; with it the whole result is written as
Parquet to PATH (replacing it).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from meterline.plans import jobs
from meterline.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
            names.append(name)
    return names


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterline", description="Run one warehouse job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", default=None, help="Spark master; default: the session's own")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.data_dir:
        parser.error("JOB and DATA_DIR are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
