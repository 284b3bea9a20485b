"""Run one job from the command line and write its result.

    python -m grantlens JOB FOLDER --output PATH [--format parquet|csv|json]

With spark-submit, submit a launcher script that calls ``grantlens.__main__.main()``; the session
is the one ``SparkSession.builder.getOrCreate()`` finds. ``JOB`` is the name of a function in
``grantlens.jobs`` that takes ``(spark, folder)``; ``--list`` prints them. The result is written
with Spark's own writer (CSV with a header).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from grantlens import jobs


def runnable_jobs() -> dict:
    """Public functions of ``grantlens.jobs`` that take exactly ``(spark, folder)``."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv=None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="grantlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as Parquet")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = runnable_jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if fn.__doc__ else ""
            print(f"{name}: {summary}")
        return 0
    if args.job not in available or not args.folder or not args.output:
        parser.error("give a job from --list, the input folder and --output")
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"grantlens {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
