"""Run one job from the command line and write its result as Parquet.

    python -m civicframe JOB DATA_DIR OUTPUT [--master local[8]]
    spark-submit --py-files civicframe.zip -m civicframe ...   (cluster)

``--list`` prints the job names.  ``--home`` names a folder for what the job keeps
between runs: its stored table, which the next run replaces, or a stream's progress."""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from civicframe.plans import panel_outputs, panel_reports, panels, sales, sales_reports

JOB_MODULES = (panels, panel_outputs, panel_reports, sales, sales_reports)


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plans modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civicframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    parser.add_argument("--home", default=None, help="folder that a job which stores something keeps between runs")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            print(name)
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    job = available[args.job]
    if args.home and "home" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps nothing between runs")
    kept = {"home": args.home} if args.home else {}
    builder = SparkSession.builder.appName(f"civicframe-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    job(spark, args.data_dir, **kept).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
