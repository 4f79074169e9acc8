"""Command-line entry point: run one job over a folder of tables.

    spark-submit farelens/cli.py fare_increases hdfs:///data/fares --output hdfs:///out/fare_increases
    python -m farelens max_fare_by_origin /data/fares --show 20

The job's result is written as Parquet to ``--output`` (replacing earlier
output) or shown on the console.  This is the only place where farelens
creates a Spark session; the session settings come from ``spark-submit`` or
``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession


def available_jobs() -> dict:
    """Every public job of :mod:`farelens.jobs` that takes (spark, folder)."""
    from farelens import jobs

    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="farelens", description="Run a farelens job.")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"farelens-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
