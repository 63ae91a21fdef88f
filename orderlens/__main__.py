"""Run one report or job over a folder of order tables.

    spark-submit --py-files orderlens.zip orderlens/__main__.py mom_growth \\
        --tables s3://bucket/exports/2025-01-01 --out s3://bucket/reports/mom_growth

or ``python -m orderlens ...`` on a machine with PySpark.  Reports are
written to ``--out`` as Parquet (``--format csv`` for CSV); jobs write
their own output under ``--out`` and the small description they return is
printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from orderlens.plans import jobs, reports
from orderlens.streaming import batches as streams
from orderlens.streaming import complete

JOB_MODULES = (jobs, streams, complete)
REPORT_MODULE = reports


def runnable(name: str):
    """The ``(spark, path, ...)`` function called ``name`` and whether it is a job."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and "out" in inspect.signature(fn).parameters:
            return fn, True
    fn = getattr(REPORT_MODULE, name, None)
    if callable(fn) and not name.startswith("_"):
        return fn, False
    raise SystemExit(f"unknown report or job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="report or job name, e.g. mom_growth or sales_report_job")
    parser.add_argument("--tables", required=True, help="folder holding the order tables as Parquet")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--as-of", help="report date (yyyy-MM-dd) for reports that take one")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"orderlens-{args.name}").getOrCreate()
    fn, is_job = runnable(args.name)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    if is_job:
        fn(spark, args.tables, out=args.out, **kwargs).show(truncate=False)
    else:
        writer = fn(spark, args.tables, **kwargs).write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
