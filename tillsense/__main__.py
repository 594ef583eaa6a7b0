"""Command line: run the batch refresh or one report.

    spark-submit --py-files tillsense.zip -m tillsense refresh LANDING [--prefix P] [--location URI]
    python -m tillsense report NAME TABLES_DIR OUTPUT

``refresh`` loads the landing folder into bronze, rebuilds silver and the
gold tables and keeps their layout; it prints the row count of each table.
``report`` runs one job of ``tillsense.plans.jobs`` over a folder of raw
tables and writes its rows to OUTPUT as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillsense.plans import jobs
from tillsense.plans.refresh import full_refresh
from tillsense.sources.tables import Lakehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillsense")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="full refresh from a landing folder")
    refresh.add_argument("landing")
    refresh.add_argument("--prefix", default="", help="prefix of the layer namespaces")
    refresh.add_argument("--location", default=None, help="folder of the layer namespaces")
    refresh.add_argument("--catalog", default=None)
    report = sub.add_parser("report", help="run one report and write it as Parquet")
    report.add_argument("name")
    report.add_argument("tables_dir")
    report.add_argument("output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillsense-{args.command}").getOrCreate()
    if args.command == "refresh":
        lake = Lakehouse(spark, catalog=args.catalog, prefix=args.prefix, location=args.location)
        full_refresh(spark, args.landing, lake).show(truncate=False)
    else:
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown report: {args.name}")
        job(spark, args.tables_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
