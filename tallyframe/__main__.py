"""Command line: ``python -m tallyframe TABLES_DIR OUT_DIR`` runs every batch report."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tallyframe import settings
from tallyframe.plans.batch import run_reports


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyframe", description="Run every batch report.")
    parser.add_argument("tables", help="folder holding one Parquet dataset per raw table")
    parser.add_argument("out", help="folder to create; each report gets a subfolder")
    parser.add_argument("--cores", type=int, default=0, help="total executor cores; sets the shuffle width")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tallyframe-reports").getOrCreate()
    if args.cores:
        settings.apply(spark, args.cores)
    run_reports(spark, args.tables, args.out).show(100, truncate=False)


if __name__ == "__main__":
    main()
