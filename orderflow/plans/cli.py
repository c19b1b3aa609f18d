"""Command line for the order-line pipeline.

    spark-submit --py-files orderflow.zip orderflow/plans/cli.py pipeline --input /data/orders/ --output /data/layers/
    python -m orderflow.plans.cli pipeline --input orders.csv --output /data/layers --format csv

Runs raw, cleansed and curated layers in order with all of their outputs and
prints the top-products report.  Any failure ends the process with status 1;
steps after the failing one are not run, so their outputs stay untouched.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from orderflow.plans.layers import LayerTargets, read_order_lines, run_pipeline

log = logging.getLogger("orderflow")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="orderflow")
    sub = p.add_subparsers(dest="command", required=True)
    run = sub.add_parser("pipeline", help="run raw, cleansed and curated layers")
    run.add_argument("--input", required=True, help="order-line CSV file or folder (or table path with --format)")
    run.add_argument("--format", default="csv", help="input format: csv (default), parquet, ...")
    run.add_argument("--output", required=True, help="root folder for the layer folders and reports")
    run.add_argument("--database", default=None, help="catalog database for the tables")
    run.add_argument("--top", type=int, default=10, help="rows in each top report")
    run.add_argument("--dedup-ignore", nargs="*", default=[], help="columns the deduplication ignores, e.g. id")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = (
        SparkSession.builder.appName("orderflow-pipeline")
        # Defaults only; settings given to spark-submit take precedence.
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(128 * 1024 * 1024))
        .getOrCreate()
    )
    try:
        targets = LayerTargets.under(args.output, args.database)
        result = run_pipeline(read_order_lines(spark, args.input, args.format), targets, args.dedup_ignore, args.top)
        for table, n in result.counts.items():
            log.info("table %s holds %d rows", table, n)
        result.category.show(args.top, truncate=False)
    except Exception:
        log.exception("pipeline failed")
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
