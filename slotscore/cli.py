"""Command line: run the facts job once.

    spark-submit --py-files slotscore.zip slotscore/cli.py \\
        --order-detail s3://.../order_detail --reviews s3://.../reviews \\
        --tables s3://.../facts --country AR --app RP [--history | --as-of 2024-12-10]

Fact tables are written under ``--tables`` as fct_ops_orders_score_slottime,
fct_ops_orders_score_slottime_options and
fct_ops_orders_score_slottime_products.  ``--all-scopes`` runs the history
job for every country and app in the order lines.  ``--late-reviews`` rebuilds
the earlier days whose orders got a review in the incremental window.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from slotscore import config
from slotscore.plans import job


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="slotscore", description="Build and save the order/review fact tables.")
    p.add_argument("--order-detail", required=True, help="Parquet order lines (file or partitioned folder)")
    p.add_argument("--reviews", required=True, help="Parquet reviews (file or partitioned folder)")
    p.add_argument("--tables", required=True, help="folder holding the three fact tables")
    p.add_argument("--country", help="default AR")
    p.add_argument("--app", help="RP (default), RAPPI or PEYA")
    p.add_argument("--history", action="store_true", help="rebuild all dates instead of refreshing")
    p.add_argument("--as-of", default=None, help="run date of an incremental run (default today)")
    p.add_argument("--all-scopes", action="store_true", help="history run for every country and app")
    p.add_argument("--unscoped", action="store_true", help="saves act on whole tables, every country and app")
    p.add_argument("--late-reviews", action="store_true", help="bring late ratings into the facts of earlier days")
    args = p.parse_args(argv)
    if args.late_reviews and (args.history or args.all_scopes or args.unscoped):
        p.error("--late-reviews goes with --country, --app and --as-of only")
    if args.all_scopes and (args.country or args.app or args.as_of or args.unscoped):
        p.error("--all-scopes covers every country, app and date: leave out --country, --app, --as-of and --unscoped")
    if args.history and args.as_of:
        p.error("--history covers all dates: leave out --as-of")
    return args


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("slotscore").getOrCreate()
    inputs = job.JobInputs(args.order_detail, args.reviews)
    root = args.tables.rstrip("/")
    tables = {name: f"{root}/{table}" for name, table in job.FACT_TABLE_NAMES.items()}
    if args.all_scopes:
        job.run_all_scopes(spark, inputs, tables)
        return
    params = config.RunParams(country=args.country or "AR", app=args.app or "RP", history=args.history, as_of=args.as_of)
    if args.late_reviews:
        days = job.run_late_reviews(spark, inputs, tables, params)
        print(f"rebuilt {len(days)} days")
        return
    job.run_facts_job(spark, inputs, tables, params, scoped=not args.unscoped).show(truncate=False)


if __name__ == "__main__":
    main()
