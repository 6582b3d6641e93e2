"""Command line: run reports for a period and write each to its own folder.

    spark-submit --py-files dunwell.zip dunwell/__main__.py --root /data/warehouse --out /reports/2026-02 \\
        --start 2026-02-01 --end 2026-02-28 --today 2026-03-02 account_breakdown collections_ledger

With no report names every batch report runs. ``--month-end`` also runs the
month-end pack into ``<out>/month_end``. Each report folder must not exist yet.
"""

from __future__ import annotations

import argparse
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import SparkSession

from dunwell.config import ReportConfig
from dunwell.plans.month_end import month_end_pack
from dunwell.plans.registry import REPORTS, run_reports
from dunwell.session import tune_for_reports
from dunwell.sources.tables import Tables


def config_from(args) -> ReportConfig:
    cfg = ReportConfig()
    changes = {}
    if args.start:
        changes["start_date"] = date.fromisoformat(args.start)
    if args.end:
        changes["end_date"] = date.fromisoformat(args.end)
    if args.today:
        today = date.fromisoformat(args.today)
        changes["today"] = today
        changes["now_utc"] = datetime.combine(today, time()) - timedelta(hours=cfg.utc_offset_hours)
    if args.dialer_start:
        changes["dialer_start"] = datetime.fromisoformat(args.dialer_start)
    if args.dialer_end:
        changes["dialer_end"] = datetime.fromisoformat(args.dialer_end)
    if args.dialer_portfolio:
        changes["dialer_portfolio"] = args.dialer_portfolio.rstrip().lower()
    if args.country_code:
        changes["country_code"] = args.country_code
    if args.country:
        changes["country"] = args.country
    return replace(cfg, **changes)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="dunwell", description="Run debt-collection reports on Spark.")
    parser.add_argument("reports", nargs="*", help=f"report names (default: all); one of {', '.join(REPORTS)}")
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet for every input table")
    parser.add_argument("--out", required=True, help="folder to write the reports under")
    parser.add_argument("--start", help="first local date of the period (YYYY-MM-DD)")
    parser.add_argument("--end", help="last local date of the period (YYYY-MM-DD)")
    parser.add_argument("--today", help="local date the ageing and neglect rules count to")
    parser.add_argument("--dialer-start", help="first UTC instant of the dialer window (inclusive)")
    parser.add_argument("--dialer-end", help="UTC instant ending the dialer window (exclusive)")
    parser.add_argument("--dialer-portfolio", help="dialer portfolio label of the talk-time reports")
    parser.add_argument("--country", help="country label stamped on reports")
    parser.add_argument("--country-code", help="country code prefixed to agency labels")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--month-end", action="store_true", help="also run the month-end pack")
    args = parser.parse_args(argv)

    unknown = [r for r in args.reports if r not in REPORTS]
    if unknown:
        parser.error(f"unknown reports: {', '.join(unknown)}")
    spark = SparkSession.builder.appName("dunwell").config("spark.ui.enabled", "false").getOrCreate()
    tune_for_reports(spark)
    tables, cfg = Tables(spark, args.root), config_from(args)
    out = args.out.rstrip("/")
    summary = run_reports(spark, tables, cfg, out, args.reports or None, args.format)
    if args.month_end:
        summary = summary.unionByName(month_end_pack(spark, tables, cfg, f"{out}/month_end"))
    summary.show(len(REPORTS) + 10, truncate=False)


if __name__ == "__main__":
    main()
