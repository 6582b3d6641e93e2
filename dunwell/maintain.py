"""Command line for tables that are kept up to date run after run.

    spark-submit --py-files dunwell.zip dunwell/maintain.py call-log --root /data/warehouse --table /shared/call_log
    ... call-log --root /data/warehouse --table /shared/call_log --loaded-before 2026-06-25T00:00:00
    ... account-history --extract /extracts/2026-06 --taken-at 2026-06-30T23:59:59 --table /shared/account_history
    ... call-activity --landing /landing/phone_call --table /shared/call_activity
    ... talk-time --root /data/warehouse --landing /landing/dialer_call --table /shared/talk_time

Each run adds to the table's folder what arrived since the run before. A run that was stopped is started again the same way.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from dunwell.config import ReportConfig
from dunwell.session import tune_for_reports
from dunwell.sources.tables import Tables
from dunwell.streaming.account_history import apply_extract
from dunwell.streaming.calls import call_activity_stream
from dunwell.streaming.dialer import talk_time_stream
from dunwell.streaming.upsert import call_log_runs, upsert_call_log


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="dunwell.maintain", description="Bring a lasting table up to date.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, options in {
        "call-log": ("root",), "account-history": ("extract", "taken-at"), "call-activity": ("landing",), "talk-time": ("root", "landing"),
    }.items():
        job = jobs.add_parser(name)
        job.add_argument("--table", required=True, help="folder that holds the table and its log")
        for option in options:
            job.add_argument(f"--{option}", required=True)
    jobs.choices["call-log"].add_argument("--loaded-before", help="take only calls loaded before this UTC time")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("dunwell").config("spark.ui.enabled", "false").getOrCreate()
    tune_for_reports(spark)
    cfg = ReportConfig()
    if args.job == "call-log":
        before = datetime.fromisoformat(args.loaded_before) if args.loaded_before else None
        upsert_call_log(spark, Tables(spark, args.root), cfg, args.table, before)
        call_log_runs(spark, args.table).orderBy("run_no").show(1000)
    elif args.job == "account-history":
        apply_extract(spark, args.table, spark.read.parquet(args.extract), datetime.fromisoformat(args.taken_at))
    elif args.job == "call-activity":
        call_activity_stream(spark, args.landing, args.table)
    else:
        talk_time_stream(spark, Tables(spark, args.root), cfg, args.landing, args.table)


if __name__ == "__main__":
    main()
