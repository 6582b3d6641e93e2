"""Every report as a function of (spark, root): what a scheduler or the command line calls.

``root`` is the folder holding the input tables (``<root>/<name>.parquet``).
Each job reads the tables with their declared schemas, applies the default
ReportConfig (the January 2026 month-end run) and returns the report's
DataFrame without running it. Jobs that write (month end, upserts, streams)
write under a new folder inside the cluster's checkpoint folder and return
what they wrote, read back from the files.
"""

from __future__ import annotations

import logging
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from dunwell.config import ReportConfig
from dunwell.plans import accounts, calls, debtors, dialer, month_end, payments, propensity, recovery, warehouse
from dunwell.plans.registry import run_reports
from dunwell.session import tune_for_reports, work_folder
from dunwell.streaming.upsert import call_log_runs, catch_up_call_log, read_call_log_table, upsert_call_log
from dunwell.sources.tables import Tables

CONFIG = ReportConfig()
log = logging.getLogger(__name__)


def tables_of(spark: SparkSession, root: str) -> Tables:
    tune_for_reports(spark)
    return Tables(spark, root)


# Account reports


def account_ageing(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_ageing(tables_of(spark, root), CONFIG)


def ageing_bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.ageing_bucket_counts(tables_of(spark, root), CONFIG)


def neglect_counts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.neglect_counts(tables_of(spark, root), CONFIG)


def call_recency(spark: SparkSession, root: str) -> DataFrame:
    return accounts.call_recency(tables_of(spark, root), CONFIG)


def portfolio_balance_summary(spark: SparkSession, root: str) -> DataFrame:
    return accounts.portfolio_balance_summary(tables_of(spark, root), CONFIG)


def stage_transitions(spark: SparkSession, root: str) -> DataFrame:
    return accounts.stage_transitions(tables_of(spark, root), CONFIG)


def month_end_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.month_end_stage_counts(tables_of(spark, root), CONFIG)


def accounts_as_of(spark: SparkSession, root: str) -> DataFrame:
    return accounts.accounts_as_of(tables_of(spark, root), CONFIG)


def current_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.current_accounts(tables_of(spark, root), CONFIG)


def current_agency(spark: SparkSession, root: str) -> DataFrame:
    return accounts.current_agency(tables_of(spark, root), CONFIG)


def assignments_as_of(spark: SparkSession, root: str) -> DataFrame:
    return accounts.assignments_as_of(tables_of(spark, root), CONFIG)


def agency_placement_flow(spark: SparkSession, root: str) -> DataFrame:
    return accounts.agency_placement_flow(tables_of(spark, root), CONFIG)


def account_agency_label(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_agency_label(tables_of(spark, root), CONFIG)


def plan_rollup(spark: SparkSession, root: str) -> DataFrame:
    return accounts.plan_rollup_report(tables_of(spark, root), CONFIG)


def account_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_breakdown(tables_of(spark, root), CONFIG)


# Call reports


def call_log(spark: SparkSession, root: str) -> DataFrame:
    return calls.call_log(tables_of(spark, root), CONFIG)


def agent_calls(spark: SparkSession, root: str) -> DataFrame:
    """Write the agents' calls of the period as files to a new folder and return them in order."""
    return calls.write_agent_calls(spark, tables_of(spark, root), CONFIG, work_folder(spark, "agent-calls"), "parquet")


def hourly_call_profile(spark: SparkSession, root: str) -> DataFrame:
    return calls.hourly_call_profile(tables_of(spark, root), CONFIG)


def agent_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return calls.agent_daily_activity(tables_of(spark, root), CONFIG)


def last_call_per_account(spark: SparkSession, root: str) -> DataFrame:
    return calls.last_call_per_account(tables_of(spark, root), CONFIG)


def contact_frequency(spark: SparkSession, root: str) -> DataFrame:
    return calls.contact_frequency(tables_of(spark, root), CONFIG)


def top_called_accounts(spark: SparkSession, root: str) -> DataFrame:
    return calls.top_called_accounts(tables_of(spark, root), CONFIG)


def accounts_called_approx(spark: SparkSession, root: str) -> DataFrame:
    return calls.accounts_called_approx(tables_of(spark, root), CONFIG)


def late_call_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return calls.late_call_arrivals(tables_of(spark, root), CONFIG)


def call_log_late_rows(spark: SparkSession, root: str) -> DataFrame:
    return calls.call_log_late_rows(tables_of(spark, root), CONFIG)


def phone_call_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write phone_call without repeated rows to a new folder, log how many were removed; returns the written table."""
    written = calls.write_clean_calls(spark, tables_of(spark, root), work_folder(spark, "phone-call-clean"))
    log.info("phone_call: %(removed_rows)d of %(input_rows)d rows removed as repeats, clean table in %(path)s", written)
    return spark.read.parquet(written["path"])


def call_log_daily_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Build the date-partitioned call log in a new table in two runs, as loads stood at the first run and now.

    The first run sees the calls loaded by the first-run cutoff; the second
    picks up the later loads and replaces only the dates they touch; a third
    run finds nothing new. Returns the table.
    """
    tables, folder = tables_of(spark, root), work_folder(spark, "call-log")
    upsert_call_log(spark, tables, CONFIG, folder, loaded_before=CONFIG.late_cutoff + timedelta(microseconds=1))
    upsert_call_log(spark, tables, CONFIG, folder)
    upsert_call_log(spark, tables, CONFIG, folder)
    return read_call_log_table(spark, folder)


def call_log_day_runs(spark: SparkSession, root: str) -> DataFrame:
    """Keep the call log day after day: a first run over all loads up to a week ago, one run for each day since, and a last one.

    Returns the log of the runs. ``python -m dunwell.maintain call-log`` starts a single run on a lasting table.
    """
    tables, folder = tables_of(spark, root), work_folder(spark, "call-log")
    today = datetime.combine(CONFIG.today, time())
    week = [today - timedelta(days=days) for days in range(7, -1, -1)]
    catch_up_call_log(spark, tables, CONFIG, folder, week[0], [*week[1:], None])
    return call_log_runs(spark, folder)


def promise_to_pay_kept(spark: SparkSession, root: str) -> DataFrame:
    return payments.promise_to_pay_kept(tables_of(spark, root), CONFIG)


# Payment reports


def collections_ledger(spark: SparkSession, root: str) -> DataFrame:
    return payments.collections_ledger(tables_of(spark, root), CONFIG)


def owner_collections(spark: SparkSession, root: str) -> DataFrame:
    return payments.owner_collections(tables_of(spark, root), CONFIG)


def agent_payment_credit(spark: SparkSession, root: str) -> DataFrame:
    return payments.agent_payment_credit(tables_of(spark, root), CONFIG)


def first_allocation(spark: SparkSession, root: str) -> DataFrame:
    return payments.first_allocation(tables_of(spark, root), CONFIG)


def period_payments_per_account(spark: SparkSession, root: str) -> DataFrame:
    return payments.period_payments_per_account(tables_of(spark, root), CONFIG)


def payment_calendar(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_calendar(tables_of(spark, root), CONFIG)


def collections_by_week(spark: SparkSession, root: str) -> DataFrame:
    return payments.collections_by_week(tables_of(spark, root), CONFIG)


def bank_receipts(spark: SparkSession, root: str) -> DataFrame:
    return payments.bank_receipts(tables_of(spark, root), CONFIG)


def unlinked_payments(spark: SparkSession, root: str) -> DataFrame:
    return payments.unlinked_payments(tables_of(spark, root), CONFIG)


def settlement_flags(spark: SparkSession, root: str) -> DataFrame:
    return payments.settlement_flags(tables_of(spark, root), CONFIG)


def payment_types(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_types(tables_of(spark, root), CONFIG)


def payment_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_channel_mix(tables_of(spark, root), CONFIG)


def portfolio_recovery(spark: SparkSession, root: str) -> DataFrame:
    return payments.portfolio_recovery(tables_of(spark, root), CONFIG)


def plan_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return payments.plan_status_summary(tables_of(spark, root), CONFIG)


def agency_collections(spark: SparkSession, root: str) -> DataFrame:
    return recovery.agency_collections(tables_of(spark, root), CONFIG)


def recovery_by_vintage(spark: SparkSession, root: str) -> DataFrame:
    return recovery.recovery_by_vintage(tables_of(spark, root), CONFIG)


def remaining_collections(spark: SparkSession, root: str) -> DataFrame:
    return recovery.remaining_collections(tables_of(spark, root), CONFIG)


def month_end_restatement(spark: SparkSession, root: str) -> DataFrame:
    return recovery.month_end_restatement(tables_of(spark, root), CONFIG)


def plan_arrears(spark: SparkSession, root: str) -> DataFrame:
    return recovery.plan_arrears(tables_of(spark, root), CONFIG)


def dialer_peak_load(spark: SparkSession, root: str) -> DataFrame:
    return dialer.dialer_peak_load(tables_of(spark, root), CONFIG)


def payment_propensity(spark: SparkSession, root: str) -> DataFrame:
    return propensity.payment_propensity(tables_of(spark, root), CONFIG)


def debtor_groups(spark: SparkSession, root: str) -> DataFrame:
    return debtors.debtor_groups(tables_of(spark, root), CONFIG)


def daily_call_list(spark: SparkSession, root: str) -> DataFrame:
    """Write today's call list and the accounts without a usable number to a new folder; returns the list, sorted for dialling."""
    return debtors.write_call_list(spark, tables_of(spark, root), CONFIG, work_folder(spark, "call-list"))


# Month-end pack


def purchased_ledger(spark: SparkSession, root: str) -> DataFrame:
    return month_end.purchased_ledger(tables_of(spark, root), CONFIG)


def account_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return month_end.account_snapshot(tables_of(spark, root), CONFIG)


def monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    return month_end.monthly_performance(tables_of(spark, root), CONFIG)


def agency_outcome(spark: SparkSession, root: str) -> DataFrame:
    return month_end.agency_outcome(tables_of(spark, root), CONFIG)


def agency_performance(spark: SparkSession, root: str) -> DataFrame:
    return month_end.agency_performance(tables_of(spark, root), CONFIG)


def payment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return month_end.payment_breakdown(tables_of(spark, root), CONFIG)


def status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return month_end.status_breakdown(tables_of(spark, root), CONFIG)


def month_end_pack(spark: SparkSession, root: str) -> DataFrame:
    """Write the six month-end outputs to a new folder under the checkpoint folder; one row per output."""
    return month_end.month_end_pack(spark, tables_of(spark, root), CONFIG, work_folder(spark, "month-end"))


def month_end_pack_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Write the month-end outputs to a new folder; returns the ledger, the snapshot and the payment summaries in one table."""
    return month_end.month_end_outputs(spark, tables_of(spark, root), CONFIG, work_folder(spark, "month-end"))


def report_run(spark: SparkSession, root: str) -> DataFrame:
    """Run every batch report for the default config, each written to its own folder; one row per report."""
    return run_reports(spark, tables_of(spark, root), CONFIG, work_folder(spark, "report-run"))


# Dialer reports


def connected_calls(spark: SparkSession, root: str) -> DataFrame:
    return dialer.connected_calls(tables_of(spark, root), CONFIG)


def talk_time(spark: SparkSession, root: str) -> DataFrame:
    return dialer.talk_time(tables_of(spark, root), CONFIG)


def talk_time_all_portfolios(spark: SparkSession, root: str) -> DataFrame:
    return dialer.talk_time_all_portfolios(tables_of(spark, root), CONFIG)


def dialer_connect_rate(spark: SparkSession, root: str) -> DataFrame:
    return dialer.dialer_connect_rate(tables_of(spark, root), CONFIG)


def talk_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return dialer.talk_time_quantiles(tables_of(spark, root), CONFIG)


def wrapup_code_mix(spark: SparkSession, root: str) -> DataFrame:
    return dialer.wrapup_code_mix(tables_of(spark, root), CONFIG)


def dial_list_overlap(spark: SparkSession, root: str) -> DataFrame:
    return dialer.dial_list_overlap(tables_of(spark, root), CONFIG)


# Warehouse checks


def table_freshness(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.table_freshness(tables_of(spark, root), CONFIG)


def input_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.input_quality_report(tables_of(spark, root), CONFIG)


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dangling_references(tables_of(spark, root), CONFIG)


def live_portfolios(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.live_portfolios(tables_of(spark, root), CONFIG)


def ledger_portfolios(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.ledger_portfolios(tables_of(spark, root), CONFIG)


def purchased_portfolios(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.purchased_portfolios(tables_of(spark, root), CONFIG)
