"""Every batch report by name, for jobs that run many of them (see ``run_reports``)."""

from __future__ import annotations

from dunwell.plans import accounts, calls, debtors, dialer, month_end, payments, propensity, recovery, warehouse

# name -> plan function of (tables, config); the stream and upsert jobs are not listed.
REPORTS = {
    "account_ageing": accounts.account_ageing,
    "ageing_bucket_counts": accounts.ageing_bucket_counts,
    "neglect_counts": accounts.neglect_counts,
    "call_recency": accounts.call_recency,
    "portfolio_balance_summary": accounts.portfolio_balance_summary,
    "stage_transitions": accounts.stage_transitions,
    "month_end_stage_counts": accounts.month_end_stage_counts,
    "accounts_as_of": accounts.accounts_as_of,
    "current_accounts": accounts.current_accounts,
    "current_agency": accounts.current_agency,
    "assignments_as_of": accounts.assignments_as_of,
    "agency_placement_flow": accounts.agency_placement_flow,
    "account_agency_label": accounts.account_agency_label,
    "plan_rollup": accounts.plan_rollup_report,
    "account_breakdown": accounts.account_breakdown,
    "call_log": calls.call_log,
    "agent_calls": calls.agent_calls,
    "hourly_call_profile": calls.hourly_call_profile,
    "agent_daily_activity": calls.agent_daily_activity,
    "last_call_per_account": calls.last_call_per_account,
    "contact_frequency": calls.contact_frequency,
    "top_called_accounts": calls.top_called_accounts,
    "accounts_called_approx": calls.accounts_called_approx,
    "late_call_arrivals": calls.late_call_arrivals,
    "call_log_late_rows": calls.call_log_late_rows,
    "promise_to_pay_kept": payments.promise_to_pay_kept,
    "collections_ledger": payments.collections_ledger,
    "owner_collections": payments.owner_collections,
    "agent_payment_credit": payments.agent_payment_credit,
    "first_allocation": payments.first_allocation,
    "period_payments_per_account": payments.period_payments_per_account,
    "payment_calendar": payments.payment_calendar,
    "collections_by_week": payments.collections_by_week,
    "bank_receipts": payments.bank_receipts,
    "unlinked_payments": payments.unlinked_payments,
    "settlement_flags": payments.settlement_flags,
    "payment_types": payments.payment_types,
    "payment_channel_mix": payments.payment_channel_mix,
    "portfolio_recovery": payments.portfolio_recovery,
    "plan_status_summary": payments.plan_status_summary,
    "agency_collections": recovery.agency_collections,
    "recovery_by_vintage": recovery.recovery_by_vintage,
    "remaining_collections": recovery.remaining_collections,
    "month_end_restatement": recovery.month_end_restatement,
    "plan_arrears": recovery.plan_arrears,
    "payment_propensity": propensity.payment_propensity,
    "debtor_groups": debtors.debtor_groups,
    "daily_call_list": debtors.daily_call_list,
    "accounts_without_number": debtors.accounts_without_number,
    "purchased_ledger": month_end.purchased_ledger,
    "account_snapshot": month_end.account_snapshot,
    "monthly_performance": month_end.monthly_performance,
    "agency_outcome": month_end.agency_outcome,
    "agency_performance": month_end.agency_performance,
    "payment_breakdown": month_end.payment_breakdown,
    "status_breakdown": month_end.status_breakdown,
    "connected_calls": dialer.connected_calls,
    "talk_time": dialer.talk_time,
    "talk_time_all_portfolios": dialer.talk_time_all_portfolios,
    "dialer_connect_rate": dialer.dialer_connect_rate,
    "talk_time_quantiles": dialer.talk_time_quantiles,
    "wrapup_code_mix": dialer.wrapup_code_mix,
    "dialer_peak_load": dialer.dialer_peak_load,
    "dial_list_overlap": dialer.dial_list_overlap,
    "table_freshness": warehouse.table_freshness,
    "input_quality_report": warehouse.input_quality_report,
    "dangling_references": warehouse.dangling_references,
    "live_portfolios": warehouse.live_portfolios,
    "ledger_portfolios": warehouse.ledger_portfolios,
    "purchased_portfolios": warehouse.purchased_portfolios,
}


def run_reports(spark, tables, cfg, out_root: str, names=None, fmt: str = "parquet", parallel: int = 4):
    """Run the named reports (all by default) for cfg and write each to ``<out_root>/<name>``.

    Reports are independent Spark jobs; ``parallel`` of them are submitted at
    once from a thread pool, so small reports fill executors that one large
    report leaves idle. The input tables are loaded and schema-checked once,
    before any report starts, and what several reports build on (both ledgers,
    the account snapshot, the latest calls) is computed once. Returns one row per report with its folder and
    row count, counted by Spark over the written files.
    """
    from concurrent.futures import ThreadPoolExecutor

    from dunwell.plans.month_end import written_summary
    from dunwell.sources.schemas import SCHEMAS
    from dunwell.sources.sinks import export_report

    root = out_root.rstrip("/")
    wanted = list(names or REPORTS)
    if tables.root is not None:
        for table in SCHEMAS:
            tables[table]

    tables = tables.sharing()

    def write(name: str) -> str:
        return export_report(REPORTS[name](tables, cfg), f"{root}/{name}", fmt)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        written = list(pool.map(write, wanted))
    return written_summary(spark, dict(zip(wanted, written)))
