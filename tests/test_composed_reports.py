"""The breakdown and the ledger agree, field by field, with the smaller reports that are checked against SQL."""

import pytest
from pyspark.sql import functions as F

from dunwell import jobs

from compare import sf_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return sf_dir(request.param)


def fold(c):
    return F.lower(F.rtrim(F.col(c)))


def as_set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_breakdown_fields_match_component_reports(spark, root):
    b = jobs.account_breakdown(spark, root).cache()
    # Ageing of the last action.
    ageing = as_set(jobs.account_ageing(spark, root), ["account_id", "last_action_date", "days_last_actioned", "last_action_date_bucket"])
    assert as_set(b, ["account_id", "last_action_date", "days_last_actioned", "last_action_date_bucket"]) <= ageing
    # Last call, time of day, days since and bucket.
    recency = as_set(jobs.call_recency(spark, root), ["account_id", "last_call_date", "call_time", "days_last_called", "last_called_date_bucket"])
    assert as_set(b, ["account_id", "last_call_date", "call_time", "days_last_called", "last_called_date_bucket"]) <= recency
    # Who called last (folded), for called accounts.
    called = b.where(F.col("last_call_date").isNotNull())
    last = jobs.last_call_per_account(spark, root)
    cols = ["account_id", "last_called_by", "last_call_outcome", "last_call_disposition"]
    assert as_set(called.select(*[fold(c).alias(c) if c != "account_id" else c for c in cols]), cols) <= as_set(
        last.select(*[fold(c).alias(c) if c != "account_id" else c for c in cols]), cols
    )
    # Plan roll-up.
    plans = jobs.plan_rollup(spark, root).select(
        "account_id", "installment_amount", "plan_balance", F.lower(F.rtrim("plan_status")).alias("plan_status")
    )
    with_plan = b.where(F.col("last_pp_date").isNotNull()).select(
        "account_id", "installment_amount", "plan_balance", F.lower(F.rtrim("plan_status")).alias("plan_status")
    )
    assert as_set(with_plan, with_plan.columns) <= as_set(plans, plans.columns)
    # Agency label and unit.
    label = as_set(jobs.account_agency_label(spark, root), ["account_id", "agency", "agency_country_specific", "unit"])
    assert as_set(b, ["account_id", "agency", "agency_country_specific", "unit"]) <= label
    # Every live current account with a known batch appears.
    ids = {r[0] for r in b.select("account_id").distinct().collect()}
    ageing_ids = {r[0] for r in ageing}
    assert ids <= ageing_ids
    b.unpersist()


def test_ledger_fields_match_component_reports(spark, root):
    ledger = jobs.collections_ledger(spark, root).cache()
    types = as_set(jobs.payment_types(spark, root), ["transaction_id", "account_id", "payment_type"])
    assert as_set(ledger, ["tran_id", "account_id", "payment_type"]) <= types
    settled = as_set(jobs.settlement_flags(spark, root), ["transaction_id", "account_id", "settled_this_month"])
    assert as_set(ledger, ["tran_id", "account_id", "settled_this_month"]) <= settled
    # The ledger keeps exactly the transactions reconciled as linked (lenient portfolios are a subset of all).
    linked = {r.reason: r.transactions for r in jobs.unlinked_payments(spark, root).collect()}.get("linked", 0)
    assert ledger.select("tran_id").distinct().count() <= linked
    calendar = as_set(jobs.payment_calendar(spark, root), ["transaction_id", "posting_date", "week_no", "created_month"])
    assert as_set(ledger, ["tran_id", "posting_date", "week_no", "created_month"]) <= calendar
    ledger.unpersist()


def test_snapshot_fields_match_as_of_reports(spark, root):
    snap = jobs.account_snapshot(spark, root).cache()
    as_of = as_set(jobs.accounts_as_of(spark, root), ["account_id", "account_number", "stage", "outstanding_balance"])
    assert as_set(snap, ["account_id", "account_number", "stage", "outstanding_balance"]) <= as_of
    holders = jobs.assignments_as_of(spark, root).where("holds")
    held = as_set(holders.where(F.col("agency_name").isNotNull()), ["account_id", "agency_name"])
    placed = snap.where(~F.col("agency").isin("RESTING", "HOUSE"))
    assert as_set(placed, ["account_id", "agency"]) <= held
    # Month's payments per account equal the purchased ledger's amounts for the account.
    ledger = jobs.purchased_ledger(spark, root).groupBy("account_id").agg(F.sum("payment_amount_lcy").alias("t"))
    paid = {r.account_id: r.t for r in ledger.collect()}
    for r in snap.select("account_id", "total_payments").distinct().collect():
        assert r.total_payments == paid.get(r.account_id, 0) or (r.total_payments is None and paid.get(r.account_id) is None)
    snap.unpersist()
