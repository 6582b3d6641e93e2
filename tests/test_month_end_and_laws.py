"""Laws between reports, sort orders, approximate reports against exact answers, and plan shape."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dunwell import jobs
from dunwell.config import ReportConfig
from dunwell.plans import month_end
from dunwell.sources.tables import Tables

from compare import duck, sf_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return sf_dir(request.param)


def total(df, col):
    return df.agg(F.sum(col)).collect()[0][0] or 0


def test_month_end_totals_agree(spark, root):
    tables, cfg = Tables(spark, root), ReportConfig()
    ledger = month_end.purchased_ledger(tables, cfg).cache()
    snapshot = month_end.account_snapshot(tables, cfg, ledger).cache()
    monthly = month_end.monthly_performance(tables, cfg, ledger)
    breakdown = month_end.payment_breakdown(tables, cfg, ledger)
    amount = total(ledger, "payment_amount_lcy")
    assert total(monthly, "agencies") + total(monthly, "in_house") == amount
    assert total(breakdown, "collections") == amount
    assert total(breakdown, "accounts") == ledger.count()
    # Agency performance drops exactly the INACTIVE accounts of the snapshot.
    perf = month_end.agency_performance(tables, cfg, snapshot)
    outcome = month_end.agency_outcome(tables, cfg, snapshot)
    inactive = outcome.where(F.col("agency_outcome") == "INACTIVE").count()
    assert total(perf, "number_of_accounts") + inactive == snapshot.count()
    ledger.unpersist()
    snapshot.unpersist()


def test_agent_calls_sorted_by_date(spark, root):
    dates = [r[0] for r in jobs.agent_calls(spark, root).select("call_made_date").collect()]
    assert dates == sorted(dates)


def test_collections_ledger_sorted(spark, root):
    rows = jobs.collections_ledger(spark, root).select("business", "base_portfolio", "posting_date").collect()
    # NULLs sort first; the portfolio name is compared without case or trailing blanks.
    keys = [
        (r[0] is not None, r[0] or "", r[1] is not None, (r[1] or "").rstrip(" ").lower(), r[2] is not None, str(r[2]))
        for r in rows
    ]
    assert keys == sorted(keys)


def test_status_breakdown_sorted(spark, root):
    rows = [(r.portfolio.rstrip(" ").lower(), r.status.rstrip(" ").lower()) for r in jobs.status_breakdown(spark, root).collect()]
    assert rows == sorted(rows)


def test_sums_of_grouped_reports_equal_row_counts(spark, root):
    assert total(jobs.ageing_bucket_counts(spark, root), "accounts") == jobs.account_ageing(spark, root).count()
    assert total(jobs.hourly_call_profile(spark, root), "calls") == jobs.call_log(spark, root).count()
    assert total(jobs.talk_time(spark, root), "cnt_connected_all") == jobs.connected_calls(spark, root).count()


def test_result_independent_of_partition_count(spark, root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, jobs.account_breakdown(spark, root).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, jobs.account_breakdown(spark, root).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_accounts_called_approx_within_bounds(spark, root):
    con = duck(root)
    exact = dict(
        ((r[0], r[1]), r[2])
        for r in con.execute(
            """SELECT a.portfolio_id, date_trunc('month', CAST(pc.created_at + INTERVAL 8 HOUR AS DATE))::DATE,
                      count(DISTINCT pc.account_id)
               FROM phone_call pc JOIN account a ON pc.account_id = a.account_id AND a.effective_end IS NULL
               WHERE pc.created_at >= TIMESTAMP '2000-01-01' GROUP BY 1, 2"""
        ).fetchall()
    )
    got = {(r.portfolio_id, r.month): r.accounts_called for r in jobs.accounts_called_approx(spark, root).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_talk_time_quantiles_rank_error(spark, root):
    con = duck(root)
    values = {}
    for d, v in con.execute(
        """SELECT CAST(c.placed_at AS DATE),
                  CASE WHEN c.calling_mode <> 8 THEN
                       CASE WHEN c.connected_at > TIMESTAMP '2020-01-01'
                            THEN CAST(floor(epoch_us(c.disconnected_at) / 1e6) AS BIGINT) - CAST(floor(epoch_us(c.connected_at) / 1e6) AS BIGINT)
                            ELSE 0 END
                       ELSE i.connected_ms // 1000 END
           FROM dialer_call c LEFT JOIN interaction i ON c.call_id = i.call_id AND i.site_id = 1 AND i.direction = 2 AND i.connected_ms > 0
           WHERE (c.calling_mode <> 8 AND c.connected_at IS NOT NULL AND c.connected_at <> TIMESTAMP '1970-01-01')
              OR (c.calling_mode = 8 AND i.call_id IS NOT NULL)"""
    ).fetchall():
        if v is not None:
            values.setdefault(d, []).append(v)
    got = {r.call_date: r for r in jobs.talk_time_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for d, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[d].calls == n
        for q, v in ((0.5, got[d].p50_sec), (0.9, got[d].p90_sec)):
            lo = sum(x < v for x in vs)
            hi = sum(x <= v for x in vs)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_plans_have_no_python_udf_or_cartesian_product(spark):
    root = sf_dir("sf0.001")
    for name in ("account_breakdown", "collections_ledger", "talk_time", "call_log", "account_snapshot", "connected_calls"):
        plan = getattr(jobs, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_period_bounds_reach_the_scan(spark):
    root = sf_dir("sf0.001")
    plan = jobs.call_log(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    plan = jobs.collections_ledger(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(posted_at" in plan


def test_owner_collections_against_ledger_rows(spark, root):
    from collections import defaultdict

    ledger = jobs.collections_ledger(spark, root).select("owner", "business", "tran_id", "account_id", "payment_amount_lcy").collect()
    amounts, accounts = {}, defaultdict(set)
    spelling = {}
    for r in ledger:
        owner = r.owner and r.owner.rstrip(" ").lower()
        spelling[owner] = min(spelling.get(owner, r.owner), r.owner) if owner else r.owner
        amounts[(owner, r.business, r.tran_id)] = r.payment_amount_lcy
        accounts[(owner, r.business)].add(r.account_id)
    expected = defaultdict(lambda: [0, None])
    for (owner, business, _), amount in amounts.items():
        e = expected[(owner, business)]
        e[0] += 1
        if amount is not None:
            e[1] = (e[1] or Decimal(0)) + amount
    got = {(r.owner and r.owner.rstrip(" ").lower(), r.business): (r.payments, r.accounts, r.collected) for r in jobs.owner_collections(spark, root).collect()}
    assert got == {k: (v[0], len(accounts[k]), v[1]) for k, v in expected.items()}
    credit = {r.owner: (r.payments, r.accounts) for r in jobs.agent_payment_credit(spark, root).collect()}
    payments, by_owner = defaultdict(set), defaultdict(set)
    for owner, business, tran_id in amounts:
        payments[owner].add(tran_id)
        by_owner[owner] |= accounts[owner, business]
    assert credit == {spelling[o]: (len(payments[o]), len(by_owner[o])) for o in payments}


def test_two_spellings_of_a_portfolio_or_agency_are_one_group(spark):
    """Ledger and snapshot rows made up for the test."""
    cfg = ReportConfig()
    ledger = spark.createDataFrame(
        [("m", "c", "Harbor Card", "b", "In House", 1, Decimal(5), "One Off"), ("m", "c", "HARBOR CARD ", "b", "Outsource", 2, Decimal(7), "One Off")],
        "reporting_month string, country string, reporting_portfolio string, business string, unit string, tran_id long, payment_amount_lcy decimal(19,4), payment_type string",
    )
    assert [(r.portfolio, int(r.agencies), int(r.in_house)) for r in month_end.monthly_performance(None, cfg, ledger).collect()] == [("HARBOR CARD ", 7, 5)]
    parts = month_end.payment_breakdown(None, cfg, ledger.withColumn("unit", F.lit("In House"))).collect()
    assert [(r.portfolio, r.accounts, int(r.collections)) for r in parts] == [("HARBOR CARD ", 2, 12)]
    snapshot = spark.createDataFrame(
        [("m", "c", p, "b", "Outsource", a, "Outsourcing", i, Decimal(10), Decimal(0)) for i, (p, a) in enumerate([("Harbor Card", "Agency North"), ("harbor card", "agency north ")])],
        "reporting_month string, country string, reporting_portfolio string, business string, unit string, agency string, stage string, account_id long, outstanding_balance decimal(19,4), total_payments decimal(29,4)",
    )
    rows = month_end.agency_performance(None, cfg, snapshot).collect()
    assert [(r.reporting_portfolio, r.agency, r.number_of_accounts, int(r.outstanding_balance)) for r in rows] == [("Harbor Card", "Agency North", 2, 20)]


def test_fixed_size_tables_are_broadcast_without_hints(spark):
    plan = jobs.collections_ledger(spark, sf_dir("sf0.001"))._jdf.queryExecution()
    assert "BroadcastHashJoin" in plan.executedPlan().toString() and "ResolvedHint" not in plan.analyzed().toString()


def test_month_end_pack_outputs_equal_the_reports(spark, root):
    import os
    import tempfile
    from collections import Counter

    from dunwell.plans import report_sql

    from compare import diff

    tables, cfg = Tables(spark, root), ReportConfig()
    out = os.path.join(tempfile.mkdtemp(prefix="month-end-", dir="/tmp"), "pack")
    summary = {r.output: r.rows for r in month_end.month_end_pack(spark, tables, cfg, out).collect()}
    assert set(summary) == set(month_end.MONTH_END_OUTPUTS)
    assert diff(spark.read.parquet(f"{out}/status_breakdown"), duck(root), report_sql("status_breakdown")) == ""
    for name in ("purchased_ledger", "account_snapshot", "monthly_performance", "agency_performance", "payment_breakdown"):
        written = Counter(map(tuple, spark.read.parquet(f"{out}/{name}").collect()))
        direct = Counter(map(tuple, getattr(month_end, name)(tables, cfg).collect()))
        assert written == direct, name
        assert summary[name] == sum(direct.values()), name
