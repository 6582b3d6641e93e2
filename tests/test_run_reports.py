"""Running many reports at once writes each to its own folder with the rows the report gives alone."""

import os
import tempfile
from collections import Counter

from dunwell.config import ReportConfig
from dunwell.plans.registry import REPORTS, run_reports
from dunwell.sources.tables import Tables

from compare import sf_dir


def test_run_reports_writes_each_report(spark):
    root = sf_dir("sf0.001")
    tables, cfg = Tables(spark, root), ReportConfig()
    names = ["account_ageing", "call_log", "collections_ledger", "talk_time", "table_freshness", "owner_collections"]
    out = os.path.join(tempfile.mkdtemp(prefix="reports-", dir="/tmp"), "run")
    summary = {r.output: (r.path, r.rows) for r in run_reports(spark, tables, cfg, out, names, parallel=3).collect()}
    assert set(summary) == set(names)
    for name in names:
        path, rows = summary[name]
        assert path == f"{out}/{name}"
        written = Counter(map(tuple, spark.read.parquet(path).collect()))
        direct = Counter(map(tuple, REPORTS[name](tables, cfg).collect()))
        assert written == direct and rows == sum(direct.values()), name


def test_last_calls_are_found_once_a_run(spark, monkeypatch):
    """Two reports need each account's last call; in one run the second reads what the first has written."""
    from dunwell.plans import accounts, calls

    tables, cfg, found = Tables(spark, sf_dir("sf0.001")), ReportConfig(), []
    names = ["last_call_per_account", "account_breakdown"]
    direct = {name: Counter(map(tuple, REPORTS[name](tables, cfg).collect())) for name in names}
    for module in (accounts, calls):
        monkeypatch.setattr(module, "last_call", lambda rows, find=module.last_call: found.append(1) or find(rows))
    shared = tables.sharing()
    assert {name: Counter(map(tuple, REPORTS[name](shared, cfg).collect())) for name in names} == direct
    assert len(found) == 1


def test_reports_of_one_run_share_their_steps(spark, monkeypatch):
    """Credited payments, recovery curves and the accounts to call are found once a run, with the same reports."""
    from dunwell.plans import debtors, recovery

    tables, cfg, found = Tables(spark, sf_dir("sf0.001")), ReportConfig(), []
    names = ["agency_collections", "recovery_by_vintage", "daily_call_list", "accounts_without_number"]
    direct = {name: Counter(map(tuple, REPORTS[name](tables, cfg).collect())) for name in names}
    for module, step in ((recovery, "credited_accounts"), (debtors, "accounts_to_call")):
        monkeypatch.setattr(module, step, lambda *given, step=step, find=getattr(module, step): found.append(step) or find(*given))
    shared = tables.sharing()
    assert {name: Counter(map(tuple, REPORTS[name](shared, cfg).collect())) for name in names} == direct
    assert sorted(found) == ["accounts_to_call", "credited_accounts"]
