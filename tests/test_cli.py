"""The command line runs the named reports for the given period into new folders."""

import os
import tempfile
from datetime import date

import pytest

from dunwell.__main__ import main

from compare import sf_dir


def test_command_line_writes_reports_and_month_end(spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "reports")
    main([
        "--root", sf_dir("sf0.001"), "--out", out, "--start", "2026-02-01", "--end", "2026-02-28",
        "--today", "2026-03-02", "call_log", "account_ageing", "--month-end",
    ])
    log = spark.read.parquet(f"{out}/call_log")
    dates = [r[0] for r in log.select("call_made_date").distinct().collect()]
    assert dates and all(date(2026, 2, 1) <= d <= date(2026, 2, 28) for d in dates)
    assert spark.read.parquet(f"{out}/account_ageing").count() > 0
    for name in ("purchased_ledger", "account_snapshot", "status_breakdown"):
        assert os.path.isdir(f"{out}/month_end/{name}")
    month = {r[0] for r in spark.read.parquet(f"{out}/month_end/account_snapshot").select("reporting_month").collect()}
    assert month == {date(2026, 2, 1)}
    assert "call_log" in capsys.readouterr().out


def test_command_line_rejects_unknown_report():
    with pytest.raises(SystemExit):
        main(["--root", "/nowhere", "--out", "/nowhere", "no_such_report"])
