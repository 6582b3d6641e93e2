"""Debtor groups, call lists and collections on small tables made up for the tests, against plain versions."""

import csv
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal
from glob import glob
from threading import Thread


from dunwell.config import ReportConfig
from dunwell.plans.calls import write_agent_calls
from dunwell.plans.debtors import accounts_to_call, debtor_groups, write_call_list
from dunwell.plans.recovery import holder_at, plan_arrears
from dunwell.sources.schemas import SCHEMAS
from dunwell.sources.tables import Tables

from compare import sf_dir


def table(spark, name, rows, columns):
    """Rows of a warehouse table; columns that aren't named are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(dict(zip(columns, row)).get(f.name) for f in schema) for row in rows], schema)


def test_debtor_groups_equal_union_find(spark):
    contacts = range(1, 4001)
    phones = [(i, "+999 00 111 2222") for i in range(1, 3001)]  # thousands share one number
    phones += [(i, f"(0{i // 2:04}) 5550-{i // 2:04}") for i in range(3001, 3501)]  # pairs
    phones += [(i, "N/A") for i in range(3501, 3600)] + [(i, "0000000") for i in range(3501, 3600)] + [(None, "99900111222"), (9999, "99900111222")]
    emails = [(i + d, f" Chain{i}@Mail.example ".lower() if d else f"CHAIN{i}@mail.example") for i in range(3600, 3700) for d in (0, 1)]
    emails += [(3800, "none"), (3801, "none"), (3000, "bridge@mail.example"), (3001, "Bridge@mail.example  ")]
    accounts = [(1, 1, Decimal(5), None), (1, 2, Decimal(6), None), (2, 3650, None, None), (3, 3999, Decimal(7), datetime(2026, 1, 1))]
    tables = Tables.of(
        spark,
        contact=table(spark, "contact", [(i,) for i in contacts], ["contact_id"]),
        phone=table(spark, "phone", phones, ["contact_id", "phone_number"]),
        email=table(spark, "email", emails, ["contact_id", "address"]),
        account=table(spark, "account", accounts, ["account_id", "contact_id", "outstanding_balance", "effective_end"]),
    )
    root = {i: i for i in contacts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, handle in [(i, "".join(c for c in h if c.isdigit())) for i, h in phones] + [(i, h.strip().lower()) for i, h in emails]:
        if i in root and (len(handle) >= 8 and handle.isdigit() or "@" in handle):
            a, b = find(i), find(holders.setdefault(handle, i))
            root[max(a, b)] = min(a, b)
    found = {r.contact_id: r for r in debtor_groups(tables, ReportConfig()).collect()}
    assert {i: r.group_id for i, r in found.items()} == {i: find(i) for i in contacts}
    assert (found[5].group_accounts, found[5].group_balance) == (1, 11)
    assert (found[3600].group_accounts, found[3600].group_balance) == (1, None)
    assert (found[3999].group_accounts, found[3999].group_balance, found[3999].group_contacts) == (0, None, 1)


def test_call_list_and_accounts_without_number(spark):
    tables, cfg = Tables(spark, sf_dir("odd")), ReportConfig()
    out = tempfile.mkdtemp(prefix="call-list-", dir="/tmp")
    rows = write_call_list(spark, tables, cfg, out).collect()
    order = [(r.new_load != "Yes", r.days_last_called is not None, -(r.days_last_called or 0), r.outstanding_balance is None, -(r.outstanding_balance or 0)) for r in rows]
    assert rows and order == sorted(order)
    aside = {r.account_id for r in spark.read.parquet(f"{out}/no_number").collect()}
    listed = {r.account_id for r in rows}
    assert aside and not aside & listed
    assert aside | listed == {r.account_id for r in accounts_to_call(tables, cfg).collect()}


def test_one_placement_holds_an_account(spark):
    """Overlaps, open ends, ties on the start, borders, and placements that never started."""
    day = lambda n: datetime(2026, 1, n)
    placements = [
        (1, 10, "A", day(1), day(10)), (1, 11, "B", day(5), None), (1, 12, "C", day(5), day(7)), (1, 13, "Z", None, None),
        (2, 20, None, day(1), None), (3, 30, "D", day(4), day(4)),
    ]
    schema = "account_id long, assignment_id long, agency_name string, started_at timestamp_ntz, ended_at timestamp_ntz"
    events = [(1, 1, day(4)), (2, 1, day(5)), (3, 1, day(7)), (4, 1, day(20)), (5, 2, day(3)), (6, 3, day(4)), (7, 9, day(4)), (8, 2, datetime(2025, 1, 1))]
    found = holder_at(spark.createDataFrame(events, "transaction_id long, account_id long, at timestamp_ntz"), spark.createDataFrame(placements, schema), "at")
    assert {r.transaction_id: r.agency_name for r in found.collect()} == {1: "A", 2: "C", 3: "B", 4: "B", 5: None, 6: None, 7: None, 8: None}


def test_money_fills_instalments_in_order(spark):
    posted = [(1, datetime(2026, 2, 10)), (2, datetime(2026, 3, 31, 20)), (3, datetime(2026, 8, 1)), (4, None)]
    tables = Tables.of(
        spark,
        payment_plan=table(spark, "payment_plan", [(7, datetime(2026, 1, 30, 20), 24, Decimal(10))], ["plan_id", "created_at", "installment_count", "regular_amount"]),
        payment_allocation=table(spark, "payment_allocation", [(t, 7, Decimal(a)) for t, a in ((1, 4), (1, 3), (2, 18), (3, 100), (4, 100), (2, -5))], ["transaction_id", "plan_id", "allocated_amount"]),
        payment_transaction=table(spark, "payment_transaction", [(t, at, "Payment ") for t, at in posted], ["transaction_id", "posted_at", "transaction_type"]),
    )
    found = [tuple(r)[1:] for r in plan_arrears(tables, ReportConfig()).orderBy("installment_no").collect()]
    settled = date(2026, 4, 1)
    assert found == [
        (1, date(2026, 2, 28), 10, 10, settled, 32), (2, date(2026, 3, 31), 10, 10, settled, 1), (3, date(2026, 4, 30), 10, 5, None, 63),
        (4, date(2026, 5, 31), 10, 0, None, 32), (5, date(2026, 6, 30), 10, 0, None, 2),
    ]


def test_agent_calls_are_written_as_files_in_order(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="agent-calls-", dir="/tmp"), "calls")
    rows = write_agent_calls(spark, Tables(spark, sf_dir("sf0.01")), ReportConfig(), out).collect()
    days = []
    for name in sorted(glob(f"{out}/part-*.csv")):
        with open(name, newline="") as file:
            days += [r["call_made_date"] for r in csv.DictReader(file)]
    assert days and days == sorted(days) and days == [r.call_made_date.isoformat() for r in rows]


def test_reports_of_one_run_share_results(spark):
    built = []
    tables = Tables.of(spark).sharing()

    def use():
        tables.shared("rows", lambda: built.append(1) or spark.range(5)).count()

    threads = [Thread(target=use) for _ in range(4)]
    [t.start() for t in threads], [t.join() for t in threads]
    assert built == [1] and tables.shared("rows", None).count() == 5
    assert Tables.of(spark).shared("rows", lambda: "planned") == "planned"
