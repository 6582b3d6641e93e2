"""The account breakdown on small hand-made tables: ties, neglect flags, resting accounts, new loads.

All names, numbers and times below are made up for the test.
"""

from datetime import datetime
from decimal import Decimal

from dunwell.config import ReportConfig
from dunwell.plans.accounts import account_breakdown
from dunwell.sources.schemas import SCHEMAS
from dunwell.sources.tables import Tables

CFG = ReportConfig()
LOAD = datetime(2025, 1, 1)


def frame(spark, name, *rows):
    fields = [f.name for f in SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def account(i, stage, batch=10, outsourcing=0):
    return dict(
        account_id=i, portfolio_id=1, portfolio_name="Card Book", batch_id=batch, account_number=f"N{i}",
        debt_amount=Decimal("100"), principal=Decimal("80"), outstanding_balance=Decimal("50"), stage=stage,
        outsourcing=outsourcing, effective_start=LOAD,
    )


def test_breakdown_cases(spark):
    t_last = datetime(2026, 6, 30, 1, 0)
    tables = Tables.of(
        spark,
        portfolio=frame(spark, "portfolio", dict(portfolio_id=1, base_name="Card Book", effective_start=LOAD)),
        batch=frame(
            spark, "batch",
            dict(batch_id=10, created_at=datetime(2026, 6, 30, 3), effective_start=LOAD),
            dict(batch_id=11, created_at=None, effective_start=LOAD),
        ),
        account=frame(
            spark, "account",
            account(1, "New"), account(2, "Closed"), account(3, "Outsourcing", outsourcing=1), account(4, "New", batch=11),
            account(5, "New", batch=None),
        ),
        phone_call=frame(
            spark, "phone_call",
            dict(call_id=1, account_id=1, created_at=t_last, owner="Agent A", outcome="answered", disposition="Refused", effective_start=t_last),
            dict(call_id=2, account_id=1, created_at=t_last, owner="agent a ", outcome="Busy", disposition="callback", effective_start=t_last),
            dict(call_id=3, account_id=1, created_at=t_last, owner="Agent B", outcome=None, disposition=None, effective_start=t_last),
            dict(call_id=4, account_id=1, created_at=datetime(2026, 6, 1), owner="Agent C", outcome="Zzz", effective_start=t_last),
        ),
        payment_plan=frame(spark, "payment_plan", dict(plan_id=1, account_id=9, effective_start=LOAD)),
        agency_assignment=frame(
            spark, "agency_assignment",
            dict(assignment_id=1, account_id=3, agency_name="Old Agency", status="In Progress",
                 started_at=datetime(2025, 1, 1), effective_start=LOAD),
            dict(assignment_id=2, account_id=3, agency_name="New Agency", status="Completed",
                 started_at=datetime(2025, 6, 1), ended_at=datetime(2025, 9, 1), effective_start=LOAD),
        ),
    )
    rows = account_breakdown(tables, CFG).collect()
    by = {}
    for r in rows:
        by.setdefault(r.account_id, []).append(r)

    # Account 5 has no batch: not in the breakdown.
    assert set(by) == {1, 2, 3, 4}

    # Two owners tied at the latest time give two rows; outcome and disposition are separate maxima ignoring case.
    a1 = sorted(by[1], key=lambda r: r.last_called_by.lower())
    assert [r.last_called_by.rstrip().lower() for r in a1] == ["agent a", "agent b"]
    assert (a1[0].last_call_outcome, a1[0].last_call_disposition) == ("Busy", "Refused")
    assert (a1[1].last_call_outcome, a1[1].last_call_disposition) == ("", "")
    assert a1[0].last_call_date == datetime(2026, 6, 30, 9, 0)
    assert a1[0].days_last_called == 2 and a1[0].not_called_3_days == "No"
    assert a1[0].new_load_not_called == "No"

    # Closed, never called: 0 days since action, yet every neglect flag is raised.
    (a2,) = by[2]
    assert a2.days_last_actioned == 0 and a2.last_action_date_bucket == "10. Closed"
    assert (a2.not_called_3_days, a2.not_actioned_3_days, a2.not_actioned_30_days) == ("Yes", "Yes", "Yes")
    assert a2.new_load_not_called == "Yes" and a2.call_type is None and a2.last_called_by == ""

    # The newer placement ended, hiding the older one still in progress: resting.
    (a3,) = by[3]
    assert (a3.agency, a3.agency_country_specific, a3.unit) == ("RESTING", "TL - RESTING", "Outsource")

    # A batch with no creation time is not a new load; an open account never called is Unknown.
    (a4,) = by[4]
    assert a4.new_load_not_called == "No" and a4.last_action_date_bucket == "09. Unknown"
    assert a4.days_last_actioned == 999 and a4.agency == "HOUSE"
