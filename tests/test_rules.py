"""Hand-worked cases for the column rules: boundaries, NULLs, case and blanks."""

from datetime import date, datetime
from decimal import Decimal

from dunwell.config import ReportConfig
from dunwell.functions import dates, rules, text

CFG = ReportConfig()


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_fold_and_flags(spark):
    rows = [("Yes",), ("YES  ",), (" yes",), (None,), ("No",)]
    assert one(spark, text.flag_is("f", "yes"), rows, "f string") == [True, True, False, None, False]
    assert one(spark, text.flag_not("f", "yes"), rows, "f string") == [False, False, True, True, True]


def test_hour_bucket_two_digits_and_null(spark):
    rows = [(datetime(2026, 1, 1, 0, 5),), (datetime(2026, 1, 1, 9, 59),), (datetime(2026, 1, 1, 23, 0),), (None,)]
    got = one(spark, dates.hour_bucket("t"), rows, "t timestamp_ntz")
    assert got == ["00:00 to 01:00", "09:00 to 10:00", "23:00 to 24:00", "23:00 to 24:00"]


def test_week_of_month(spark):
    rows = [(date(2026, 1, d),) for d in (1, 7, 8, 14, 15, 21, 22, 31)] + [(None,)]
    got = one(spark, dates.week_of_month("d"), rows, "d date")
    assert got == ["Week 1", "Week 1", "Week 2", "Week 2", "Week 3", "Week 3", "Week 4", "Week 4", "Week 4"]


def test_seconds_crossed_counts_boundaries_not_elapsed_time(spark):
    rows = [
        (datetime(2026, 1, 1, 0, 0, 0, 900000), datetime(2026, 1, 1, 0, 0, 1, 100000)),  # 0.2 s, one boundary
        (datetime(2026, 1, 1, 0, 0, 0, 100000), datetime(2026, 1, 1, 0, 0, 0, 900000)),  # 0.8 s, none
        (datetime(2026, 1, 1, 0, 0, 5), datetime(2026, 1, 1, 0, 0, 2)),  # disconnect before connect
        (datetime(2026, 1, 1, 0, 0, 5), None),
    ]
    got = one(spark, dates.seconds_crossed("a", "b"), rows, "a timestamp_ntz, b timestamp_ntz")
    assert got == [1, 0, -3, None]


def test_local_period_bounds_on_stored_time(spark):
    rows = [
        (datetime(2025, 12, 31, 15, 59, 59),),  # local 2025-12-31 23:59:59: out
        (datetime(2025, 12, 31, 16, 0, 0),),  # local 2026-01-01 00:00: in
        (datetime(2026, 1, 31, 15, 59, 59),),  # local 2026-01-31 23:59:59: in
        (datetime(2026, 1, 31, 16, 0, 0),),  # local 2026-02-01: out
    ]
    assert one(spark, dates.in_local_period("t", CFG), rows, "t timestamp_ntz") == [False, True, True, False]


def test_recency_ladder_boundaries(spark):
    today = CFG.today
    rows = [
        (date(1900, 1, 1), "Closed"),
        (date(2026, 6, 1), "closed  "),
        (today, None),
        (date(2026, 6, 25), "New"),  # 7 days
        (date(2026, 6, 24), "New"),  # 8 days
        (date(2026, 6, 2), "New"),  # 30 days
        (date(2026, 6, 1), "New"),  # 31 days
        (date(2026, 3, 4), "New"),  # 120 days
        (date(2026, 3, 3), "New"),  # 121 days
        (date(2026, 7, 3), "New"),  # future: unknown
        (None, "New"),
    ]
    got = one(spark, rules.recency_bucket("d", "s", CFG), rows, "d date, s string")
    assert got == [
        "08. No Agent Activity", "10. Closed", "00. Less Than 1 Week", "00. Less Than 1 Week",
        "01. 1 Week to 2 Weeks", "03. 3 Weeks to 1 Months", "04. 1 Month to 2 Months",
        "06. 3 Monhts to 4 Months", "07. More than 4 Months", "09. Unknown", "09. Unknown",
    ]


def test_last_action_prefers_call_on_ties_and_sentinel_beats_missing(spark):
    rows = [
        (date(2026, 1, 5), date(2026, 1, 5)),
        (date(2026, 1, 4), date(2026, 1, 5)),
        (date(1900, 1, 1), None),
        (None, date(2026, 1, 1)),
        (None, None),
    ]
    got = one(spark, rules.last_action_date("c", "p"), rows, "c date, p date")
    assert got == [date(2026, 1, 5), date(2026, 1, 5), date(1900, 1, 1), date(2026, 1, 1), None]


def test_caller_type(spark):
    rows = [("System Admin ",), ("SSIS loader",), ("Queue #3",), ("Jane Agent",), (None,)]
    assert one(spark, rules.caller_type("o", CFG), rows, "o string") == ["Dialler", "Dialler", "Dialler", "Agent", "Agent"]


def test_settled_and_payment_type(spark):
    schema = "b decimal(19,4), a decimal(19,4)"
    rows = [
        (Decimal("0"), Decimal("10")),  # nothing outstanding
        (Decimal("100"), Decimal("-5")),  # non-positive payment: ratio 0
        (Decimal("149.99"), Decimal("100")),  # under 1.5x
        (Decimal("150"), Decimal("100")),  # exactly 1.5x: not under
        (None, Decimal("100")),
        (Decimal("100"), None),
    ]
    assert one(spark, rules.settled_flag("b", "a", CFG), rows, schema) == ["Yes", "Yes", "Yes", "No", "No", "No"]

    schema = "pid long, n int, part string, debt decimal(19,4), amt decimal(19,4)"
    rows = [
        (1, 6, None, None, None),
        (1, 1, " NO ", None, None),  # leading blank: not 'no'
        (1, 1, "No", None, None),
        (1, 1, None, None, None),
        (1, None, "no", None, None),
        (None, None, None, Decimal("140"), Decimal("100")),
        (None, None, None, Decimal("150"), Decimal("100")),
        (None, None, None, None, Decimal("0")),
        (None, None, None, None, Decimal("5")),
    ]
    got = one(spark, rules.payment_type("pid", "n", "part", "debt", "amt", CFG), rows, schema)
    assert got == [
        "Installments", None, "Full Settlement", "One Off Payment", None, "Full Settlement", "Installments",
        "Full Settlement", "Installments",
    ]


def test_agency_outcome_ladder(spark):
    schema = "total decimal(29,4), stage string, unit string, agency string"
    rows = [
        (Decimal("0"), "Closed", "In House", "HOUSE"),
        (Decimal("5"), "closed ", "In House", "HOUSE"),
        (Decimal("5"), "Closed", "Outsource", "Agency A"),
        (None, "Closed", "Outsource", "Agency A"),
        (Decimal("0"), "New", "In House", "HOUSE"),
        (Decimal("0"), "Outsourcing", "Outsource", "HOUSE"),
        (Decimal("0"), "New", "Outsource", "Agency A"),
    ]
    got = one(spark, rules.agency_outcome("total", "stage", "unit", "agency", CFG), rows, schema)
    assert got == ["INACTIVE", "SETTLED IN HOUSE", "SETTLED OUTSOURCE", "Agency A", "HOUSE", "RESTING", "Agency A"]


def test_max_folded_ignores_case_and_blanks(spark):
    df = spark.createDataFrame([(1, "alpha"), (1, "BETA "), (1, "beta"), (1, None), (2, None)], "k int, v string")
    got = dict(df.groupBy("k").agg(text.max_folded("v").alias("m")).collect())
    assert got[1].rstrip().lower() == "beta" and got[2] is None


def test_previous_business_day_skips_weekends(spark):
    cases = [
        (datetime(2024, 2, 2, 18), date(2024, 2, 2)),
        (datetime(2024, 2, 3, 18), date(2024, 2, 2)),
        (datetime(2024, 2, 4, 18), date(2024, 2, 2)),
        (datetime(2024, 2, 5, 18), date(2024, 2, 5)),
        (datetime(2024, 2, 5, 15, 59, 59), date(2024, 2, 2)),
        (datetime(2024, 2, 5, 16, 0, 0), date(2024, 2, 5)),
    ]
    df = spark.range(1)
    got = [df.select(dates.previous_business_day(now, 8)).collect()[0][0] for now, _ in cases]
    assert got == [d for _, d in cases]


def test_payment_owner_and_plan_channel(spark):
    schema = "pid long, owner string, agency string, started timestamp_ntz, stage string"
    t = datetime(2025, 1, 1)
    rows = [
        (1, "Agent B", None, None, None),
        (1, "pool #", None, None, None),
        (1, None, None, None, None),
        (None, "Agent B", "Agency North", t, "New"),
        (None, None, None, None, "Outsourcing"),
        (None, None, "Agency North", None, "Closed"),
    ]
    got = one(spark, rules.payment_owner("pid", "owner", "agency", "started", "stage", CFG), rows, schema)
    assert got == ["Agent B", "TL - HOUSE", "TL - HOUSE", "TL - Agency North", "TL - RESTING", "TL - HOUSE"]
    rows = [(1, 1), (0, 1), (None, None), (0, 0)]
    got = one(spark, rules.plan_channel("p", "g"), rows, "p int, g int")
    assert got == ["Payment Portal", "Payment Gateway", " Tele Calling", " Tele Calling"]


def test_business_line_and_work_unit(spark):
    rows = [("X svc", "No"), ("Card Book", "yes "), ("Card Book", None), (None, None)]
    assert one(spark, rules.business_line("n", "s"), rows, "n string, s string") == [
        "Debt Servicing", "Debt Servicing", "Debt Purchase", "Debt Purchase",
    ]
    rows = [(1,), (0,), (2,), (None,)]
    assert one(spark, rules.work_unit("o"), rows, "o int") == ["Outsource", "In House", "In House", "In House"]
