"""What was really collected: per agency, per age of the debt, per plan, and as first reported against now.

All reports credit a payment to the accounts of its earliest allocations, each account once.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwell.functions.dates import date_lit, in_utc_range, local_date, month_start
from dunwell.functions.text import fold
from dunwell.operators.history import current_rows, latest_version
from dunwell.operators.payments import credited_accounts, payments_only
from dunwell.plans.accounts import month_end_instants

MONEY_SUM = "decimal(29,4)"


def _money(total) -> F.Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY_SUM)


def credited_payments(tables) -> DataFrame:
    """transaction_id, posted_at, amount, account_id: every payment with a posting time, once per credited account."""
    pays = payments_only(tables.payment_transaction).where(F.col("posted_at").isNotNull()).select("transaction_id", "posted_at", "amount")
    return tables.shared("credited_payments", lambda: credited_accounts(pays, tables.payment_allocation))


def holder_at(events: DataFrame, placements: DataFrame, at: str) -> DataFrame:
    """The events with the agency_name of the placement that holds their account at the time ``at``, or null.

    ``events`` are unique in transaction_id and account_id. A placement holds its account from started_at until just
    before ended_at, for ever if that is null. Of several, the one that started last wins, then the largest assignment_id.
    """
    spans = placements.where(F.col("started_at").isNotNull()).select(
        F.col("account_id").alias("_held"), "assignment_id", "agency_name", "started_at", "ended_at"
    )
    when = F.col(at)
    holds = (F.col("account_id") == F.col("_held")) & (F.col("started_at") <= when) & (F.col("ended_at").isNull() | (F.col("ended_at") > when))
    best = F.max(F.when(F.col("_held").isNotNull(), F.struct("started_at", "assignment_id", "agency_name")))
    held = events.join(spans, holds, "left").groupBy(*events.columns).agg(best.alias("_best"))
    return held.select(*events.columns, F.col("_best.agency_name").alias("agency_name"))


def agency_collections(tables, cfg) -> DataFrame:
    """Payments per month and agency that held the account when the payment was posted; the rest counts for the house."""
    placements = latest_version(tables.agency_assignment, "assignment_id", ["account_id", "agency_name", "started_at", "ended_at"])
    held = holder_at(credited_payments(tables), placements, "posted_at")
    agency = F.coalesce("agency_name", F.lit(cfg.house_label))
    month = month_start(local_date("posted_at", cfg.utc_offset_hours))
    return held.groupBy(fold(agency).alias("_agency"), month.alias("posting_month")).agg(
        F.min(agency).alias("agency"),
        F.count("*").alias("payments"),
        F.countDistinct("account_id").alias("accounts"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
    ).select("agency", "posting_month", "payments", "accounts", "amount")


def _months(later, earlier) -> F.Column:
    """Whole calendar months from one date's month to another's."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def recovery_by_vintage(tables, cfg) -> DataFrame:
    """Cumulative collections per portfolio and load month, for each month since loading up to the last full month.

    A month without payments has a row of its own, and accounts that never paid count in the debt.
    """
    return tables.shared("recovery_by_vintage", lambda: _recovery_curves(tables, cfg))


def _recovery_curves(tables, cfg) -> DataFrame:
    last = (cfg.today.replace(day=1) - timedelta(days=1)).replace(day=1)
    accounts = latest_version(current_rows(tables.account), "account_id", ["portfolio_id", "batch_id", "debt_amount"])
    loaded = tables.batch.where(F.col("created_at").isNotNull()).select("batch_id", month_start("created_at").alias("load_month"))
    accounts = accounts.join(loaded, "batch_id").where(F.col("load_month") <= date_lit(last))
    group = ["portfolio_id", "load_month"]
    ages = F.explode(F.sequence(F.lit(0), _months(date_lit(last), F.col("load_month")))).alias("months_on_book")
    books = accounts.groupBy(*group).agg(F.count("*").alias("accounts"), F.sum("debt_amount").cast(MONEY_SUM).alias("debt_amount"))
    # The curve's rows and the payments are added up together, which also keeps portfolios without an id as a group.
    books = books.select(*group, ages, "accounts", "debt_amount", F.lit(None).cast(MONEY_SUM).alias("amount"))
    paid = credited_payments(tables).select("account_id", "amount", month_start(local_date("posted_at", cfg.utc_offset_hours)).alias("month"))
    paid = paid.join(accounts.select("account_id", *group), "account_id").withColumn("months_on_book", _months(F.col("month"), F.col("load_month")))
    paid = paid.where((F.col("months_on_book") >= 0) & (F.col("month") <= date_lit(last))).groupBy(*group, "months_on_book").agg(F.sum("amount").cast(MONEY_SUM).alias("amount"))
    curve = books.unionByName(paid, allowMissingColumns=True).groupBy(*group, "months_on_book").agg(
        F.max("accounts").alias("accounts"), F.max("debt_amount").alias("debt_amount"), _money(F.sum("amount")).alias("collected")
    )
    so_far = Window.partitionBy(*group).orderBy("months_on_book")
    curve = curve.withColumn("cumulative", F.sum("collected").over(so_far).cast(MONEY_SUM))
    rate = F.when(F.col("debt_amount") != 0, F.col("cumulative").cast("double") / F.col("debt_amount").cast("double"))
    return curve.withColumn("recovery_rate", rate)


def remaining_collections(tables, cfg) -> DataFrame:
    """Expected collections per portfolio and coming month: each load follows the average recovery curve of the older ones.

    A load as old as the oldest one is expected to bring in nothing more.
    """
    curve = recovery_by_vintage(tables, cfg)
    debt, collected = (F.coalesce(F.sum(c), F.lit(0)).cast("double") for c in ("debt_amount", "collected"))
    rates = curve.groupBy("months_on_book").agg(F.when(debt != 0, collected / debt).otherwise(0.0).alias("rate"))
    books = curve.where("months_on_book = 0").select("portfolio_id", "load_month", F.coalesce("debt_amount", F.lit(0)).cast("double").alias("debt"))
    # Both sides are bounded by the calendar: loads per portfolio and months on the curve.
    age = _months(date_lit(cfg.today), F.col("load_month"))
    coming = books.join(rates, F.col("months_on_book") >= age)
    month = F.add_months("load_month", F.col("months_on_book"))
    coming = coming.groupBy("portfolio_id", month.alias("month")).agg(F.sum(F.col("debt") * F.col("rate")).alias("expected"))
    later = Window.partitionBy("portfolio_id").orderBy(F.desc("month"))
    return coming.withColumn("remaining", F.sum("expected").over(later))


def month_end_restatement(tables, cfg) -> DataFrame:
    """Per month and portfolio: the month's credited payments as known at the month end against those known now.

    What was known then are the rows loaded by that instant, also when choosing a payment's earliest allocations. The
    account's portfolio is the one of its version valid at the month end.
    """
    instants, shift = month_end_instants(cfg.trend_first_month, cfg.trend_months), timedelta(hours=cfg.utc_offset_hours)
    start = datetime.combine(cfg.trend_first_month, time())
    pays = payments_only(tables.payment_transaction.where(in_utc_range("posted_at", start - shift, instants[-1] + timedelta(seconds=1) - shift)))
    month = month_start(local_date("posted_at", cfg.utc_offset_hours))
    pays = pays.select("transaction_id", "amount", month.alias("month"), F.col("effective_start").alias("_paid_known"))
    pays = pays.withColumn("_at", F.last_day("month").cast("timestamp_ntz") + F.expr("INTERVAL '23:59:59' HOUR TO SECOND"))
    booked = tables.payment_allocation.where(F.col("created_at").isNotNull()).select(
        "transaction_id", "account_id", F.col("created_at").alias("_booked"), F.col("effective_start").alias("_share_known")
    )
    then = (F.col("_paid_known") <= F.col("_at")) & (F.col("_share_known") <= F.col("_at"))
    payment = Window.partitionBy("transaction_id")
    rows = pays.join(booked, "transaction_id").withColumn("_now", F.min("_booked").over(payment))
    rows = rows.withColumn("_then", F.min(F.when(then, F.col("_booked"))).over(payment)).where(F.col("account_id").isNotNull())
    is_current, was_reported = F.col("_booked") == F.col("_now"), F.coalesce(then & (F.col("_booked") == F.col("_then")), F.lit(False))
    pairs = rows.groupBy("transaction_id", "account_id", "amount", "month", "_at").agg(
        F.max(is_current).alias("_current"), F.max(was_reported).alias("_reported")
    ).where("_current or _reported")

    versions = tables.account.select(F.col("account_id").alias("_account"), "portfolio_id", "effective_start", "effective_end")
    valid = (F.col("effective_start") <= F.col("_at")) & (F.col("effective_end").isNull() | (F.col("effective_end") > F.col("_at")))
    placed = pairs.join(versions, (F.col("account_id") == F.col("_account")) & valid).groupBy(*pairs.columns).agg(
        F.max(F.struct("effective_start", "portfolio_id"))["portfolio_id"].alias("portfolio_id")
    )
    count = lambda flag: F.count(F.when(flag, F.lit(1)))
    current, reported = F.col("_current"), F.col("_reported")
    return placed.groupBy("month", "portfolio_id").agg(
        count(reported).alias("reported_payments"),
        count(current).alias("current_payments"),
        _money(F.sum(F.when(reported, F.col("amount")))).alias("reported_amount"),
        _money(F.sum(F.when(current, F.col("amount")))).alias("current_amount"),
        count(current & ~reported).alias("added"),
        count(reported & ~current).alias("removed"),
    )


def plan_arrears(tables, cfg) -> DataFrame:
    """Every instalment due by today: how much of it is paid, when it was settled, and how many days late.

    The money received for a plan fills its instalments in order. Each posting day says which instalments it completes,
    so payments meet instalments by number and no plan's payments are paired with all its instalments.
    """
    today, off = date_lit(cfg.today), cfg.utc_offset_hours
    amount = F.when(F.col("installment_count") == 1, F.col("single_amount")).otherwise(F.col("regular_amount"))
    opened = local_date("created_at", off)
    plans = tables.payment_plan.where(F.col("created_at").isNotNull() & (F.col("installment_count") >= 1)).select(
        "plan_id", opened.alias("_opened"), amount.alias("amount"), F.least("installment_count", _months(today, opened)).alias("_most")
    ).where((F.col("amount") > 0) & (F.col("_most") >= 1))
    due = plans.withColumn("installment_no", F.explode(F.sequence(F.lit(1), F.col("_most"))))
    due = due.withColumn("due_date", F.add_months("_opened", F.col("installment_no"))).where(F.col("due_date") <= today)

    posted = payments_only(tables.payment_transaction).select("transaction_id", local_date("posted_at", off).alias("_day")).where(F.col("_day") <= today)
    shares = tables.payment_allocation.where((F.col("allocated_amount") > 0) & F.col("plan_id").isNotNull()).select("transaction_id", "plan_id", "allocated_amount")
    money = shares.join(posted, "transaction_id").groupBy("plan_id", "_day").agg(F.sum("allocated_amount").cast(MONEY_SUM).alias("_money"))
    so_far = F.sum("_money").over(Window.partitionBy("plan_id").orderBy("_day")).cast(MONEY_SUM)
    money = money.withColumn("_after", so_far).join(plans.select("plan_id", "amount", "_most"), "plan_id")
    full = lambda total: F.least(F.expr(f"({total}) div amount"), F.col("_most").cast("long"))
    money = money.withColumn("_before_full", full("_after - _money")).withColumn("_after_full", full("_after"))
    completed = money.where("_after_full > _before_full").select(
        "plan_id", F.col("_day").alias("settled_on"), F.explode(F.sequence((F.col("_before_full") + 1).cast("int"), F.col("_after_full").cast("int"))).alias("installment_no")
    )
    total = money.groupBy("plan_id").agg(F.max("_after").alias("_total"))
    rows = due.join(completed, ["plan_id", "installment_no"], "left").join(total, "plan_id", "left")
    left = F.coalesce("_total", F.lit(0)) - F.col("amount") * (F.col("installment_no") - 1)
    late = F.greatest(F.datediff(F.coalesce("settled_on", today), "due_date"), F.lit(0))
    return rows.select(
        "plan_id", "installment_no", "due_date", "amount",
        F.greatest(F.least(left, F.col("amount")), F.lit(0)).cast(MONEY_SUM).alias("paid"), "settled_on", late.cast("long").alias("days_late"),
    )
