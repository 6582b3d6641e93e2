"""Account reports: ageing, neglect, book size, stage history and the account breakdown.

Every report starts from the current account versions of live portfolios
(``live_current_accounts``) and adds per-account facts computed by partial
aggregates: the latest call and the latest plan. The aggregates are keyed by
account id and reduced map-side, so the account holding a tenth of all calls
costs one row per task before the shuffle.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunwell.functions.dates import date_lit, local_date, local_ts, ntz, previous_business_day
from dunwell.functions.rules import (
    agency_label,
    days_or_never,
    days_since_action,
    days_to,
    last_action_date,
    recency_bucket,
    with_country_code,
    work_unit,
    yes_no,
)
from dunwell.functions.text import col, fold
from dunwell.operators.calls import last_call, latest_call_time, live_current_accounts, plan_rollup
from dunwell.operators.history import as_of, current_rows, holding_assignments

ACCOUNT_COLUMNS = [
    "account_id", "portfolio_id", "portfolio_name", "batch_id", "contact_id", "account_number", "card_number",
    "customer_name", "seller", "debt_amount", "principal", "outstanding_balance", "outstanding_amount",
    "outstanding_principal", "stage", "written_off_at", "outsourcing", "effective_start", "effective_end",
]

ASSIGNMENT_COLUMNS = [
    "assignment_id", "account_id", "agency_name", "status", "started_at", "ended_at", "effective_start", "effective_end",
]


def latest_plan_time(plans: DataFrame) -> DataFrame:
    """account_id -> time of its latest plan, over all plans whatever their status."""
    return plans.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.max("created_at").alias("last_plan_at")
    )


def actioned_accounts(tables, cfg, columns: list[str]) -> DataFrame:
    """Live current accounts with the local dates of their latest call and plan and the last-action fields."""
    accounts = live_current_accounts(tables, ["stage", *columns])
    off = cfg.utc_offset_hours
    calls = tables.shared("latest_calls", lambda: latest_call_time(tables.phone_call))
    plans = latest_plan_time(tables.payment_plan)
    base = accounts.join(calls, "account_id", "left").join(plans, "account_id", "left")
    base = base.withColumn("_call_date", local_date("last_call_at", off)).withColumn(
        "_plan_date", local_date("last_plan_at", off)
    )
    action = last_action_date("_call_date", "_plan_date")
    return base.withColumn("last_action_date", action).withColumn(
        "days_last_actioned", days_since_action("last_action_date", "stage", cfg)
    ).withColumn("last_action_date_bucket", recency_bucket("last_action_date", "stage", cfg))


def account_ageing(tables, cfg) -> DataFrame:
    """Days since each live account was last called or given a plan, and its ageing bucket, as of cfg.today."""
    return actioned_accounts(tables, cfg, []).select(
        "account_id", "stage", "last_action_date", "days_last_actioned", "last_action_date_bucket"
    )


def ageing_bucket_counts(tables, cfg) -> DataFrame:
    """Live accounts per folded portfolio display name and last-action ageing bucket."""
    base = actioned_accounts(tables, cfg, [])
    return base.groupBy(fold("display_name").alias("_name"), "last_action_date_bucket").agg(
        F.min("display_name").alias("portfolio"), F.count("*").alias("accounts")
    ).select("portfolio", "last_action_date_bucket", "accounts")


def is_new_load(load_date, action_date, cfg) -> Column:
    """Loaded on or after cfg.today - new_load_days with no action yet; a missing load date is not new."""
    threshold = date_lit(cfg.today - timedelta(days=cfg.new_load_days))
    return F.coalesce(F.to_date(col(load_date)) >= threshold, F.lit(False)) & col(action_date).isNull()


def with_load_dates(accounts: DataFrame, tables, how: str = "left") -> DataFrame:
    """The accounts with the time their batch was created, as batch_created_at."""
    return accounts.join(tables.batch.select("batch_id", F.col("created_at").alias("batch_created_at")), "batch_id", how)


def neglect_counts(tables, cfg) -> DataFrame:
    """Per live portfolio: accounts not called or not actioned recently, and new loads still untouched."""
    base = with_load_dates(actioned_accounts(tables, cfg, ["batch_id"]), tables)
    called_days = days_or_never("_call_date", cfg)
    acted = F.col("days_last_actioned")
    new_load = is_new_load("batch_created_at", "last_action_date", cfg)
    return base.groupBy(fold("display_name").alias("_name")).agg(
        F.min("display_name").alias("portfolio"),
        F.count("*").alias("accounts"),
        F.sum((called_days > cfg.idle_short_days).cast("long")).alias("not_called_3_days"),
        F.sum((acted > cfg.idle_short_days).cast("long")).alias("not_actioned_3_days"),
        F.sum((acted > cfg.idle_long_days).cast("long")).alias("not_actioned_30_days"),
        F.sum(new_load.cast("long")).alias("new_load_not_called"),
    ).drop("_name")


def call_recency(tables, cfg) -> DataFrame:
    """Per live account: last call in local time, its time of day, days since and the ageing bucket of that call."""
    accounts = live_current_accounts(tables, ["stage"])
    base = accounts.join(tables.shared("latest_calls", lambda: latest_call_time(tables.phone_call)), "account_id", "left")
    local = local_ts("last_call_at", cfg.utc_offset_hours)
    return base.select(
        "account_id",
        "stage",
        local.alias("last_call_date"),
        F.date_format(local, "HH:mm:ss.SSS").alias("call_time"),
        days_to(local, cfg.today).alias("days_last_called"),
        recency_bucket(local, "stage", cfg).alias("last_called_date_bucket"),
    )


def portfolio_balance_summary(tables, cfg) -> DataFrame:
    """Current book per folded display name, business line and work unit: accounts, debt and outstanding balance."""
    accounts = live_current_accounts(tables, ["debt_amount", "outstanding_balance", "outsourcing"])
    return accounts.groupBy(
        fold("display_name").alias("_name"), "business", work_unit("outsourcing").alias("unit")
    ).agg(
        F.min("display_name").alias("portfolio"),
        F.count("*").alias("accounts"),
        F.sum("debt_amount").alias("debt_amount"),
        F.sum("outstanding_balance").alias("outstanding_balance"),
    ).select("portfolio", "business", "unit", "accounts", "debt_amount", "outstanding_balance")


def previous_version_stage(account: DataFrame) -> DataFrame:
    """Each account version with its folded stage and its predecessor's (by effective_start).

    A single window over an account's versions would put an account with a
    large share of all versions in one task. The predecessor is found in two
    levels instead: a window per (account, day of effective_start) gives it
    within the day, and for a day's first version it is the last version of
    the account's previous day with versions, found by a window over one
    summary row per (account, day), whose size is bounded by the calendar.
    ``has_prev`` tells a first version apart from one whose predecessor has a
    NULL stage.
    """
    versions = account.select(
        "account_id", "effective_start", fold("stage").alias("to_stage"), F.to_date("effective_start").alias("_day")
    )
    prev = F.struct(F.lit(True).alias("has"), F.col("to_stage").alias("stage"))
    in_day = versions.withColumn(
        "_prev_in_day", F.lag(prev).over(Window.partitionBy("account_id", "_day").orderBy("effective_start"))
    )
    day_last = versions.groupBy("account_id", "_day").agg(
        F.max(F.struct("effective_start", prev.alias("p"))).alias("_last")
    )
    day_prev = day_last.select(
        "account_id", "_day", F.lag("_last.p").over(Window.partitionBy("account_id").orderBy("_day")).alias("_prev_day")
    )
    joined = in_day.join(day_prev, ["account_id", "_day"], "left")
    p = F.coalesce("_prev_in_day", "_prev_day")
    return joined.select(
        "account_id", "effective_start", "to_stage",
        p["stage"].alias("from_stage"), F.coalesce(p["has"], F.lit(False)).alias("has_prev"),
    )


def stage_transitions(tables, cfg) -> DataFrame:
    """Version-to-version stage changes per local month of the new version (NULL differs from any text)."""
    versions = previous_version_stage(tables.account)
    changed = versions.where(F.col("has_prev") & ~F.col("from_stage").eqNullSafe(F.col("to_stage")))
    month = F.trunc(local_date("effective_start", cfg.utc_offset_hours), "month")
    return changed.groupBy(month.alias("month"), "from_stage", "to_stage").agg(
        F.count("*").alias("transitions"), F.countDistinct("account_id").alias("accounts")
    )


def month_end_instants(first_month: date, months: int) -> list[datetime]:
    """23:59:59 on the last day of each of ``months`` months starting at first_month."""
    out = []
    y, m = first_month.year, first_month.month
    for _ in range(months):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(datetime.combine(date(ny, nm, 1) - timedelta(days=1), time(23, 59, 59)))
        y, m = ny, nm
    return out


def month_end_stage_counts(tables, cfg) -> DataFrame:
    """Accounts and outstanding balance per stage at each of twelve month ends, from the account history.

    Each version lists the month-end instants it was valid at (a filter over a
    twelve-entry literal array) and is exploded once per instant: work grows
    with versions x instants, with no join against a calendar.
    """
    instants = F.array(*[ntz(t) for t in month_end_instants(cfg.trend_first_month, cfg.trend_months)])
    start, end = F.col("effective_start"), F.col("effective_end")
    valid = F.filter(instants, lambda t: (start <= t) & (end.isNull() | (end > t)))
    rows = tables.account.select(
        fold("stage").alias("stage"), "outstanding_balance", F.explode(valid).alias("_at")
    )
    return rows.groupBy(F.trunc(F.to_date("_at"), "month").alias("month"), "stage").agg(
        F.count("*").alias("accounts"), F.sum("outstanding_balance").alias("outstanding_balance")
    )


def accounts_as_of(tables, cfg) -> DataFrame:
    """The account version valid at the month-end instant for each account, all columns."""
    return as_of(tables.account, cfg.snapshot_instant).select(*ACCOUNT_COLUMNS)


def current_accounts(tables, cfg) -> DataFrame:
    """Account versions still open, all columns."""
    return current_rows(tables.account).select(*ACCOUNT_COLUMNS)


def current_agency(tables, cfg) -> DataFrame:
    """The placement currently working each account: newest current placement, if in progress and not ended."""
    held = holding_assignments(current_rows(tables.agency_assignment))
    return held.select("account_id", "assignment_id", "agency_name", "started_at")


def assignments_as_of(tables, cfg) -> DataFrame:
    """Assignment versions valid at the month-end instant, with ``holds`` marking the placement then working the account.

    The holders are found with the same latest-start rule as current_agency,
    applied to the versions valid at the instant, and marked by a join back
    on the version key (assignment_id, effective_start).
    """
    valid = as_of(tables.agency_assignment, cfg.snapshot_instant).select(*ASSIGNMENT_COLUMNS)
    holders = holding_assignments(valid).select("assignment_id", "effective_start", F.lit(True).alias("_holds")).distinct()
    return valid.join(holders, ["assignment_id", "effective_start"], "left").select(
        *ASSIGNMENT_COLUMNS, F.coalesce("_holds", F.lit(False)).alias("holds")
    )


def agency_placement_flow(tables, cfg) -> DataFrame:
    """Per folded agency and local month of placement: placements, accounts, later recalled, still open.

    One aggregate keyed by assignment_id takes each placement's latest
    version (the largest effective_start, as a struct maximum) and whether
    any version was recalled; the second aggregate groups placements by
    agency and month. Both are partial aggregates, so no placement's
    versions are gathered row by row.
    """
    a = tables.agency_assignment
    latest = F.max(
        F.struct(
            "effective_start", "agency_name", "started_at", "account_id", "ended_at", "effective_end",
            fold("status").alias("status"),
        )
    )
    per_placement = a.groupBy("assignment_id").agg(
        latest.alias("v"), F.max(fold("status") == "recalled").alias("recalled")
    ).select("assignment_id", "v.*", "recalled")
    placed = per_placement.where(F.col("started_at").isNotNull())
    is_open = F.col("effective_end").isNull() & F.col("ended_at").isNull() & (F.col("status") == "in progress")
    month = F.trunc(local_date("started_at", cfg.utc_offset_hours), "month")
    return placed.groupBy(fold("agency_name").alias("_agency"), month.alias("placement_month")).agg(
        F.min("agency_name").alias("agency"),
        F.count("*").alias("placements"),
        F.countDistinct("account_id").alias("accounts"),
        F.sum(F.coalesce("recalled", F.lit(False)).cast("long")).alias("recalled"),
        F.sum(F.coalesce(is_open, F.lit(False)).cast("long")).alias("open"),
    ).select("agency", "placement_month", "placements", "accounts", "recalled", "open")


def account_agency_label(tables, cfg) -> DataFrame:
    """Who works each current account today: its agency, RESTING, or the house team, with a country label."""
    accounts = current_rows(tables.account).select("account_id", "stage", "outsourcing")
    agency = current_agency(tables, cfg).select("account_id", "agency_name", "started_at")
    joined = accounts.join(agency, "account_id", "left")
    label = agency_label("agency_name", "started_at", "stage", cfg)
    return joined.select(
        "account_id",
        "stage",
        label.alias("agency"),
        with_country_code(label, cfg).alias("agency_country_specific"),
        work_unit("outsourcing").alias("unit"),
    )


def plan_rollup_report(tables, cfg) -> DataFrame:
    """Per account with a current version: roll-up over all its plans."""
    return plan_rollup(tables.payment_plan, current_rows(tables.account))


BREAKDOWN_COLUMNS = [
    "as_of_date", "account_id", "batch_id", "contact_id", "account_number", "card_number", "customer_name", "seller",
    "business", "base_portfolio", "reporting_portfolio", "gcv", "pv", "outstanding_balance", "outstanding_principal",
    "stage", "write_off_year", "write_off_month", "load_date", "last_call_date", "call_time", "days_last_called",
    "last_called_date_bucket", "last_called_by", "last_call_outcome", "last_call_disposition", "call_type",
    "last_pp_date", "days_last_pp", "last_pp_date_bucket", "commission_owner", "installment_amount", "plan_balance",
    "last_action_date", "country", "country_alpha2", "days_last_actioned", "last_action_date_bucket",
    "not_called_3_days", "not_actioned_3_days", "new_load_not_called", "not_actioned_30_days",
    "agency_country_specific", "agency", "unit", "debt_amount", "principal_value", "plan_status",
]


def account_breakdown(tables, cfg) -> DataFrame:
    """The daily account breakdown: one row per current account with a batch in a live portfolio.

    Balances, who works the account, its last call (ties by owner give
    several rows), plan roll-up, agency, ageing buckets and neglect flags as
    of cfg.today. The neglect flags count days without the closed-stage rule,
    so a closed account can be flagged. Whole-row duplicates are removed.
    """
    columns = [
        "batch_id", "contact_id", "account_number", "card_number", "customer_name", "seller", "debt_amount",
        "principal", "outstanding_balance", "outstanding_principal", "stage", "written_off_at", "outsourcing",
    ]
    accounts = with_load_dates(live_current_accounts(tables, columns), tables, "inner")
    calls = tables.shared("last_calls", lambda: last_call(tables.phone_call))
    plans = plan_rollup(tables.payment_plan, current_rows(tables.account).select("account_id"))
    agency = holding_assignments(current_rows(tables.agency_assignment)).select(
        "account_id", "agency_name", "started_at"
    )
    df = accounts.join(calls, "account_id", "left").join(plans, "account_id", "left").join(agency, "account_id", "left")
    off = cfg.utc_offset_hours
    call_local = local_ts("last_call_made_date", off)
    plan_local = local_ts("last_pp_date", off)
    action = last_action_date(F.to_date(call_local), F.to_date(plan_local))
    days_action = F.coalesce(days_to(action, cfg.today), F.lit(cfg.never_days).cast("long"))
    days_called = F.coalesce(days_to(call_local, cfg.today), F.lit(cfg.never_days).cast("long"))
    label = agency_label("agency_name", "started_at", "stage", cfg)
    out = df.select(
        previous_business_day(cfg.now_utc, off).alias("as_of_date"),
        "account_id", "batch_id", "contact_id", "account_number", "card_number", "customer_name", "seller",
        "business",
        F.col("base_name").alias("base_portfolio"),
        F.col("display_name").alias("reporting_portfolio"),
        F.col("debt_amount").alias("gcv"),
        F.col("principal").alias("pv"),
        "outstanding_balance", "outstanding_principal", "stage",
        F.year("written_off_at").alias("write_off_year"),
        F.trunc(F.to_date("written_off_at"), "month").alias("write_off_month"),
        F.to_date("batch_created_at").alias("load_date"),
        call_local.alias("last_call_date"),
        F.date_format(call_local, "HH:mm:ss.SSS").alias("call_time"),
        days_to(call_local, cfg.today).alias("days_last_called"),
        recency_bucket(call_local, "stage", cfg).alias("last_called_date_bucket"),
        F.coalesce("last_called_by", F.lit("")).alias("last_called_by"),
        F.coalesce("last_call_outcome", F.lit("")).alias("last_call_outcome"),
        F.coalesce("last_call_disposition", F.lit("")).alias("last_call_disposition"),
        "call_type",
        plan_local.alias("last_pp_date"),
        days_to(plan_local, cfg.today).alias("days_last_pp"),
        recency_bucket(plan_local, "stage", cfg).alias("last_pp_date_bucket"),
        "commission_owner", "installment_amount", "plan_balance",
        action.alias("last_action_date"),
        F.lit(cfg.country).alias("country"),
        F.lit(cfg.country_code).alias("country_alpha2"),
        days_since_action(action, "stage", cfg).alias("days_last_actioned"),
        recency_bucket(action, "stage", cfg).alias("last_action_date_bucket"),
        yes_no(days_called > cfg.idle_short_days).alias("not_called_3_days"),
        yes_no(days_action > cfg.idle_short_days).alias("not_actioned_3_days"),
        yes_no(is_new_load("batch_created_at", action, cfg)).alias("new_load_not_called"),
        yes_no(days_action > cfg.idle_long_days).alias("not_actioned_30_days"),
        with_country_code(label, cfg).alias("agency_country_specific"),
        label.alias("agency"),
        work_unit("outsourcing").alias("unit"),
        "debt_amount",
        F.col("principal").alias("principal_value"),
        "plan_status",
    )
    return out.distinct()


__all__ = [
    "account_ageing", "ageing_bucket_counts", "neglect_counts", "call_recency", "portfolio_balance_summary",
    "stage_transitions", "month_end_stage_counts", "accounts_as_of", "current_accounts", "current_agency",
    "assignments_as_of", "agency_placement_flow",
    "account_agency_label", "plan_rollup_report", "account_breakdown",
]
