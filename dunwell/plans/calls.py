"""Call reports: the labelled call log and what is derived from it.

phone_call is the largest table and one account holds about a tenth of all
calls. Every report here either filters and labels calls (narrow, no shuffle
beyond the account join) or aggregates them with a partial (map-side)
aggregate first, so the hot account is reduced inside each task before
anything is shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwell.functions.dates import hour_bucket, in_local_period, local_date, local_ts, ntz
from dunwell.functions.text import fold
from dunwell.functions.rules import caller_type
from dunwell.operators.calls import call_log as _call_log
from dunwell.operators.calls import caller_filter, last_call, live_current_accounts

AGENT_CALL_ORDER = ("call_made_date", "account_id", "call_made_time_bucket", "mediator")
CALLS_FROM = datetime(2000, 1, 1)


def call_log(tables, cfg) -> DataFrame:
    """Calls in the local period on current accounts of live portfolios, repeats kept."""
    return _call_log(tables, cfg)


def agent_calls(tables, cfg) -> DataFrame:
    """The call log without dialer users and servicing books, sorted by call date.

    Order within a date is free, so the sort also takes account, hour and
    agent: the range partitioner can then split a busy date over several
    tasks instead of sorting all of its calls in one.
    """
    log = _call_log(tables, cfg)
    agents = log.where((F.col("business") == "Debt Purchase") & (F.col("called_by_flag") == "Agent"))
    return agents.orderBy(*AGENT_CALL_ORDER)


def write_agent_calls(spark, tables, cfg, out_path: str, fmt: str = "csv") -> DataFrame:
    """Write the agents' calls to a new folder, earlier dates in earlier files; returns them as written, in order."""
    from dunwell.sources.sinks import export_report, read_report

    report = agent_calls(tables, cfg)
    export_report(report, out_path, fmt)
    return read_report(spark, out_path, fmt, report.schema).orderBy(*AGENT_CALL_ORDER)


def _labelled_period_calls(tables, cfg) -> DataFrame:
    """Period calls that the call log keeps, before the account join, with their local labels."""
    calls = tables.phone_call.where(in_local_period("created_at", cfg) & F.col("account_id").isNotNull())
    calls = caller_filter(calls, cfg)
    local = local_ts("created_at", cfg.utc_offset_hours)
    return calls.select(
        "account_id", "owner", "outcome",
        F.to_date(local).alias("call_made_date"),
        hour_bucket(local).alias("call_made_time_bucket"),
        caller_type("owner", cfg).alias("called_by_flag"),
    )


def hourly_call_profile(tables, cfg) -> DataFrame:
    """Calls and distinct accounts per local hour bucket and caller type over the call log.

    Calls are first counted per (account, bucket, caller type), a partial
    aggregate that turns the hot account's calls into a few rows per task,
    and only those rows are joined to the live current accounts. An account
    with several current versions counts its calls once per version, as in
    the call log.
    """
    per_account = _labelled_period_calls(tables, cfg).groupBy(
        "account_id", "call_made_time_bucket", "called_by_flag"
    ).agg(F.count("*").alias("_calls"))
    joined = per_account.join(live_current_accounts(tables, []).select("account_id"), "account_id", "inner")
    return joined.groupBy("call_made_time_bucket", "called_by_flag").agg(
        F.sum("_calls").alias("calls"), F.countDistinct("account_id").alias("accounts")
    )


def agent_daily_activity(tables, cfg) -> DataFrame:
    """Per local day and folded agent name: calls, distinct accounts and answered calls on purchased debt.

    Agent calls are reduced per (account, day, folded agent) before the join
    to the live purchased-debt accounts, so the hot account is never joined
    call by call.
    """
    agents = _labelled_period_calls(tables, cfg).where(F.col("called_by_flag") == "Agent")
    per_account = agents.groupBy("account_id", "call_made_date", fold("owner").alias("_agent")).agg(
        F.min("owner").alias("_spelling"),
        F.count("*").alias("_calls"),
        F.sum((fold("outcome") == "answered").cast("long")).alias("_answered"),
    )
    purchased = live_current_accounts(tables, []).where(F.col("business") == "Debt Purchase").select("account_id")
    joined = per_account.join(purchased, "account_id", "inner")
    return joined.groupBy("call_made_date", "_agent").agg(
        F.min("_spelling").alias("agent"),
        F.sum("_calls").alias("calls"),
        F.countDistinct("account_id").alias("accounts"),
        F.coalesce(F.sum("_answered"), F.lit(0)).cast("long").alias("answered"),
    ).select("call_made_date", "agent", "calls", "accounts", "answered")


def last_call_per_account(tables, cfg) -> DataFrame:
    """Latest call time per current account of a live portfolio, with who called then and the largest outcome."""
    accounts = live_current_accounts(tables, []).select("account_id").distinct()
    return tables.shared("last_calls", lambda: last_call(tables.phone_call)).join(accounts, "account_id", "left_semi")


def contact_frequency(tables, cfg) -> DataFrame:
    """Per account: distinct calls, distinct local call days, first and last call, distinct folded owners in the period."""
    calls = tables.phone_call.where(in_local_period("created_at", cfg) & F.col("account_id").isNotNull())
    return calls.groupBy("account_id").agg(
        F.countDistinct("call_id").alias("calls"),
        F.countDistinct(local_date("created_at", cfg.utc_offset_hours)).alias("call_days"),
        F.min("created_at").alias("first_call_at"),
        F.max("created_at").alias("last_call_at"),
        F.countDistinct(fold("owner")).alias("owners"),
    )


def top_called_accounts(tables, cfg) -> DataFrame:
    """The cfg.top_n accounts with the most distinct calls in the local period (ties by account id).

    A top-k is the report itself. Spark plans ``orderBy().limit()`` as a
    per-partition top-k merged at the end, so only top_n rows per task move.
    """
    calls = (
        tables.phone_call.where(in_local_period("created_at", cfg) & F.col("account_id").isNotNull())
        .select("call_id", "account_id", "created_at")
        .dropDuplicates(["call_id"])
    )
    per_account = calls.groupBy("account_id").agg(
        F.count("*").alias("calls"), F.max("created_at").alias("last_call_at")
    )
    top = per_account.orderBy(F.desc("calls"), F.asc("account_id")).limit(cfg.top_n)
    rank = F.row_number().over(Window.orderBy(F.desc("calls"), F.asc("account_id")))
    return top.select(rank.cast("int").alias("rank_no"), "account_id", "calls", "last_call_at")


def accounts_called_approx(tables, cfg, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts called per account portfolio and local month, with exact call counts.

    Calls are first counted per (account, month), which reduces the hot
    account to one row per month before the join with current accounts;
    HyperLogLog++ sketches (``approx_count_distinct``) then merge across tasks.
    """
    from dunwell.operators.history import current_rows

    calls = tables.phone_call.where(F.col("account_id").isNotNull() & (F.col("created_at") >= ntz(CALLS_FROM)))
    month = F.trunc(local_date("created_at", cfg.utc_offset_hours), "month")
    per_account = calls.groupBy("account_id", month.alias("month")).agg(F.count("*").alias("_calls"))
    accounts = current_rows(tables.account).select("account_id", "portfolio_id")
    joined = per_account.join(accounts, "account_id", "inner")
    return joined.groupBy("portfolio_id", "month").agg(
        F.approx_count_distinct("account_id", rsd).alias("accounts_called"), F.sum("_calls").alias("calls")
    )


def late_call_arrivals(tables, cfg) -> DataFrame:
    """Per local call date: calls, calls loaded more than a day late, and the latest load time."""
    calls = tables.phone_call.where(F.col("created_at") >= ntz(CALLS_FROM))
    late = F.col("effective_start") > F.col("created_at") + F.expr("INTERVAL 24 HOURS")
    return calls.groupBy(local_date("created_at", cfg.utc_offset_hours).alias("call_date")).agg(
        F.count("*").alias("calls"),
        F.sum(late.cast("long")).alias("late_calls"),
        F.max("effective_start").alias("last_loaded_at"),
    )


def call_log_late_rows(tables, cfg) -> DataFrame:
    """Call log rows whose calls were loaded after cfg.late_cutoff (the first run), with their load time."""
    late = tables.phone_call.where(F.col("effective_start") > ntz(cfg.late_cutoff))
    log = _call_log(tables, cfg, calls=late, extra=["effective_start"])
    return log.select(
        "call_made_date", "account_id", "call_made_time_bucket", "portfolio", "business", "mediator",
        "called_by_flag", "disposition", "outcome", F.col("effective_start").alias("loaded_at"),
    )


def call_activity(calls: DataFrame, cfg) -> DataFrame:
    """Distinct calls and accounts per local date and hour bucket (repeated loads counted once)."""
    local = local_ts("created_at", cfg.utc_offset_hours)
    return calls.groupBy(F.to_date(local).alias("call_date"), hour_bucket(local).alias("time_bucket")).agg(
        F.countDistinct("call_id").alias("calls"), F.countDistinct("account_id").alias("accounts")
    )


__all__ = [
    "call_log", "agent_calls", "hourly_call_profile", "agent_daily_activity", "last_call_per_account",
    "contact_frequency", "top_called_accounts", "accounts_called_approx", "late_call_arrivals",
    "call_log_late_rows", "call_activity", "clean_calls", "write_clean_calls",
]


def clean_calls(calls: DataFrame) -> DataFrame:
    """phone_call without rows loaded twice: rows equal in every column collapse to one.

    A whole-row distinct, hashed on all columns: copies of the hot account's
    calls differ in call_id, so they spread over every task.
    """
    return calls.distinct()


def write_clean_calls(spark, tables, out_path: str) -> dict:
    """Write the cleaned call table to a new folder and report input, output and removed row counts.

    The counts come from Spark over the source and the written files. They are also written beside the table, to a
    folder of its name with ``-counts``.
    """
    from dunwell.sources.sinks import export_report

    export_report(clean_calls(tables.phone_call), out_path)
    rows_in = tables.phone_call.count()
    rows_out = spark.read.parquet(out_path).count()
    counts = {"path": out_path, "input_rows": rows_in, "output_rows": rows_out, "removed_rows": rows_in - rows_out}
    spark.createDataFrame([counts]).coalesce(1).write.json(f"{out_path}-counts")
    return counts
