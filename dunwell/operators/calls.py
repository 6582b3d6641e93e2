"""Call-log building blocks: the labelled call log and the last call per account.

One account can hold a large share of all calls. Both operators keep that
account from landing in one task: the call log joins calls to accounts on
account_id, where adaptive execution splits the hot key's partition; the
last-call operator joins calls to the latest time of their account on both, so
the hot account's calls are spread by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwell.functions.dates import hour_bucket, in_local_period, local_date, local_ts, month_start
from dunwell.functions.rules import caller_type
from dunwell.functions.text import col, contains_ci, fold, folded_in
from dunwell.operators.history import current_rows, extreme_per_key
from dunwell.operators.portfolios import live_portfolios

CALL_LOG_COLUMNS = [
    "call_made_date", "call_made_month", "account_id", "account_number", "card_number", "call_made_time_bucket",
    "portfolio", "business", "mediator", "called_by_flag", "disposition", "outcome",
]


def caller_filter(calls: DataFrame, cfg) -> DataFrame:
    """Drop calls with no owner, and owners that are listed dialer users matching every dialer pattern.

    The second test joins its parts with AND, so with the usual settings it
    removes nothing; agent-only reports filter on the caller type instead.
    """
    owner = F.col("owner")
    listed_and_all = folded_in(owner, cfg.dialer_names)
    for p in cfg.dialer_patterns:
        listed_and_all = listed_and_all & contains_ci(owner, p)
    return calls.where(owner.isNotNull() & ~F.coalesce(listed_and_all, F.lit(False)))


def live_current_accounts(tables, columns: list[str]) -> DataFrame:
    """Current account versions whose portfolio is live, with the portfolio's names and business line.

    The portfolio table is a fixed-size dimension: it is broadcast after a row-count check.
    """
    ptf = (
        live_portfolios(tables.portfolio).select("portfolio_id", "base_name", "display_name", "business")
    )
    acc = current_rows(tables.account).select(*dict.fromkeys(["account_id", "portfolio_id", *columns]))
    return acc.join(ptf, "portfolio_id", "inner")


def call_log(tables, cfg, calls: DataFrame | None = None, period: bool = True, extra=()) -> DataFrame:
    """Calls on current accounts of live portfolios, labelled by local date, hour, business and caller.

    ``period`` keeps calls whose local date lies in the config's period; the
    bounds are applied to the stored UTC column so they reach the Parquet scan.
    Repeated call rows stay, and an account with several current versions
    gives one row per version. Call columns named in ``extra`` are appended.
    """
    calls = tables.phone_call if calls is None else calls
    if period:
        calls = calls.where(in_local_period("created_at", cfg))
    calls = caller_filter(calls.where(F.col("account_id").isNotNull()), cfg)
    accounts = live_current_accounts(tables, ["account_number", "card_number"])
    joined = calls.join(accounts, "account_id", "inner")
    local = local_ts("created_at", cfg.utc_offset_hours)
    return joined.select(
        F.to_date(local).alias("call_made_date"),
        month_start(local).alias("call_made_month"),
        "account_id",
        "account_number",
        "card_number",
        hour_bucket(local).alias("call_made_time_bucket"),
        F.col("base_name").alias("portfolio"),
        "business",
        F.col("owner").alias("mediator"),
        caller_type("owner", cfg).alias("called_by_flag"),
        "disposition",
        "outcome",
        *extra,
    )


def latest_call_time(calls: DataFrame) -> DataFrame:
    """account_id -> time of its latest call (partial aggregate; NULL accounts dropped)."""
    return (
        calls.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max("created_at").alias("last_call_at"))
    )


def last_call(calls: DataFrame) -> DataFrame:
    """Per account: its latest call time T and, per folded owner among the calls at T, the call details.

    Owners, outcomes and dispositions are compared after folding, NULL text
    counting as ''; outcome and disposition are the largest folded values
    among that owner's calls at T, taken separately. Each text is shown in its
    smallest spelling at T. Repeated call rows change nothing.

    Calls meet their account's latest time by account and time, so the hot
    account is spread over many tasks and only its calls at T come together.
    """
    texts = ("owner", "outcome", "disposition")
    shown = calls.select("account_id", F.col("created_at").alias("last_call_made_date"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in texts))
    last = extreme_per_key(shown, ["account_id"], "last_call_made_date").withColumns({f"_{c}": fold(c) for c in texts})
    return (
        with_largest(last, ["account_id", "_owner"], ["_outcome", "_disposition"])
        .groupBy("account_id", "_owner", "last_call_made_date")
        .agg(
            F.min("owner").alias("last_called_by"),
            F.min(F.when(F.col("_outcome_is_largest"), F.col("outcome"))).alias("last_call_outcome"),
            F.min(F.when(F.col("_disposition_is_largest"), F.col("disposition"))).alias("last_call_disposition"),
        )
        .drop("_owner")
        .withColumn("call_type", F.lit(""))
    )


def with_largest(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The rows with ``<column>_is_largest`` for each column: whether it holds the largest value of the row's key."""
    flags = {f"{c}_is_largest": F.col(c) == F.max(c).over(Window.partitionBy(*keys)) for c in columns}
    return rows.withColumns(flags)


def plan_rollup(plans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account, over all its plans whatever their status: latest creation, sums, largest owner and status.

    ``accounts`` are the account versions to match (each plan counts once per
    matching version). The owner and status may come from different plans;
    they are compared after folding and shown in their smallest spelling.
    Plans are first added up per account, owner and status, so an account with
    very many plans is a few rows when its largest texts are looked up.
    """
    from dunwell.functions.rules import installment_amount

    matched = plans.join(accounts.select("account_id"), "account_id", "inner")
    kinds = matched.groupBy("account_id", fold("commission_owner").alias("_owner"), fold("status").alias("_status")).agg(
        F.max("created_at").alias("last_pp_date"),
        F.sum(installment_amount("installment_count", "single_amount", "regular_amount")).alias("installment_amount"),
        F.sum("plan_balance").alias("plan_balance"),
        F.min("commission_owner").alias("commission_owner"),
        F.min("status").alias("status"),
    )
    return with_largest(kinds, ["account_id"], ["_owner", "_status"]).groupBy("account_id").agg(
        F.max("last_pp_date").alias("last_pp_date"),
        F.sum("installment_amount").cast("decimal(29,4)").alias("installment_amount"),
        F.sum("plan_balance").cast("decimal(29,4)").alias("plan_balance"),
        F.min(F.when(F.col("_owner_is_largest"), F.col("commission_owner"))).alias("commission_owner"),
        F.min(F.when(F.col("_status_is_largest"), F.col("status"))).alias("plan_status"),
    )


def local_call_date(ts: str, cfg):
    return local_date(ts, cfg.utc_offset_hours)
