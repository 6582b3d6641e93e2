"""Dialer reports: connected calls and talk time of a dialer portfolio, connect rates, wrap-up mix.

The dialer tables are never linked to warehouse accounts. A call belongs to a
portfolio through its contact-list key; see ``operators.dialer`` for how list
membership becomes a per-call weight instead of a pair-producing join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwell.functions.dates import floor_minutes
from dunwell.functions.text import fold
from dunwell.operators.dialer import (
    connected_call_rows,
    connected_flag,
    dialer_calls_in_period,
    is_connected_direct,
    list_pair_weights,
)

CONNECTED_CALLS_COLUMNS = ["call_id", "call_date", "wrapup_category", "wrapup_code", "connected_sec"]


def _weighted_rows(tables, cfg, portfolio: str | None, period: bool = True, calls: DataFrame | None = None) -> DataFrame:
    calls = tables.dialer_call if calls is None else calls
    if period:
        calls = dialer_calls_in_period(calls, cfg)
    weights = list_pair_weights(tables.dial_list, portfolio)
    calls = calls.join(weights, "list_key", "inner")
    carry = ("weight",) if portfolio is not None else ("weight", "portfolio")
    return connected_call_rows(calls, tables.interaction, tables.ref_code, cfg, carry)


def connected_calls(tables, cfg) -> DataFrame:
    """Connected calls of cfg.dialer_portfolio placed in the UTC window, one row per list pair and wrap-up."""
    rows = _weighted_rows(tables, cfg, cfg.dialer_portfolio)
    repeated = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("weight").cast("int"))))
    return repeated.select(*CONNECTED_CALLS_COLUMNS)


def _talk_time(rows: DataFrame, keys: list) -> DataFrame:
    w = F.col("weight")
    return rows.groupBy(*keys, fold("wrapup_code").alias("_code")).agg(
        F.min("wrapup_code").alias("wrapup_code"),
        F.sum(w).cast("long").alias("cnt_connected_all"),
        F.sum(F.col("connected_sec").cast("long") * w).alias("talk_sec"),
    )


def talk_time(tables, cfg) -> DataFrame:
    """Connected calls and talk seconds per UTC date and folded wrap-up code for cfg.dialer_portfolio.

    Aggregates the weighted rows directly, so list pairs are never materialised.
    """
    rows = _weighted_rows(tables, cfg, cfg.dialer_portfolio)
    return _talk_time(rows, ["call_date"]).select("call_date", "wrapup_code", "cnt_connected_all", "talk_sec")


def talk_time_all_portfolios(tables, cfg) -> DataFrame:
    """talk_time for every folded dialer portfolio label in one pass."""
    rows = _weighted_rows(tables, cfg, None)
    return _talk_time(rows, ["portfolio", "call_date"]).select(
        "portfolio", "call_date", "wrapup_code", "cnt_connected_all", "talk_sec"
    )


def dialer_connect_rate(tables, cfg) -> DataFrame:
    """Attempts, connected calls and connect rate per UTC date and calling mode over all dialer calls."""
    flagged = connected_flag(tables.dialer_call, tables.interaction, cfg)
    out = flagged.groupBy(F.to_date("placed_at").alias("call_date"), "calling_mode").agg(
        F.count("*").alias("attempts"), F.sum(F.col("connected").cast("long")).alias("connected")
    )
    return out.withColumn("connect_rate", F.col("connected").cast("double") / F.col("attempts").cast("double"))


def talk_time_quantiles(tables, cfg, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of connected seconds per UTC date.

    ``percentile_approx`` keeps a bounded summary per date and merges partial
    summaries across tasks, so no date's values are gathered in one place; its
    rank error is at most 1/accuracy of the date's count.
    """
    flagged = connected_flag(tables.dialer_call, tables.interaction, cfg)
    values = flagged.where(F.col("connected") & F.col("connected_sec").isNotNull())
    out = values.groupBy(F.to_date("placed_at").alias("call_date")).agg(
        F.count("*").alias("calls"),
        F.percentile_approx("connected_sec", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select("call_date", "calls", F.col("_q")[0].alias("p50_sec"), F.col("_q")[1].alias("p90_sec"))


def wrapup_code_mix(tables, cfg) -> DataFrame:
    """Dialer calls per wrap-up category and code logged on the call, with how many connected."""
    codes = tables.ref_code.select("code_id", "code_set", "display_name")
    cat = codes.where(F.col("code_set") == "wrapup_category").select(
        F.col("code_id").alias("wrapup_category_id"), F.col("display_name").alias("wrapup_category")
    )
    code = codes.where(F.col("code_set") == "wrapup_code").select(
        F.col("code_id").alias("wrapup_code_id"), F.col("display_name").alias("wrapup_code")
    )
    calls = tables.dialer_call.join(cat, "wrapup_category_id", "left").join(code, "wrapup_code_id", "left")
    connected = F.col("connected_at").isNotNull() & (F.col("connected_at") != F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return calls.groupBy("wrapup_category", "wrapup_code").agg(
        F.count("*").alias("calls"), F.sum(connected.cast("long")).alias("connected")
    )


def dial_list_overlap(tables, cfg) -> DataFrame:
    """Per folded dialer portfolio label: keys on the main list, the manual list, both, or repeated on one."""
    kind = fold("list_type")
    per_key = (
        tables.dial_list.where(F.col("portfolio").isNotNull())
        .groupBy(fold("portfolio").alias("portfolio"), "list_key")
        .agg(
            F.sum((kind == "main").cast("long")).alias("n_main"),
            F.sum((kind == "manual").cast("long")).alias("n_manual"),
        )
    )
    main, manual = F.col("n_main") > 0, F.col("n_manual") > 0
    return per_key.groupBy("portfolio").agg(
        F.sum(main.cast("long")).alias("main_keys"),
        F.sum(manual.cast("long")).alias("manual_keys"),
        F.sum((main & manual).cast("long")).alias("both_keys"),
        F.sum(((F.col("n_main") > 1) | (F.col("n_manual") > 1)).cast("long")).alias("repeated_keys"),
    )


# Calls are counted in slices of an hour, so a busy hour is worked on by several tasks.
SLICE_MINUTES = 10


def dialer_peak_load(tables, cfg) -> DataFrame:
    """Per UTC hour: the most lines occupied at once, the first instant with that many, and the average number.

    A call occupies its line from placed_at until just before disconnected_at. Each call is cut at the borders of the slices
    it touches; within a slice, lines taken and freed are summed per instant and added up in order.
    """
    width = F.expr(f"INTERVAL {SLICE_MINUTES} MINUTES")
    placed, freed = F.col("placed_at"), F.col("disconnected_at")
    last = F.timestamp_add("MICROSECOND", F.lit(-1), freed)
    slices = F.sequence(floor_minutes(placed, SLICE_MINUTES), floor_minutes(last, SLICE_MINUTES), width)
    parts = tables.dialer_call.where(freed > placed).select(placed, freed, F.explode(slices).alias("slice"))
    parts = parts.select("slice", F.greatest("placed_at", "slice").alias("start"), F.least("disconnected_at", F.col("slice") + width).alias("end"))
    time = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end"))
    taken = F.struct(F.col("start").alias("at"), F.lit(1).alias("lines"), time.alias("time"))
    given_back = F.struct(F.col("end").alias("at"), F.lit(-1).alias("lines"), F.lit(0).cast("long").alias("time"))
    changes = parts.select("slice", F.explode(F.array(taken, given_back)).alias("c")).groupBy("slice", F.col("c.at").alias("at")).agg(
        F.sum("c.lines").alias("lines"), F.sum("c.time").alias("time")
    )
    busy = changes.withColumn("busy", F.sum("lines").over(Window.partitionBy("slice").orderBy("at")))
    per_slice = busy.groupBy("slice").agg(F.max("busy").alias("peak"), F.min_by("at", F.struct(-F.col("busy"), "at")).alias("at"), F.sum("time").alias("time"))
    return per_slice.groupBy(floor_minutes("slice", 60).alias("hour")).agg(
        F.max("peak").alias("peak_calls"),
        F.min_by("at", F.struct(-F.col("peak"), "at")).alias("peak_at"),
        (F.sum("time") / F.lit(3_600_000_000)).alias("average_calls"),
    )


__all__ = [
    "dialer_peak_load",
    "connected_calls", "talk_time", "talk_time_all_portfolios", "dialer_connect_rate", "talk_time_quantiles",
    "wrapup_code_mix", "dial_list_overlap", "is_connected_direct",
]
