"""Dialer building blocks: list membership weights and connected calls.

A dialer call is linked to portfolios through its contact-list key, which can
sit on the main list, the manual list, both, or one of them twice. The report
semantics pair every main-list row with every manual-list row of the key (a
missing side counts as one empty row) and keep a pair when either side names
the portfolio. Instead of building those pairs with two joins, we count per
key how many rows each list has and how many of them name the portfolio; the
number of surviving pairs is then

    pairs = n_main * n_manual - (n_main - m_main) * (n_manual - m_manual)

with n = max(rows, 1). A call carries that count as a weight: aggregates
multiply by it, and the row-level report repeats the row that many times.
The list is aggregated once per key, so a key listed many times costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunwell.functions.dates import EPOCH, in_utc_range, ntz, seconds_crossed
from dunwell.functions.text import fold


def list_pair_weights(dial_list: DataFrame, portfolio: str | None = None) -> DataFrame:
    """list_key[, portfolio] -> weight: the number of (main, manual) row pairs naming the portfolio.

    With ``portfolio`` given (already folded) one row per key with a non-zero
    weight for that label. Without it, one row per key and folded label, for
    reports over every label at once. The list is read once: rows are counted
    per (key, label), and a window over each key's few label rows gives the
    key's totals.
    """
    kind = fold("list_type")
    per_label = dial_list.groupBy("list_key", fold("portfolio").alias("portfolio")).agg(
        F.sum((kind == "main").cast("long")).alias("m_main"),
        F.sum((kind == "manual").cast("long")).alias("m_manual"),
    )
    key = Window.partitionBy("list_key")
    n_main = F.greatest(F.sum("m_main").over(key), F.lit(1))
    n_manual = F.greatest(F.sum("m_manual").over(key), F.lit(1))
    weight = n_main * n_manual - (n_main - F.col("m_main")) * (n_manual - F.col("m_manual"))
    out = per_label.select("list_key", "portfolio", weight.alias("weight")).where(F.col("portfolio").isNotNull())
    if portfolio is not None:
        out = out.where(F.col("portfolio") == portfolio.lower().rstrip())
    out = out.where(F.col("weight") > 0)
    return out.drop("portfolio") if portfolio is not None else out


def is_connected_direct(mode: Column, connected_at: Column, cfg) -> Column:
    """A call outside the predictive mode connected: a connect time that is not the epoch sentinel."""
    return (
        mode.isNotNull()
        & (mode != cfg.predictive_mode)
        & connected_at.isNotNull()
        & (connected_at != ntz(EPOCH))
    )


def qualifying_interactions(interaction: DataFrame, cfg) -> DataFrame:
    """Interactions of the configured site and direction, the only ones that carry predictive talk time."""
    return interaction.where((F.col("site_id") == cfg.site_id) & (F.col("direction") == cfg.direction))


def connected_seconds(connected_at: Column, disconnected_at: Column, cfg) -> Column:
    """Second boundaries crossed while connected; 0 when connected on or before the valid-after instant."""
    return F.when(connected_at > ntz(cfg.valid_connect_after), seconds_crossed(connected_at, disconnected_at)).otherwise(
        F.lit(0).cast("long")
    ).cast("int")


def connected_call_rows(
    dialer_call: DataFrame, interaction: DataFrame, ref_code: DataFrame, cfg, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Connected dialer calls, one row per wrap-up: call_id, list_key, call_date, wrapup_category, wrapup_code, connected_sec.

    Outside the predictive mode the wrap-ups are the call's own ref_code ids
    and the seconds come from its connect and disconnect times. In the
    predictive mode they come from its qualifying interaction: one row per
    wrap-up entry (one empty row if it has none), seconds = whole seconds of
    the connected milliseconds. A call with NULL mode is neither. Columns named
    in ``carry`` are passed through from the call.

    Both kinds come out of one pass: each call meets its qualifying
    interaction (call_id is unique on both sides) and the code names once,
    builds its list of wrap-ups (the single looked-up pair, or the
    interaction's entries) and is exploded once.
    """
    codes = ref_code.select("code_id", "display_name")
    talk = qualifying_interactions(interaction, cfg).where(F.col("connected_ms") > 0).select(
        "call_id", "connected_ms", "wrapups"
    )
    calls = dialer_call.select(
        "call_id", "list_key", "calling_mode", "placed_at", "connected_at", "disconnected_at",
        "wrapup_category_id", "wrapup_code_id", *carry,
    )
    mode, connected = F.col("calling_mode"), F.col("connected_at")
    direct = is_connected_direct(mode, connected, cfg)
    predictive = (mode == cfg.predictive_mode) & F.col("connected_ms").isNotNull()
    rows = (
        calls.join(talk, "call_id", "left")
        .where(direct | predictive)
        .join(
            codes.select(F.col("code_id").alias("wrapup_category_id"), F.col("display_name").alias("_category")),
            "wrapup_category_id", "left",
        )
        .join(
            codes.select(F.col("code_id").alias("wrapup_code_id"), F.col("display_name").alias("_code")),
            "wrapup_code_id", "left",
        )
    )
    entry = "struct<wrapup_category:string,wrapup_code:string>"
    own = F.array(F.struct(F.col("_category").alias("wrapup_category"), F.col("_code").alias("wrapup_code")))
    wrapups = F.when(direct, own.cast(f"array<{entry}>")).otherwise(F.col("wrapups").cast(f"array<{entry}>"))
    seconds = F.when(direct, connected_seconds(connected, F.col("disconnected_at"), cfg)).otherwise(
        F.expr("connected_ms div 1000").cast("int")
    )
    return rows.select(
        "call_id", "list_key", F.to_date("placed_at").alias("call_date"), F.explode_outer(wrapups).alias("w"),
        seconds.alias("connected_sec"), *carry,
    ).select(
        "call_id", "list_key", "call_date", F.col("w.wrapup_category").alias("wrapup_category"),
        F.col("w.wrapup_code").alias("wrapup_code"), "connected_sec", *carry,
    )


def dialer_calls_in_period(dialer_call: DataFrame, cfg) -> DataFrame:
    """Dialer calls placed in the config's UTC half-open window (pushed to the scan)."""
    return dialer_call.where(in_utc_range("placed_at", cfg.dialer_start, cfg.dialer_end))


def connected_flag(dialer_call: DataFrame, interaction: DataFrame, cfg) -> DataFrame:
    """Every dialer call with ``connected`` (boolean) and ``connected_sec`` (one value per call, may be NULL).

    Used by the reports that count attempts and talk time per call, without
    list pairs or wrap-up entries.
    """
    talk = qualifying_interactions(interaction, cfg).where(F.col("connected_ms") > 0).select(
        "call_id", F.expr("connected_ms div 1000").cast("int").alias("_ms_sec")
    )
    joined = dialer_call.join(talk, "call_id", "left")
    mode, connected = F.col("calling_mode"), F.col("connected_at")
    direct = is_connected_direct(mode, connected, cfg)
    predictive = (mode == cfg.predictive_mode) & F.col("_ms_sec").isNotNull()
    return joined.select(
        "*",
        F.coalesce(direct | predictive, F.lit(False)).alias("connected"),
        F.when(direct, connected_seconds(connected, F.col("disconnected_at"), cfg))
        .when(predictive, F.col("_ms_sec"))
        .alias("connected_sec"),
    ).drop("_ms_sec")
