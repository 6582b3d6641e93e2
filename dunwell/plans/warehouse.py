"""Warehouse checks: load freshness, input quality, dangling references, and the portfolio filters.

Each check is one aggregate per table (or per relation), unioned into a
single small result, with only the columns the check needs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwell.operators.history import current_rows
from dunwell.operators.portfolios import (
    ledger_portfolios as _ledger,
    live_portfolios as _live,
    purchased_portfolios as _purchased,
)
from dunwell.sources.sinks import staged

# Tables whose load times the freshness check reports; the first two are versioned.
FRESHNESS_TABLES = (
    "account", "agency_assignment", "batch", "contact", "email", "payment_allocation", "payment_plan",
    "payment_transaction", "phone", "phone_call", "portfolio", "task",
)
VERSIONED = ("account", "agency_assignment")

# Tables that the call, payment and dialer reports read, in the order of the quality report.
CHECKED_TABLES = (
    "portfolio", "ref_code", "batch", "account", "phone_call", "payment_plan", "agency_assignment",
    "payment_transaction", "payment_allocation", "dialer_call", "dial_list", "interaction",
)

# So many row hashes are sent to every executor at most (some tens of MB); more are joined by a shuffle.
BROADCAST_HASHES = 2_000_000

# Foreign keys checked by dangling_references: (child, column, parent, column, parent code_set or None).
RELATIONS = (
    ("phone_call", "account_id", "account", "account_id", None),
    ("payment_plan", "account_id", "account", "account_id", None),
    ("agency_assignment", "account_id", "account", "account_id", None),
    ("payment_allocation", "account_id", "account", "account_id", None),
    ("account", "portfolio_id", "portfolio", "portfolio_id", None),
    ("account", "batch_id", "batch", "batch_id", None),
    ("payment_allocation", "transaction_id", "payment_transaction", "transaction_id", None),
    ("payment_allocation", "plan_id", "payment_plan", "plan_id", None),
    ("payment_allocation", "bank_account_id", "ref_code", "code_id", "bank_account"),
    ("dialer_call", "wrapup_code_id", "ref_code", "code_id", "wrapup_code"),
    ("dialer_call", "list_key", "dial_list", "list_key", None),
    ("interaction", "call_id", "dialer_call", "call_id", None),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_freshness(tables, cfg) -> DataFrame:
    """Latest load time (effective_start) over each table's current rows."""
    parts = []
    for name in FRESHNESS_TABLES:
        df = tables[name]
        if name in VERSIONED:
            df = current_rows(df)
        parts.append(df.agg(F.max("effective_start").alias("last_loaded_at")).select(
            F.lit(name).alias("table_name"), "last_loaded_at"
        ))
    return _union(parts)


def quality_counts(df: DataFrame) -> DataFrame:
    """One row: row_count, null_key_rows (first column NULL) and repeated_rows (rows minus distinct rows), exact.

    Whole rows can be wide (call notes run to thousands of characters), so
    they are not shuffled to find repeats. Rows are grouped by a 64-bit hash
    of all columns, which moves one hash and a count per row after map-side
    combining. The hashes that occur more than once are written aside, so their
    number is known and, unless there are very many, they go to the rows. Only
    the rows that have them are then compared in full, so hash collisions
    cannot change the answer.
    """
    hashed = df.withColumn("_h", F.xxhash64(*df.columns))
    repeated = staged(hashed.groupBy("_h").agg(F.count("*").alias("_n")).where(F.col("_n") > 1), "repeated-hashes")
    hashes, suspects = repeated.agg(F.count("*"), F.coalesce(F.sum("_n"), F.lit(0))).first()
    shared = repeated.select("_h")
    rows = hashed.join(F.broadcast(shared) if hashes <= BROADCAST_HASHES else shared, "_h", "left_semi").drop("_h")
    totals = df.agg(
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(F.col(df.columns[0]).isNull().cast("long")), F.lit(0)).alias("null_key_rows"),
        F.lit(suspects).cast("long").alias("repeated_rows"),
    )
    distinct = rows.distinct().agg(
        F.lit(0).cast("long").alias("row_count"), F.lit(0).cast("long").alias("null_key_rows"), (-F.count("*")).alias("repeated_rows")
    )
    return totals.unionByName(distinct).agg(*(F.sum(c).alias(c) for c in totals.columns))


def input_quality_report(tables, cfg, names=CHECKED_TABLES) -> DataFrame:
    """Per input table: rows, rows with a NULL first column, and rows repeating an earlier one exactly.

    Tables are loaded through the checked loader, so a stored schema that
    differs from its declaration fails before any count.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = dict(zip(names, pool.map(lambda name: quality_counts(tables[name]), names)))
    parts = [
        counts[name].select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("long").alias("row_count"),
            F.col("null_key_rows").cast("long").alias("null_key_rows"),
            F.col("repeated_rows").cast("long").alias("repeated_rows"),
        )
        for name in names
    ]
    return _union(parts)


def dangling_references(tables, cfg) -> DataFrame:
    """For each foreign key: rows with a non-NULL value, and those pointing at no parent row (any version).

    Child rows are first counted per key value (a partial aggregate), so a
    value held by a large share of the rows, such as the busiest account, is
    one row when it meets the parent keys.
    """
    parts = []
    for child, ccol, parent, pcol, code_set in RELATIONS:
        keys = tables[parent]
        if code_set is not None:
            keys = keys.where(F.col("code_set") == code_set)
        keys = keys.select(F.col(pcol).alias("_k")).distinct().withColumn("_found", F.lit(True))
        per_key = (
            tables[child].select(F.col(ccol).alias("_k")).where(F.col("_k").isNotNull())
            .groupBy("_k").agg(F.count("*").alias("_n"))
        )
        joined = per_key.join(keys, "_k", "left")
        parts.append(
            joined.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
                F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("dangling_rows"),
            ).select(F.lit(f"{child}.{ccol}>{parent}.{pcol}").alias("relation"), "child_rows", "dangling_rows")
        )
    return _union(parts)


def live_portfolios(tables, cfg) -> DataFrame:
    """Portfolios kept by the call and account reports, with display name and business line."""
    return _live(tables.portfolio).select("portfolio_id", "base_name", "reporting_name", "display_name", "business")


def ledger_portfolios(tables, cfg) -> DataFrame:
    """Portfolios kept by the payment ledgers under their lenient rule."""
    return _ledger(tables.portfolio).select("portfolio_id", "base_name", "reporting_name", "business")


def purchased_portfolios(tables, cfg) -> DataFrame:
    """Purchased portfolios, marking those that pass the month-end snapshot's name check."""
    return _purchased(tables.portfolio).select("portfolio_id", "reporting_name", "name_checked")
