"""The month-end pack: purchased ledger, account snapshot and the four summaries built on them.

Accounts and agency assignments are read as they stood at the month-end
instant (a filter on their version columns); the other tables are read as they
are now. The purchased ledger and the account snapshot feed four summaries,
so ``month_end_pack`` writes them once to the shared work folder and reads
them back, which cuts their lineage and lets a lost executor recompute from
the written files rather than from the source tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwell.functions.dates import date_lit
from dunwell.functions.rules import (
    agency_label,
    agency_outcome as agency_outcome_rule,
    business_line,
    is_closed,
    work_unit,
)
from dunwell.functions.text import fold, folded_in
from dunwell.operators.history import as_of, holding_assignments
from dunwell.operators.portfolios import ledger_portfolios, purchased_portfolios
from dunwell.plans.payments import _ledger_select, ledger_rows
from dunwell.sources.sinks import export_report

SNAPSHOT_COLUMNS = [
    "account_id", "reporting_month", "account_number", "card_number", "country", "reporting_portfolio", "business",
    "agency", "stage", "unit", "outstanding_balance", "total_payments",
]


def _reporting_month(cfg):
    return date_lit(cfg.reporting_month).alias("reporting_month")


def purchased_ledger(tables, cfg) -> DataFrame:
    """Month's payments on purchased portfolios, accounts read as of the month-end instant.

    Portfolios pass the ledgers' lenient rule and have the servicing flag 'no'
    (servicing names and missing reporting names stay). Whole-row duplicates
    of this narrower projection are removed.
    """
    return tables.shared("purchased_ledger", lambda: _purchased_rows(tables, cfg))


def _purchased_rows(tables, cfg) -> DataFrame:
    accounts = as_of(tables.account, cfg.snapshot_instant)
    ports = ledger_portfolios(tables.portfolio).join(
        purchased_portfolios(tables.portfolio).select("portfolio_id"), "portfolio_id", "left_semi"
    )
    rows = ledger_rows(tables, cfg, accounts, ports)
    return rows.select(_reporting_month(cfg), *_ledger_select(cfg, [], [])).distinct()


def payments_by_account(ledger: DataFrame) -> DataFrame:
    """account_id -> sum of the ledger's payment amounts (each ledger row counts)."""
    return ledger.groupBy("account_id").agg(F.sum("payment_amount_lcy").alias("total_payments"))


def snapshot_accounts(tables, cfg) -> DataFrame:
    """Account versions at the month-end instant in purchased, name-checked portfolios, with the agency then.

    An account with several tied holding placements gives one row per placement.
    """
    at = cfg.snapshot_instant
    accounts = as_of(tables.account, at).select(
        "account_id", "portfolio_id", "account_number", "card_number", "stage", "outsourcing", "outstanding_balance"
    )
    ports = (
        purchased_portfolios(tables.portfolio)
        .where(F.col("name_checked"))
        .select("portfolio_id", "reporting_name", "is_servicing")
    )
    agency = holding_assignments(as_of(tables.agency_assignment, at)).select("account_id", "agency_name", "started_at")
    return accounts.join(ports, "portfolio_id", "inner").join(agency, "account_id", "left")


def account_snapshot(tables, cfg, ledger: DataFrame | None = None) -> DataFrame:
    """Purchased-portfolio accounts at month end with the agency then holding them and the month's payments."""
    if ledger is None:
        return tables.shared("account_snapshot", lambda: account_snapshot(tables, cfg, purchased_ledger(tables, cfg)))
    totals = payments_by_account(ledger).withColumn("_paid", F.lit(True))
    rows = snapshot_accounts(tables, cfg).join(totals, "account_id", "left")
    return rows.select(
        "account_id",
        _reporting_month(cfg),
        "account_number",
        "card_number",
        F.lit(cfg.country).alias("country"),
        F.col("reporting_name").alias("reporting_portfolio"),
        business_line("reporting_name", "is_servicing").alias("business"),
        agency_label("agency_name", "started_at", "stage", cfg).alias("agency"),
        "stage",
        work_unit("outsourcing").alias("unit"),
        "outstanding_balance",
        F.when(F.col("_paid").isNull(), F.lit(0).cast("decimal(29,4)")).otherwise(F.col("total_payments"))
        .cast("decimal(29,4)").alias("total_payments"),
    )


def monthly_performance(tables, cfg, ledger: DataFrame | None = None) -> DataFrame:
    """Month's collections per reporting portfolio and business, split into agency-placed and in-house."""
    ledger = purchased_ledger(tables, cfg) if ledger is None else ledger
    unit, amount = fold("unit"), F.col("payment_amount_lcy")
    zero = F.lit(0).cast("decimal(19,4)")
    out = ledger.groupBy("reporting_month", "country", fold("reporting_portfolio").alias("_p"), "business").agg(
        F.min("reporting_portfolio").alias("portfolio"),
        F.sum(F.when(unit == "outsource", amount).otherwise(zero)).alias("agencies"),
        F.sum(F.when(unit == "in house", amount).otherwise(zero)).alias("in_house"),
    )
    out = out.select("reporting_month", "country", "portfolio", "business", "agencies", "in_house")
    return out.orderBy("reporting_month", "country", fold("portfolio"), "business")


def agency_outcome(tables, cfg, snapshot: DataFrame | None = None) -> DataFrame:
    """Per month-end account row: the agency outcome label used by agency performance."""
    snapshot = account_snapshot(tables, cfg) if snapshot is None else snapshot
    label = agency_outcome_rule("total_payments", "stage", "unit", "agency", cfg)
    return snapshot.select(
        "account_id", "reporting_portfolio", "business", "stage", "unit", "agency", "total_payments",
        label.alias("agency_outcome"),
    )


def agency_performance(tables, cfg, snapshot: DataFrame | None = None) -> DataFrame:
    """Month-end accounts, balance and payments per portfolio, business, outcome label and unit, without INACTIVE (or unlabelled) rows."""
    snapshot = account_snapshot(tables, cfg) if snapshot is None else snapshot
    label = agency_outcome_rule("total_payments", "stage", "unit", "agency", cfg)
    rows = snapshot.withColumn("_agency", label).where(F.col("_agency") != "INACTIVE")
    groups = ["reporting_month", "country", fold("reporting_portfolio").alias("_p"), "business", fold("_agency").alias("_a"), "unit"]
    out = rows.groupBy(*groups).agg(
        F.min("reporting_portfolio").alias("reporting_portfolio"),
        F.min("_agency").alias("agency"),
        F.count("account_id").alias("number_of_accounts"),
        F.sum("outstanding_balance").alias("outstanding_balance"),
        F.sum("total_payments").alias("total_payments"),
    )
    out = out.select(
        "reporting_month", "country", "reporting_portfolio", "business", "agency", "unit", "number_of_accounts",
        "outstanding_balance", "total_payments",
    )
    return out.orderBy(fold("reporting_portfolio"), "unit", fold("agency"))


def payment_breakdown(tables, cfg, ledger: DataFrame | None = None) -> DataFrame:
    """Month's ledger rows and collections per reporting portfolio, unit and payment type."""
    ledger = purchased_ledger(tables, cfg) if ledger is None else ledger
    out = ledger.groupBy(
        "reporting_month", "country", fold("reporting_portfolio").alias("_p"), "payment_type", "unit"
    ).agg(
        F.min("reporting_portfolio").alias("portfolio"),
        F.count("tran_id").alias("accounts"),
        F.sum("payment_amount_lcy").alias("collections"),
    )
    out = out.select("reporting_month", "country", "portfolio", "payment_type", "unit", "accounts", "collections")
    return out.orderBy("reporting_month", "country", fold("portfolio"), "unit", "payment_type")


def status_breakdown(tables, cfg, snapshot: DataFrame | None = None) -> DataFrame:
    """Open purchased-portfolio accounts at month end per folded reporting portfolio and stage.

    Counts rows of the account snapshot (an account held by tied placements
    counts once per placement), so the month-end job reuses its staged
    snapshot; without one, the snapshot's accounts are computed here.
    """
    if snapshot is None:
        snapshot = snapshot_accounts(tables, cfg).withColumnRenamed("reporting_name", "reporting_portfolio")
    rows = snapshot.where(
        F.col("stage").isNotNull()
        & ~is_closed("stage", cfg)
        & ~folded_in("stage", [cfg.outsourcing_stage])
    )
    out = rows.groupBy(fold("reporting_portfolio").alias("_p"), fold("stage").alias("_s")).agg(
        F.min("reporting_portfolio").alias("portfolio"), F.min("stage").alias("status"), F.count("*").alias("accounts")
    )
    return out.select(
        _reporting_month(cfg), F.lit(cfg.country).alias("country"), "portfolio",
        F.lit("Debt Purchase").alias("business"), "status", "accounts",
    ).orderBy(fold("portfolio"), fold("status"))


MONTH_END_OUTPUTS = (
    "purchased_ledger", "account_snapshot", "monthly_performance", "agency_performance", "payment_breakdown",
    "status_breakdown",
)


def month_end_pack(spark: SparkSession, tables, cfg, out_root: str) -> DataFrame:
    """Run the month-end job: stage the ledger and snapshot, then write all six outputs under ``out_root``.

    Returns one row per output with its folder and row count, read back from
    the written files.
    """
    root = out_root.rstrip("/")
    paths = {name: f"{root}/{name}" for name in MONTH_END_OUTPUTS}
    export_report(purchased_ledger(tables, cfg), paths["purchased_ledger"])
    ledger = spark.read.parquet(paths["purchased_ledger"])
    export_report(account_snapshot(tables, cfg, ledger), paths["account_snapshot"])
    snapshot = spark.read.parquet(paths["account_snapshot"])
    summaries = {
        "monthly_performance": monthly_performance(tables, cfg, ledger),
        "agency_performance": agency_performance(tables, cfg, snapshot),
        "payment_breakdown": payment_breakdown(tables, cfg, ledger),
        "status_breakdown": status_breakdown(tables, cfg, snapshot),
    }
    # The four summaries read only the staged files, so they are written as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(summaries)) as pool:
        list(pool.map(lambda item: export_report(item[1], paths[item[0]]), summaries.items()))
    return written_summary(spark, paths)


OUTPUT_COLUMNS = {
    "portfolio": "string", "business": "string", "agency": "string", "unit": "string", "payment_type": "string",
    "stage": "string", "account_id": "bigint", "transaction_id": "bigint", "accounts": "bigint",
    "outstanding_balance": "decimal(29,4)", "payments": "decimal(29,4)", "agencies": "decimal(29,4)",
    "in_house": "decimal(29,4)",
}

# Of each output of the pack: its files, and which of their columns the common table shows under which name.
COMMON_OUTPUTS = {
    "ledger": ("purchased_ledger", {
        "portfolio": "reporting_portfolio", "business": "business", "unit": "unit", "payment_type": "payment_type",
        "account_id": "account_id", "transaction_id": "tran_id", "payments": "payment_amount_lcy",
    }),
    "snapshot": ("account_snapshot", {
        "portfolio": "reporting_portfolio", "agency": "agency", "unit": "unit", "stage": "stage",
        "account_id": "account_id", "outstanding_balance": "outstanding_balance", "payments": "total_payments",
    }),
    "monthly": ("monthly_performance", {
        "portfolio": "portfolio", "business": "business", "agencies": "agencies", "in_house": "in_house",
    }),
    "agency": ("agency_performance", {
        "portfolio": "reporting_portfolio", "agency": "agency", "unit": "unit", "accounts": "number_of_accounts",
        "outstanding_balance": "outstanding_balance", "payments": "total_payments",
    }),
    "payment_type": ("payment_breakdown", {
        "portfolio": "portfolio", "unit": "unit", "payment_type": "payment_type", "accounts": "accounts",
        "payments": "collections",
    }),
}


def month_end_outputs(spark: SparkSession, tables, cfg, out_root: str) -> DataFrame:
    """Run the month-end job and return its ledger, snapshot and three payment summaries as one table.

    Each output is written to its own folder under ``out_root`` first. The
    column ``output`` tells the rows apart; columns an output doesn't have are NULL.
    """
    paths = {row["output"]: row["path"] for row in month_end_pack(spark, tables, cfg, out_root).select("output", "path").collect()}

    def common(name: str, source: str, shown: dict[str, str]) -> DataFrame:
        columns = [(F.col(shown[c]) if c in shown else F.lit(None)).cast(kind).alias(c) for c, kind in OUTPUT_COLUMNS.items()]
        return spark.read.parquet(paths[source]).select(F.lit(name).alias("output"), *columns)

    return reduce(DataFrame.unionByName, [common(name, *what) for name, what in COMMON_OUTPUTS.items()])


def written_summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per written output: name, folder and row count (counted by Spark over the files)."""
    parts = [
        spark.read.parquet(path).groupBy().count().select(
            F.lit(name).alias("output"), F.lit(path).alias("path"), F.col("count").alias("rows")
        )
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
