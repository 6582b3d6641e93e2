"""Payment reports: the collections ledger and the payment views derived from it.

A payment is a transaction whose type folds to 'payment'. It is linked to
accounts through its earliest allocations (ties on time all kept), and each
linked row carries the whole transaction amount. Joins here are keyed by
transaction, account or plan id. Many allocations have no plan, so adaptive
execution splits that part of the plan join; Spark broadcasts the fixed-size
dimensions (portfolio, ref_code) by their size.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwell.functions.dates import local_date, month_start, week_of_month
from dunwell.functions.rules import (
    agency_label,
    installment_amount,
    payment_owner,
    payment_type,
    plan_channel,
    settled_flag,
    with_country_code,
    work_unit,
)
from dunwell.functions.text import fold
from dunwell.operators.history import current_rows, extreme_per_key, holding_assignments
from dunwell.operators.payments import (
    credited_accounts,
    payments_only,
    payments_per_account,
    period_payments,
    with_earliest_allocations,
)
from dunwell.operators.portfolios import ledger_portfolios

MONEY_SUM = "decimal(29,4)"


def first_allocation(tables, cfg) -> DataFrame:
    """Every transaction with its earliest allocations (ties kept; one NULL row when it has none)."""
    txn = tables.payment_transaction.select("transaction_id")
    return with_earliest_allocations(txn, tables.payment_allocation, "left").select(
        "transaction_id", "allocation_id", "account_id", "plan_id", "bank_account_id", "allocated_amount",
        "allocation_created_at",
    )


def period_payments_per_account(tables, cfg) -> DataFrame:
    """Payments in the local period per credited account: distinct transactions and their total amount."""
    pays = period_payments(tables.payment_transaction, cfg)
    return payments_per_account(pays, tables.payment_allocation).select(
        "account_id", "payments", F.col("total_amount").cast(MONEY_SUM).alias("total_amount")
    )


def _calendar(cfg) -> list:
    off = cfg.utc_offset_hours
    posting = local_date("posted_at", off)
    paid = local_date("paid_at", off)
    return [
        posting.alias("posting_date"),
        month_start(posting).alias("posting_month"),
        paid.alias("payment_date"),
        month_start(paid).alias("payment_month"),
        local_date("created_at", off).alias("created_date"),
        month_start("created_at").alias("created_month"),
        F.dayofmonth(posting).alias("day"),
        week_of_month(posting).alias("week_no"),
    ]


def payment_calendar(tables, cfg) -> DataFrame:
    """Local calendar fields of every transaction; the created month is taken from the unshifted time."""
    return tables.payment_transaction.select("transaction_id", *_calendar(cfg))


def collections_by_week(tables, cfg) -> DataFrame:
    """Payments per local posting month, week of month and payment channel, over all time."""
    pays = payments_only(tables.payment_transaction).where(F.col("posted_at").isNotNull())
    posting = local_date("posted_at", cfg.utc_offset_hours)
    return pays.groupBy(
        month_start(posting).alias("posting_month"),
        week_of_month(posting).alias("week_no"),
        F.coalesce("channel", "method").alias("payment_channel"),
    ).agg(F.count("*").alias("transactions"), F.sum("amount").alias("amount"))


def _bank_codes(tables) -> DataFrame:
    return (
        tables.ref_code.where(F.col("code_set") == "bank_account").select(
            F.col("code_id").alias("bank_account_id"),
            F.col("display_name").alias("bank_account_name"),
            F.col("code_detail").alias("bank_account_number"),
        )
    )


def bank_receipts(tables, cfg) -> DataFrame:
    """Payments per receiving bank account (through earliest allocations) and local posting month."""
    pays = payments_only(tables.payment_transaction).where(F.col("posted_at").isNotNull()).select(
        "transaction_id", "amount",
        month_start(local_date("posted_at", cfg.utc_offset_hours)).alias("posting_month"),
    )
    linked = with_earliest_allocations(pays, tables.payment_allocation, "left")
    per_bank = linked.select("transaction_id", "bank_account_id", "posting_month", "amount").distinct()
    out = per_bank.groupBy("bank_account_id", "posting_month").agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("amount")
    )
    return out.join(_bank_codes(tables), "bank_account_id", "left").select(
        "bank_account_id", "posting_month", "bank_account_name", "bank_account_number", "transactions", "amount"
    )


def unlinked_payments(tables, cfg) -> DataFrame:
    """Period payments per reason the ledger would drop them: no allocation, no account, no portfolio, or linked."""
    pays = period_payments(tables.payment_transaction, cfg).select("transaction_id", "amount")
    linked = with_earliest_allocations(pays, tables.payment_allocation, "left")
    accounts = current_rows(tables.account).select("account_id", "portfolio_id", F.lit(True).alias("_acc"))
    ports = tables.portfolio.select("portfolio_id", F.lit(True).alias("_ptf")).distinct()
    joined = linked.join(accounts, "account_id", "left").join(ports, "portfolio_id", "left")
    per_txn = joined.groupBy("transaction_id").agg(
        F.first("amount").alias("amount"),
        F.max(F.col("allocation_id").isNotNull()).alias("has_alloc"),
        F.max(F.coalesce("_acc", F.lit(False))).alias("has_account"),
        F.max(F.coalesce("_ptf", F.lit(False))).alias("has_portfolio"),
    )
    reason = (
        F.when(~F.col("has_alloc"), "no_allocation")
        .when(~F.col("has_account"), "no_account")
        .when(~F.col("has_portfolio"), "no_portfolio")
        .otherwise("linked")
    )
    return per_txn.groupBy(reason.alias("reason")).agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("amount")
    )


def settlement_flags(tables, cfg) -> DataFrame:
    """Per period payment and current version of each credited account: does it settle the account."""
    pays = period_payments(tables.payment_transaction, cfg).select("transaction_id", "amount")
    credited = credited_accounts(pays, tables.payment_allocation)
    accounts = current_rows(tables.account).select("account_id", "outstanding_balance")
    rows = credited.join(accounts, "account_id", "inner")
    return rows.select(
        "transaction_id", "account_id", "amount", "outstanding_balance",
        settled_flag("outstanding_balance", "amount", cfg).alias("settled_this_month"),
    )


def _plans(tables) -> DataFrame:
    return tables.payment_plan.select(
        F.col("plan_id").alias("_pp_id"), "installment_count", "single_amount", "regular_amount", "plan_balance",
        "is_partial", "commission_owner", "from_portal", "from_gateway",
    )


def payment_types(tables, cfg) -> DataFrame:
    """Instalment, full settlement or one-off for each period payment's earliest allocation on a current account."""
    pays = period_payments(tables.payment_transaction, cfg).select("transaction_id", "amount")
    rows = with_earliest_allocations(pays, tables.payment_allocation, "inner")
    rows = rows.join(current_rows(tables.account).select("account_id", "debt_amount"), "account_id", "inner")
    rows = rows.join(_plans(tables), F.col("plan_id") == F.col("_pp_id"), "left")
    kind = payment_type("_pp_id", "installment_count", "is_partial", "debt_amount", "amount", cfg)
    return rows.select("transaction_id", "allocation_id", "account_id", "plan_id", kind.alias("payment_type"))


def payment_channel_mix(tables, cfg) -> DataFrame:
    """Period payments per payment channel and plan channel, through each payment's earliest allocations."""
    pays = period_payments(tables.payment_transaction, cfg).select(
        "transaction_id", "amount", F.coalesce("channel", "method").alias("payment_channel")
    )
    rows = with_earliest_allocations(pays, tables.payment_allocation, "left")
    rows = rows.join(_plans(tables), F.col("plan_id") == F.col("_pp_id"), "left")
    return rows.groupBy("payment_channel", plan_channel("from_portal", "from_gateway").alias("pp_channel")).agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount")
    )


def portfolio_recovery(tables, cfg) -> DataFrame:
    """Collections in the period against the current debt of each account portfolio."""
    per_account = period_payments_per_account(tables, cfg)
    latest = extreme_per_key(
        current_rows(tables.account).select("account_id", "portfolio_id", "debt_amount", "effective_start"),
        ["account_id"], "effective_start", latest=True,
    )
    joined = latest.join(per_account, "account_id", "left")
    out = joined.groupBy("portfolio_id").agg(
        F.count("*").alias("accounts"),
        F.sum("debt_amount").alias("debt_amount"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("collected"),
    )
    rate = F.when(F.col("debt_amount") != 0, F.col("collected").cast("double") / F.col("debt_amount").cast("double"))
    return out.withColumn("recovery_rate", rate)


def promise_to_pay_kept(tables, cfg) -> DataFrame:
    """Promises to pay logged on calls in the period, and whether a credited payment followed within the window."""
    from dunwell.functions.dates import in_local_period, in_utc_range

    off = cfg.utc_offset_hours
    promises = (
        tables.phone_call.where(
            in_local_period("created_at", cfg) & F.col("account_id").isNotNull()
            & (fold("disposition") == "promise to pay")
        )
        .select("account_id", local_date("created_at", off).alias("promise_date"))
        .distinct()
    )
    window = timedelta(days=cfg.promise_window_days)
    # Only payments posted from the period start to the window after its end can keep a promise;
    # the bounds are on the stored column so the scan skips the rest.
    pays = payments_only(
        tables.payment_transaction.where(in_utc_range("posted_at", cfg.period_start_utc, cfg.period_end_utc + window))
    )
    pays = pays.select("transaction_id", "amount", local_date("posted_at", off).alias("posting_date"))
    credited = credited_accounts(pays, tables.payment_allocation)
    # Each promise is expanded to the posting dates that would keep it (a fixed number per
    # promise), and matched on (account, date): no promise is paired with an account's other payments.
    candidates = promises.select(
        "account_id", "promise_date",
        F.explode(F.sequence(F.col("promise_date"), F.date_add("promise_date", cfg.promise_window_days))).alias(
            "posting_date"
        ),
    )
    # One pass from here: every candidate row, matched or not, feeds a single aggregate per date.
    # A payment credited to several promised accounts of one date counts its amount once: the
    # window marks one row per (date, payment), and unmatched rows get a window of their own.
    rows = candidates.join(credited, ["account_id", "posting_date"], "left")
    matched = F.col("transaction_id").isNotNull()
    per_payment = Window.partitionBy("promise_date", "transaction_id", F.when(~matched, F.col("account_id")))
    first = matched & (F.col("account_id") == F.min("account_id").over(per_payment))
    out = rows.withColumn("_first", first).groupBy("promise_date").agg(
        F.countDistinct("account_id").alias("promises"),
        F.countDistinct(F.when(matched, F.col("account_id"))).alias("kept"),
        F.sum(F.when(F.col("_first"), F.col("amount"))).alias("kept_amount"),
    )
    return out.select(
        "promise_date", "promises", F.col("kept").cast("long").alias("kept"),
        F.coalesce("kept_amount", F.lit(0)).cast(MONEY_SUM).alias("kept_amount"),
    )


def plan_status_summary(tables, cfg) -> DataFrame:
    """Payment plans per folded status and instalment count: plans, accounts covered, balance outstanding."""
    return tables.payment_plan.groupBy(fold("status").alias("_status"), "installment_count").agg(
        F.min("status").alias("status"),
        F.count("*").alias("plans"),
        F.countDistinct("account_id").alias("accounts"),
        F.sum("plan_balance").alias("plan_balance"),
    ).select("status", "installment_count", "plans", "accounts", "plan_balance")


LEDGER_COLUMNS = [
    "posting_date", "posting_month", "payment_date", "payment_month", "created_date", "created_month", "day",
    "week_no", "account_id", "account_number", "card_number", "base_portfolio", "reporting_portfolio", "stage",
    "business", "tran_id", "pp_id", "gcv", "outstanding_balance", "payment_amount_lcy", "payment_channel",
    "tran_type", "bank_account_name", "bank_account_number", "remarks", "unit", "agency", "owner", "pp_channel",
    "installment_amount", "plan_balance", "payment_type", "settled_this_month", "country", "country_code",
]


def ledger_rows(tables, cfg, accounts: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Period payments joined to earliest allocation, the given account versions, portfolios and plans.

    The portfolio filter makes the account and portfolio joins inner: a payment
    with no allocation, account or kept portfolio has no row (see
    unlinked_payments). Columns keep their source names for the two ledgers.
    """
    pays = period_payments(tables.payment_transaction, cfg)
    rows = with_earliest_allocations(pays, tables.payment_allocation, "inner")
    acc = accounts.select(
        "account_id", "portfolio_id", "account_number", "card_number", F.col("portfolio_name").alias("base_portfolio"),
        "stage", "debt_amount", "outstanding_amount", F.col("outstanding_balance").alias("_balance"), "outsourcing",
    )
    ptf = portfolios.select("portfolio_id", "reporting_name", "business")
    rows = rows.join(acc, "account_id", "inner").join(ptf, "portfolio_id", "inner")
    return rows.join(_plans(tables), F.col("plan_id") == F.col("_pp_id"), "left")


def _ledger_select(cfg, extra_after_type: list, extra_after_unit: list) -> list:
    return [
        *_calendar(cfg),
        "account_id", "account_number", "card_number", "base_portfolio",
        F.col("reporting_name").alias("reporting_portfolio"), "stage", "business",
        F.col("transaction_id").alias("tran_id"), F.col("_pp_id").alias("pp_id"),
        F.col("debt_amount").alias("gcv"), F.col("outstanding_amount").alias("outstanding_balance"),
        F.col("amount").alias("payment_amount_lcy"),
        F.coalesce("channel", "method").alias("payment_channel"),
        F.col("transaction_type").alias("tran_type"),
        *extra_after_type,
        work_unit("outsourcing").alias("unit"),
        *extra_after_unit,
        plan_channel("from_portal", "from_gateway").alias("pp_channel"),
        installment_amount("installment_count", "single_amount", "regular_amount").alias("installment_amount"),
        "plan_balance",
        payment_type("_pp_id", "installment_count", "is_partial", "debt_amount", "amount", cfg).alias("payment_type"),
        settled_flag("_balance", "amount", cfg).alias("settled_this_month"),
        F.lit(cfg.country).alias("country"),
        F.lit(cfg.country_code).alias("country_code"),
    ]


def collections_ledger_rows(tables, cfg) -> DataFrame:
    """The collections ledger rows, unsorted: period payments with allocation, account, portfolio, bank, agency, plan and rules.

    Accounts are the current versions; portfolios those the ledgers keep. The
    agency is the current holding placement. Whole-row duplicates are removed.
    """
    return tables.shared("collections_ledger", lambda: _collections_rows(tables, cfg))


def _collections_rows(tables, cfg) -> DataFrame:
    rows = ledger_rows(tables, cfg, current_rows(tables.account), ledger_portfolios(tables.portfolio))
    rows = rows.join(_bank_codes(tables), "bank_account_id", "left")
    agency = holding_assignments(current_rows(tables.agency_assignment)).select(
        "account_id", "agency_name", "started_at"
    )
    rows = rows.join(agency, "account_id", "left")
    label = agency_label("agency_name", "started_at", "stage", cfg)
    owner = payment_owner("_pp_id", "commission_owner", "agency_name", "started_at", "stage", cfg)
    return rows.select(
        *_ledger_select(
            cfg,
            ["bank_account_name", "bank_account_number", "remarks"],
            [with_country_code(label, cfg).alias("agency"), owner.alias("owner")],
        )
    ).distinct()


def collections_ledger(tables, cfg) -> DataFrame:
    """The collections ledger, sorted by business, the account's portfolio name (ignoring case) and posting date.

    Transaction and allocation keys break ties, so a busy portfolio day is
    split over several sort tasks.
    """
    return collections_ledger_rows(tables, cfg).orderBy(
        "business", fold("base_portfolio"), "posting_date", "tran_id", "account_id"
    )


def owner_collections(tables, cfg, ledger: DataFrame | None = None) -> DataFrame:
    """Collections credited per owner (collector, pool or agency label) and business: the commission view of the ledger."""
    rows = collections_ledger_rows(tables, cfg) if ledger is None else ledger
    return _credited(rows, ["business"]).select("owner", "business", "payments", "accounts", F.col("amount").alias("collected"))


def agent_payment_credit(tables, cfg, ledger: DataFrame | None = None) -> DataFrame:
    """Payments of the period credited to each commission owner or, without a plan, to the agency label."""
    rows = collections_ledger_rows(tables, cfg) if ledger is None else ledger
    return _credited(rows, []).select("owner", "payments", "accounts", "amount")


def _credited(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Ledger rows per folded owner and ``keys``, shown in the owner's smallest spelling.

    A payment counts once per group even when its earliest allocations touch
    several accounts, because each ledger row carries the whole amount.
    """
    groups = [fold("owner").alias("_owner"), *keys]
    per_payment = Window.partitionBy(*groups, "tran_id").orderBy(F.desc("payment_amount_lcy"), "account_id")
    rows = rows.withColumn("_first", F.row_number().over(per_payment) == 1)
    return rows.groupBy(*groups).agg(
        F.min("owner").alias("owner"),
        F.count(F.when(F.col("_first"), F.lit(1))).alias("payments"),
        F.countDistinct("account_id").alias("accounts"),
        F.sum(F.when(F.col("_first"), F.col("payment_amount_lcy"))).cast(MONEY_SUM).alias("amount"),
    )


__all__ = [
    "owner_collections", "agent_payment_credit",
    "first_allocation", "period_payments_per_account", "payment_calendar", "collections_by_week", "bank_receipts",
    "unlinked_payments", "settlement_flags", "payment_types", "payment_channel_mix", "portfolio_recovery",
    "promise_to_pay_kept", "plan_status_summary", "collections_ledger", "ledger_rows",
]
