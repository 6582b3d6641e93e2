"""Payment building blocks: payments in a period, earliest allocations, crediting to accounts.

A payment transaction is booked to accounts through its allocations, and the
reports use only the allocations made first (ties on time all kept). All
steps are keyed by transaction or account id, and read each table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwell.functions.dates import in_local_period
from dunwell.functions.text import fold


def payments_only(transactions: DataFrame) -> DataFrame:
    """Transactions whose type is a payment in any spelling of case or trailing blanks."""
    return transactions.where(fold("transaction_type") == "payment")


def period_payments(transactions: DataFrame, cfg) -> DataFrame:
    """Payments whose local posting date lies in the config's period (bounds on the stored column)."""
    return payments_only(transactions.where(in_local_period("posted_at", cfg)))


def with_earliest_allocations(payments: DataFrame, allocations: DataFrame, how: str = "left") -> DataFrame:
    """Each payment with its earliest allocations (ties kept).

    ``how='left'`` keeps a payment without a dated allocation as one row of
    NULL allocation columns; ``'inner'`` drops it. Both tables are read once:
    the earliest time is a window over the joined rows of a payment, which is
    split into few shares.
    """
    alloc = allocations.where(F.col("created_at").isNotNull()).select(
        "transaction_id", "allocation_id", "account_id", "plan_id", "bank_account_id", "allocated_amount",
        F.col("created_at").alias("allocation_created_at"),
    )
    earliest = F.min("allocation_created_at").over(Window.partitionBy("transaction_id"))
    rows = payments.join(alloc, "transaction_id", how).withColumn("_earliest", earliest)
    return rows.where(F.col("allocation_created_at").eqNullSafe(F.col("_earliest"))).drop("_earliest")


def credited_accounts(payments: DataFrame, allocations: DataFrame) -> DataFrame:
    """The payments once for each distinct account of their earliest allocations, with its account_id."""
    pairs = with_earliest_allocations(payments, allocations, "inner")
    return pairs.where(F.col("account_id").isNotNull()).select(*payments.columns, "account_id").distinct()


def payments_per_account(payments: DataFrame, allocations: DataFrame) -> DataFrame:
    """account_id -> payments (distinct transactions) and total_amount (each transaction once)."""
    credited = credited_accounts(payments.select("transaction_id", "amount"), allocations)
    return credited.groupBy("account_id").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("total_amount")
    )
