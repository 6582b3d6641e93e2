"""The three portfolio filters the reports use.

They differ on purpose: call and account reports drop a portfolio that is a
test *or* pending deletion and look at the display name; the payment ledgers
drop it only when it is *both*, and look at the base name; the month-end pack
keeps purchased books only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwell.functions.rules import business_line, display_name
from dunwell.functions.text import contains_ci, flag_is, flag_not


def _free_of_markers(name) -> F.Column:
    return name.isNotNull() & ~contains_ci(name, "delet") & ~contains_ci(name, "dummy")


def live_portfolios(portfolio: DataFrame) -> DataFrame:
    """Portfolios kept by call and account reports, with display name and business line."""
    shown = display_name()
    return (
        portfolio.where(
            flag_not("is_pending_deletion", "yes") & flag_not("is_test", "yes") & _free_of_markers(shown)
        )
        .withColumn("display_name", shown)
        .withColumn("business", business_line("display_name", "is_servicing"))
    )


def ledger_portfolios(portfolio: DataFrame) -> DataFrame:
    """Portfolios kept by the payment ledgers: dropped only if both flags say yes, or the base name is marked."""
    both = flag_is("is_pending_deletion", "yes") & flag_is("is_test", "yes")
    return portfolio.where(~F.coalesce(both, F.lit(False)) & _free_of_markers(F.col("base_name"))).withColumn(
        "business", business_line("reporting_name", "is_servicing")
    )


def purchased_portfolios(portfolio: DataFrame) -> DataFrame:
    """Purchased (servicing flag 'no') portfolios; name_checked marks those the snapshot keeps."""
    name = F.col("reporting_name")
    return portfolio.where(flag_is("is_servicing", "no")).withColumn(
        "name_checked", name.isNotNull() & ~F.coalesce(contains_ci(name, "svc"), F.lit(False))
    )
