"""Reports on debtors: who belongs together, and whom to call today."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwell.functions.rules import is_closed, yes_no
from dunwell.functions.text import flag_is, flag_not, fold, folded_in
from dunwell.operators.components import components, links_to_smallest
from dunwell.operators.history import current_rows
from dunwell.plans.accounts import actioned_accounts, is_new_load, with_load_dates
from dunwell.sources.sinks import export_report, staged

LEAST_DIGITS = 8


def digits(number: str | Column) -> Column:
    """A phone number's digits, whatever its layout; null if they are too few to be dialled."""
    plain = F.regexp_replace(number, "[^0-9]", "")
    return F.when(F.length(plain) >= LEAST_DIGITS, plain)


def debtor_groups(tables, cfg) -> DataFrame:
    """Contacts tied together by shared phone numbers or e-mail addresses, with the accounts and balance each group owes.

    Contacts that share a number are all linked to the smallest of them, so a number that thousands share gives thousands
    of links and no pairs. Placeholders without enough digits or without '@' link nobody.
    """
    contacts = tables.contact.select("contact_id").distinct()
    address = F.lower(F.trim("address"))
    shared = tables.phone.select("contact_id", digits("phone_number").alias("handle")).unionByName(
        tables.email.select("contact_id", F.when(address.contains("@"), address).alias("handle"))
    ).join(contacts, "contact_id", "left_semi")
    groups = components(links_to_smallest(shared, "handle", "contact_id")).withColumnRenamed("node", "contact_id")
    members = contacts.join(groups, "contact_id", "left").select("contact_id", F.coalesce("root", "contact_id").alias("group_id"))
    members = staged(members, "debtors")
    owed = current_rows(tables.account).select("contact_id", "account_id", "outstanding_balance").join(members, "contact_id")
    owed = owed.groupBy("group_id").agg(F.countDistinct("account_id").alias("group_accounts"), F.sum("outstanding_balance").alias("group_balance"))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_contacts")).join(owed, "group_id", "left")
    return members.join(sizes, "group_id").select(
        "contact_id", "group_id", "group_contacts", F.coalesce("group_accounts", F.lit(0)).alias("group_accounts"),
        F.col("group_balance").cast("decimal(29,4)").alias("group_balance"),
    )


def accounts_to_call(tables, cfg) -> DataFrame:
    """Open in-house accounts not called for more than cfg.idle_short_days, with contact, portfolio and days since the last call."""
    newest = current_rows(tables.account).groupBy("account_id").agg(F.max("effective_start").alias("effective_start"))
    accounts = actioned_accounts(tables, cfg, ["contact_id", "batch_id", "outsourcing", "outstanding_balance", "effective_start"])
    in_house = F.coalesce(F.col("outsourcing") != 1, F.lit(True)) & F.col("stage").isNotNull()
    working = in_house & ~folded_in("stage", [cfg.outsourcing_stage]) & ~is_closed("stage", cfg)
    days = F.datediff(F.lit(cfg.today), "_call_date").cast("long")
    accounts = with_load_dates(accounts.where(working).join(newest, ["account_id", "effective_start"]), tables)
    return accounts.where(days.isNull() | (days > cfg.idle_short_days)).select(
        "account_id", "contact_id", F.col("display_name").alias("portfolio"),
        yes_no(is_new_load("batch_created_at", "last_action_date", cfg)).alias("new_load"),
        days.alias("days_last_called"), "outstanding_balance",
    )


def usable_numbers(phone: DataFrame) -> DataFrame:
    """contact_id, phone_number: the distinct numbers of each contact that can be dialled and aren't marked invalid."""
    numbers = phone.where(flag_not("is_valid", "no")).select("contact_id", digits("phone_number").alias("phone_number"))
    return numbers.where(F.col("phone_number").isNotNull()).distinct()


def in_dialling_order(rows: DataFrame, *ties: str) -> DataFrame:
    """New loads first, then those never called, those not called for longest, and the largest balances."""
    return rows.orderBy(F.desc("new_load"), F.desc_nulls_first("days_last_called"), F.desc_nulls_last("outstanding_balance"), *ties)


def daily_call_list(tables, cfg, accounts: DataFrame | None = None) -> DataFrame:
    """Today's call list: a row per account to call and number to dial, sorted for dialling."""
    accounts = tables.shared("accounts_to_call", lambda: accounts_to_call(tables, cfg)) if accounts is None else accounts
    rows = accounts.join(usable_numbers(tables.phone), "contact_id")
    return in_dialling_order(rows, "account_id", "phone_number").select(
        "account_id", "phone_number", "portfolio", "new_load", "days_last_called", "outstanding_balance"
    )


def accounts_without_number(tables, cfg, accounts: DataFrame | None = None) -> DataFrame:
    """Accounts to call whose contact has no usable number, sorted as the call list is."""
    accounts = tables.shared("accounts_to_call", lambda: accounts_to_call(tables, cfg)) if accounts is None else accounts
    return in_dialling_order(accounts.join(usable_numbers(tables.phone), "contact_id", "left_anti"), "account_id")


def write_call_list(spark: SparkSession, tables, cfg, out_root: str) -> DataFrame:
    """Write the call list to ``call_list`` and the accounts without a number to ``no_number``; returns the list as written."""
    accounts = staged(accounts_to_call(tables, cfg), "to-call")
    export_report(accounts_without_number(tables, cfg, accounts), f"{out_root}/no_number")
    export_report(daily_call_list(tables, cfg, accounts), f"{out_root}/call_list")
    return in_dialling_order(spark.read.parquet(f"{out_root}/call_list"), "account_id", "phone_number")
