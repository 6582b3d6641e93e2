"""Business rules of the collection reports, as Column expressions.

Every rule is a ladder of ``when`` branches evaluated first-match-wins; a NULL
condition does not match. Labels keep their historical spelling (including
'Monhts' and the leading blank of ' Tele Calling') because users filter on them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunwell.functions.dates import date_lit
from dunwell.functions.text import col, contains_any_ci, contains_ci, flag_is, fold, folded_in

# Ageing bucket labels, in ladder order: sentinel, closed, eight day ranges, unknown.
NO_ACTIVITY = "08. No Agent Activity"
CLOSED_BUCKET = "10. Closed"
UNKNOWN_BUCKET = "09. Unknown"
AGE_RANGES = (
    (0, 7, "00. Less Than 1 Week"),
    (8, 14, "01. 1 Week to 2 Weeks"),
    (15, 21, "02. 2 Weeks to 3 Weeks"),
    (22, 30, "03. 3 Weeks to 1 Months"),
    (31, 60, "04. 1 Month to 2 Months"),
    (61, 90, "05. 2 Months to 3 Months"),
    (91, 120, "06. 3 Monhts to 4 Months"),
)
OLDEST_BUCKET = (121, "07. More than 4 Months")

DEBT_SERVICING = "Debt Servicing"
DEBT_PURCHASE = "Debt Purchase"
OUTSOURCE = "Outsource"
IN_HOUSE = "In House"
RESTING = "RESTING"
INACTIVE = "INACTIVE"
SETTLED_IN_HOUSE = "SETTLED IN HOUSE"
SETTLED_OUTSOURCE = "SETTLED OUTSOURCE"
PORTAL, GATEWAY, TELE = "Payment Portal", "Payment Gateway", " Tele Calling"
INSTALLMENTS, FULL_SETTLEMENT, ONE_OFF = "Installments", "Full Settlement", "One Off Payment"


def is_closed(stage: str | Column, cfg) -> Column:
    return folded_in(stage, cfg.closed_stages)


def display_name(reporting: str | Column = "reporting_name", base: str | Column = "base_name") -> Column:
    """A portfolio's display name: its reporting name, else its base name."""
    return F.coalesce(col(reporting), col(base))


def business_line(name: str | Column, is_servicing: str | Column) -> Column:
    """'Debt Servicing' if the name contains SVC or the servicing flag is yes, else 'Debt Purchase'."""
    return F.when(contains_ci(name, "svc") | flag_is(is_servicing, "yes"), DEBT_SERVICING).otherwise(DEBT_PURCHASE)


def work_unit(outsourcing: str | Column) -> Column:
    """Exactly 1 means placed with an agency; anything else (NULL, 0, 2) is in house."""
    return F.when(col(outsourcing) == 1, OUTSOURCE).otherwise(IN_HOUSE)


def days_to(d: str | Column, today: date) -> Column:
    """Signed days from d to today (midnights crossed)."""
    return F.datediff(date_lit(today), F.to_date(col(d))).cast("long")


def recency_bucket(d: str | Column, stage: str | Column, cfg) -> Column:
    """Ageing label of a local date relative to cfg.today (first match wins)."""
    d = F.to_date(col(d))
    days = days_to(d, cfg.today)
    ladder = F.when(F.year(d) == 1900, NO_ACTIVITY).when(is_closed(stage, cfg), CLOSED_BUCKET)
    for lo, hi, label in AGE_RANGES:
        ladder = ladder.when(days.between(lo, hi), label)
    return ladder.when(days >= OLDEST_BUCKET[0], OLDEST_BUCKET[1]).otherwise(UNKNOWN_BUCKET)


def last_action_date(call_date: str | Column, plan_date: str | Column) -> Column:
    """The later of the last call and last plan local dates; the call wins ties.

    A missing date compares as 1900-01-01, so a stored sentinel call beats no plan.
    """
    sentinel = date_lit(date(1900, 1, 1))
    c, p = F.to_date(col(call_date)), F.to_date(col(plan_date))
    return F.when(F.coalesce(c, sentinel) >= F.coalesce(p, sentinel), c).otherwise(p)


def days_since_action(action_date: str | Column, stage: str | Column, cfg) -> Column:
    """0 if closed, never_days if never actioned, else days to today."""
    return (
        F.when(is_closed(stage, cfg), F.lit(0).cast("long"))
        .when(col(action_date).isNull(), F.lit(cfg.never_days).cast("long"))
        .otherwise(days_to(action_date, cfg.today))
    )


def days_or_never(d: str | Column, cfg) -> Column:
    """Days to today, never_days when there is no date."""
    return F.coalesce(days_to(d, cfg.today), F.lit(cfg.never_days).cast("long"))


def yes_no(cond: Column) -> Column:
    return F.when(cond, "Yes").otherwise("No")


def agency_label(agency_name: str | Column, started_at: str | Column, stage: str | Column, cfg) -> Column:
    """Who works an account: the agency if placed, RESTING between agencies, else the house team."""
    return (
        F.when(col(agency_name).isNotNull() & col(started_at).isNotNull(), col(agency_name))
        .when(fold(stage) == cfg.outsourcing_stage, RESTING)
        .otherwise(cfg.house_label)
    )


def with_country_code(label: str | Column, cfg) -> Column:
    """'<country code> - <label>'; NULL label gives NULL."""
    return F.concat(F.lit(f"{cfg.country_code} - "), col(label))


def caller_type(owner: str | Column, cfg) -> Column:
    """'Dialler' if the owner is a listed dialer user or matches any dialer pattern, else 'Agent'."""
    return F.when(
        folded_in(owner, cfg.dialer_names) | contains_any_ci(owner, cfg.dialer_patterns), "Dialler"
    ).otherwise("Agent")


def plan_channel(from_portal: str | Column, from_gateway: str | Column) -> Column:
    return F.when(col(from_portal) == 1, PORTAL).when(col(from_gateway) == 1, GATEWAY).otherwise(TELE)


def installment_amount(count: str | Column, single: str | Column, regular: str | Column) -> Column:
    """The single amount for a one-instalment plan, else the regular amount (NULL count too)."""
    return F.when(col(count) == 1, col(single)).otherwise(col(regular))


def below_ratio(numerator: str | Column, amount: str | Column, cfg) -> Column:
    """IIF(amount <= 0, 0, numerator / amount) < ratio, written without division.

    A zero or negative amount gives ratio 0, which is below; a NULL on either
    side is not below.
    """
    a, n = col(amount), col(numerator)
    return (a <= 0) | (n < F.lit(cfg.settlement_ratio) * a)


def payment_type(plan_id, installments, is_partial, debt_amount, amount, cfg) -> Column:
    """Instalment, full settlement or one-off: from the matched plan, else from the debt ratio."""
    n = col(installments)
    with_plan = (
        F.when(n > 1, INSTALLMENTS)
        .when((n == 1) & flag_is(is_partial, "no"), FULL_SETTLEMENT)
        .when((n == 1) & (flag_is(is_partial, "yes") | col(is_partial).isNull()), ONE_OFF)
    )
    without_plan = F.when(below_ratio(debt_amount, amount, cfg), FULL_SETTLEMENT).otherwise(INSTALLMENTS)
    return F.when(col(plan_id).isNotNull(), with_plan).otherwise(without_plan)


def settled_flag(balance, amount, cfg) -> Column:
    """'Yes' if nothing is outstanding or the balance is under ratio x the payment."""
    return yes_no((col(balance) <= 0) | below_ratio(balance, amount, cfg))


def payment_owner(plan_id, commission_owner, agency_name, started_at, stage, cfg) -> Column:
    """Who a payment is credited to.

    With a matched plan: its commission owner, or the prefixed house label when
    the owner is missing or a house pool. Without a plan: the prefixed agency label.
    """
    owner = col(commission_owner)
    house = F.lit(f"{cfg.country_code} - {cfg.house_label}")
    plan_owner = F.when(owner.isNull() | contains_any_ci(owner, cfg.house_owner_patterns), house).otherwise(owner)
    return F.when(col(plan_id).isNotNull(), plan_owner).otherwise(
        with_country_code(agency_label(agency_name, started_at, stage, cfg), cfg)
    )


def agency_outcome(total_payments, stage, unit, agency, cfg) -> Column:
    """Month-end outcome label of an account for agency performance.

    Closed with no payments: INACTIVE; closed with payments: settled by unit;
    in-house: the house label; outsourced but unplaced: RESTING; else the agency.
    A NULL total skips the closed rules.
    """
    total, closed, u = col(total_payments), is_closed(stage, cfg), fold(unit)
    return (
        F.when((total == 0) & closed, INACTIVE)
        .when((total != 0) & closed & (u == "in house"), SETTLED_IN_HOUSE)
        .when((total != 0) & closed & (u == "outsource"), SETTLED_OUTSOURCE)
        .when(u == "in house", cfg.house_label)
        .when((u == "outsource") & (fold(agency) == cfg.house_label.lower()), RESTING)
        .otherwise(col(agency))
    )
