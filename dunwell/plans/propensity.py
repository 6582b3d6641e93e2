"""How likely each account is to pay soon, learned from how accounts like it behaved before.

A logistic regression is trained on earlier scoring dates, each followed by a full window in which payments could come in.
At every date the features use only rows that had been loaded by then, so a score never sees what came later.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwell.functions.dates import in_utc_range, ntz
from dunwell.functions.rules import is_closed
from dunwell.functions.text import fold
from dunwell.operators.history import as_of, current_rows, holding_assignments, latest_version
from dunwell.operators.payments import credited_accounts, payments_only
from dunwell.sources.sinks import staged
from dunwell.sources.tables import Tables

READ = ("account", "phone_call", "payment_plan", "agency_assignment", "payment_transaction", "payment_allocation")
SCORED_AT = datetime(2026, 4, 1)
WINDOW_DAYS = 90
# Earlier scoring dates to learn from, one window apart.
LESSONS = 3


def known_by(tables, at: datetime) -> Tables:
    """The tables as loaded by an instant: later rows are missing, and versions that ended later are still open."""
    frames = {}
    for name in READ:
        rows = tables[name].where(F.col("effective_start") <= ntz(at))
        if "effective_end" in rows.columns:
            rows = rows.withColumn("effective_end", F.when(F.col("effective_end") <= ntz(at), F.col("effective_end")))
        frames[name] = rows
    return Tables.of(tables.spark, **frames)


def payers(tables, start: datetime, end: datetime) -> DataFrame:
    """Accounts credited with a payment posted in [start, end)."""
    pays = payments_only(tables.payment_transaction.where(in_utc_range("posted_at", start, end))).select("transaction_id")
    return credited_accounts(pays, tables.payment_allocation).select("account_id").distinct()


def features(tables, cfg, at: datetime) -> tuple[DataFrame, list[str]]:
    """Every account with a version valid at an instant and what was known about it then, and the names of the features."""
    known = known_by(tables, at)
    accounts = latest_version(as_of(known.account, at), "account_id", ["stage", "outsourcing", "outstanding_balance"])
    recent = ntz(at - timedelta(days=WINDOW_DAYS))
    pays = payments_only(known.payment_transaction).where(F.col("posted_at") < ntz(at)).select("transaction_id", "posted_at")
    paid = credited_accounts(pays, known.payment_allocation).groupBy("account_id").agg(
        F.count("*").alias("payments"), F.count(F.when(F.col("posted_at") >= recent, 1)).alias("recent_payments")
    )
    # Repeated loads of a call count once; an account's calls are reduced within each task first.
    calls = known.phone_call.where(in_utc_range("created_at", at - timedelta(days=WINDOW_DAYS), at)).groupBy("account_id").agg(
        F.countDistinct("call_id").alias("calls"),
        F.countDistinct(F.when(fold("disposition") == "promise to pay", F.col("call_id"))).alias("promises"),
    )
    plans = known.payment_plan.where(F.col("created_at") < ntz(at)).groupBy("account_id").agg(
        F.count("*").alias("plans"), F.count(F.when(fold("status") == "active", 1)).alias("active_plans")
    )
    placed = holding_assignments(current_rows(known.agency_assignment)).select("account_id", F.lit(1).alias("placed")).distinct()
    rows = accounts
    for facts in (paid, calls, plans, placed):
        rows = rows.join(facts, "account_id", "left")
    counts = ["payments", "recent_payments", "calls", "promises", "plans", "active_plans"]
    columns = {
        **{name: F.log1p(F.coalesce(name, F.lit(0))) for name in counts},
        "balance": F.log1p(F.greatest(F.coalesce("outstanding_balance", F.lit(0)), F.lit(0)).cast("double")),
        "placed": F.coalesce("placed", F.lit(0)).cast("double"),
        "outsourced": F.coalesce((F.col("outsourcing") == 1).cast("double"), F.lit(0.0)),
        "closed": F.coalesce(is_closed("stage", cfg).cast("double"), F.lit(0.0)),
    }
    return rows.select("account_id", *(value.alias(name) for name, value in columns.items())), [*columns]


def payment_propensity(tables, cfg, at: datetime = SCORED_AT) -> DataFrame:
    """Each account's probability of paying within the window after ``at``, and whether it then did.

    Needs at least one account that paid and one that didn't at the earlier dates; otherwise every account gets one half.
    """
    window = timedelta(days=WINDOW_DAYS)
    known, lessons = known_by(tables, at), None
    for back in range(1, LESSONS + 1):
        then = at - back * window
        rows, names = features(tables, cfg, then)
        rows = rows.join(payers(known, then, then + window).withColumn("label", F.lit(1.0)), "account_id", "left").fillna(0.0, ["label"])
        lessons = rows if lessons is None else lessons.unionByName(rows)
    gather = VectorAssembler(inputCols=names, outputCol="features")
    lessons = staged(lessons, "lessons")
    rows, _ = features(tables, cfg, at)
    score = F.lit(0.5)
    if lessons.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-9).fit(gather.transform(lessons))
        rows = model.transform(gather.transform(rows))
        score = vector_to_array("probability")[1]
    paid = payers(tables, at, at + window).withColumn("paid", F.lit(True))
    return rows.select("account_id", score.alias("score")).join(paid, "account_id", "left").fillna(False, ["paid"])
