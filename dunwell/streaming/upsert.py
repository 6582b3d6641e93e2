"""The call log kept as a lasting table, partitioned by local call date and brought up to date by separate runs.

Each run reads only the call rows loaded since the previous run, finds the local call dates they touch, recomputes the call
log of those dates from all call rows of the date, and publishes the new files together with the dates they replace. A touched
date whose recomputed log is empty is left without rows. Files of earlier runs stay as they are, so readers always see the
table as the last finished run left it, and a run stopped on the way is simply started again. The log of runs tells
what each one loaded and changed.

The set of touched dates is taken to the driver: it is bounded by the
calendar (one entry per day of the time span), not by the data.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dunwell.functions.dates import local_date, ntz
from dunwell.operators.calls import CALL_LOG_COLUMNS, call_log
from dunwell.operators.history import current_rows
from dunwell.sources.run_log import RunLog
from dunwell.sources.sinks import staged
from dunwell.sources.tables import Tables

CALL_LOG_SCHEMA = ", ".join(f"{c} {'bigint' if c == 'account_id' else 'date' if c in ('call_made_date', 'call_made_month') else 'string'}" for c in CALL_LOG_COLUMNS)

# What a run records: it covers loads before this instant; loaded_rows and the dates they touch; the rows that each
# date has now (dates without rows are left out); and the rows of the whole table after the run.
RUN_FIELDS = "loaded_before timestamp_ntz, loaded_rows long, dates array<date>, filled map<date, long>, table_rows long"


def _utc_bounds(dates: list[date], offset_hours: int) -> tuple[datetime, datetime]:
    lo = datetime.combine(min(dates), time()) - timedelta(hours=offset_hours)
    hi = datetime.combine(max(dates) + timedelta(days=1), time()) - timedelta(hours=offset_hours)
    return lo, hi


def _partitions(runs: list[Row]) -> dict[date, tuple[str, int]]:
    """date -> files and rows of the last run that wrote it."""
    current = {}
    for run in runs:
        for day in run.dates:
            current.pop(day, None)
            if day in run.filled:
                current[day] = (f"{run.data}/call_made_date={day.isoformat()}", run.filled[day])
    return current


def upsert_call_log(spark: SparkSession, tables: Tables, cfg, folder: str, loaded_before: datetime | None = None) -> Row:
    """Bring the call-log table in ``folder`` up to date with the calls loaded before an instant, and return the run's record.

    Without ``loaded_before`` the run takes everything there is. One that is already covered changes nothing and returns
    the record of the run that covered it; a run without new calls is recorded too.
    """
    log = RunLog(spark, folder, RUN_FIELDS)
    runs = log.runs()
    since = max((run.loaded_before for run in runs if run.loaded_before), default=None)
    if loaded_before and since and loaded_before <= since:
        return next(run for run in runs if run.loaded_before and run.loaded_before >= loaded_before)
    calls = tables.phone_call
    if loaded_before:
        calls = calls.where(F.col("effective_start") < ntz(loaded_before))
    new = calls if since is None else calls.where(F.col("effective_start") >= ntz(since))
    off = cfg.utc_offset_hours
    rows, last, dates = new.agg(
        F.count("*"), F.max("effective_start"), F.collect_set(local_date("created_at", off))
    ).first()
    loaded_before = loaded_before or (last + timedelta(microseconds=1) if last else since)
    data, filled = None, {}
    if dates:
        lo, hi = _utc_bounds(dates, off)
        touched = calls.where((F.col("created_at") >= ntz(lo)) & (F.col("created_at") < ntz(hi))).where(
            local_date("created_at", off).isin(dates)
        )
        # Rebalancing gives each task some whole dates, or a slice of a busy date, so files per date stay few without
        # sending any date to a single task. Unlike range partitioning, it needs no sample and computes the log once.
        rewritten = call_log(tables, cfg, calls=touched, period=False).hint("rebalance", F.col("call_made_date"))
        data = log.new_data()
        rewritten.write.partitionBy("call_made_date").parquet(f"{log.folder}/data/{data}")
        written = spark.read.schema(CALL_LOG_SCHEMA).parquet(f"{log.folder}/data/{data}")
        filled = {r[0]: r[1] for r in written.groupBy("call_made_date").count().collect()}
    kept = {day: n for day, (_, n) in _partitions(runs).items() if day not in dates}
    return log.publish(data, loaded_before, rows, sorted(dates), filled, sum(kept.values()) + sum(filled.values()))


def tables_for_loads_since(tables: Tables, cfg, since: datetime) -> Tables:
    """The part of the tables that runs over loads from ``since`` on need, written once for all of them.

    These are the calls loaded since then, all other calls of the local dates they touch, and the current accounts called.
    """
    calls, day = tables.phone_call, local_date("created_at", cfg.utc_offset_hours)
    late = F.col("effective_start") >= ntz(since)
    dates = calls.where(late).agg(F.collect_set(day)).first()[0]
    needed = calls.where(late | day.isin(dates)).select("account_id", "created_at", "owner", "outcome", "disposition", "effective_start")
    needed = staged(needed, "calls-of-late-loads")
    accounts = current_rows(tables.account).select("account_id", "portfolio_id", "account_number", "card_number", "effective_end")
    called = accounts.join(needed.select("account_id").distinct(), "account_id", "left_semi")
    return Tables.of(tables.spark, phone_call=needed, account=staged(called, "accounts-of-late-loads"), portfolio=tables.portfolio)


def catch_up_call_log(spark: SparkSession, tables: Tables, cfg, folder: str, first: datetime, later: list[datetime | None]) -> None:
    """A run up to ``first`` and one up to each later instant, with the results of runs started one by one.

    The first run may read the whole history. The later ones share what they need of it.
    """
    upsert_call_log(spark, tables, cfg, folder, first)
    recent = tables_for_loads_since(tables, cfg, first)
    for loaded_before in later:
        upsert_call_log(spark, recent, cfg, folder, loaded_before)


def read_call_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """The maintained call log as its last finished run left it, with its columns in report order."""
    log = RunLog(spark, folder, RUN_FIELDS)
    paths = [f"{log.folder}/data/{path}" for path, _ in _partitions(log.runs()).values()]
    if not paths:
        return spark.createDataFrame([], CALL_LOG_SCHEMA)
    table = spark.read.option("basePath", f"{log.folder}/data").schema(f"{CALL_LOG_SCHEMA}, run string").parquet(*paths)
    return table.select(*CALL_LOG_COLUMNS)


def call_log_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per finished run: rows loaded since the run before, call dates they touch, and rows in the table after it."""
    runs = [(r.run_no, r.loaded_rows, len(r.dates), r.table_rows) for r in RunLog(spark, folder, RUN_FIELDS).runs()]
    return spark.createDataFrame(runs, "run_no int, loaded_rows long, touched_dates long, table_rows long")
