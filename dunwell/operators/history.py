"""Versioned tables and first/last rows per key.

Account and agency-assignment rows are versions: a version is valid for
``effective_start <= t < effective_end`` and current while ``effective_end``
is NULL. Parquet has no time travel, so "as of" is a filter on those columns.

"First/last row per key, ties kept" is a window bound for keys with few rows
each, or, for keys that may be hot, a partial aggregate joined back on the key
and the time, which spreads a key holding a large share of the rows over many
tasks instead of landing in one window partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwell.functions.dates import ntz
from dunwell.functions.text import fold


def current_rows(df: DataFrame) -> DataFrame:
    """Versions still open: what a plain read of the versioned table sees."""
    return df.where(F.col("effective_end").isNull())


def as_of(df: DataFrame, at: datetime) -> DataFrame:
    """Versions valid at instant ``at``: start <= at and (end NULL or end > at)."""
    t = ntz(at)
    return df.where((F.col("effective_start") <= t) & (F.col("effective_end").isNull() | (F.col("effective_end") > t)))


def extreme_per_key(df: DataFrame, keys: list[str], ts: str, latest: bool = True, spread: bool = True) -> DataFrame:
    """Rows of df at the latest (or earliest) non-NULL ``ts`` of their key; ties all kept.

    Rows with a NULL key or time never match. By default (``spread``) the
    bound is a partial aggregate joined back on (keys, ts): a key holding a
    large share of the rows is reduced map-side and its rows are hashed over
    many tasks by time, and adaptive execution splits a hot (key, time). Pass
    ``spread=False`` only for keys known to hold a handful of rows each: the
    bound is then a window over the key, one scan instead of two.
    """
    agg = F.max if latest else F.min
    not_null = F.col(ts).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    base = df.where(not_null)
    if spread:
        bound = base.groupBy(*keys).agg(agg(ts).alias(ts))
        return base.join(bound, [*keys, ts], "inner")
    bound = agg(ts).over(Window.partitionBy(*keys))
    return base.withColumn("__bound", bound).where(F.col(ts) == F.col("__bound")).drop("__bound")


def latest_version(versions: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key: ``columns`` of its version with the largest effective_start, found by a partial aggregate."""
    newest = F.max(F.struct("effective_start", *columns)).alias("_newest")
    return versions.where(F.col(key).isNotNull()).groupBy(key).agg(newest).select(key, *(F.col(f"_newest.`{c}`").alias(c) for c in columns))


def holding_assignments(assignments: DataFrame) -> DataFrame:
    """The placement currently working each account.

    For each account, take its versions with the latest non-NULL started_at;
    keep those in progress with no end date. A newer placement that ended hides
    an older one still in progress. Ties on started_at can give several rows.
    """
    latest = extreme_per_key(assignments, ["account_id"], "started_at", latest=True)
    return latest.where((fold("status") == "in progress") & F.col("ended_at").isNull())
