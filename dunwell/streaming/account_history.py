"""The versioned account history, built from full extracts of the account table applied in turn.

A version starts with the first extract that shows an account with these values and ends with the first one that doesn't.
Each run compares the versions still open with one extract. It writes the versions that are open after it, and those that
end with it, to new files; versions that ended earlier are never touched again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dunwell.functions.dates import ntz
from dunwell.sources.run_log import RunLog

RUN_FIELDS = "taken_at timestamp_ntz"
PERIOD = "effective_start timestamp_ntz, effective_end timestamp_ntz"


def _applied(runs: list[Row]) -> list[Row]:
    """The runs that make up the history: of several for one extract the last."""
    return [*{run.taken_at: run for run in runs}.values()]


def _versions(spark: SparkSession, log: RunLog, run: Row, columns: str, ended: bool) -> DataFrame:
    rows = spark.read.schema(f"{columns}, {PERIOD}, ended boolean").parquet(f"{log.folder}/data/{run.data}")
    return rows.where(F.col("ended") == ended).drop("ended")


def apply_extract(spark: SparkSession, folder: str, extract: DataFrame, taken_at: datetime, key: str = "account_id") -> None:
    """Add an extract taken at an instant, with one row per key, to the history in ``folder``.

    Values are compared exactly, null being equal to null. The latest extract may be applied again, which replaces
    what it did before; earlier ones may not. All extracts have the same columns. Rows without a key are left out.
    """
    log = RunLog(spark, folder, RUN_FIELDS)
    runs = _applied(log.runs())
    if runs and runs[-1].taken_at > taken_at:
        raise ValueError(f"an extract of {runs[-1].taken_at} has been applied; {taken_at} comes too late")
    before = [run for run in runs if run.taken_at < taken_at]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extract.schema)
    held = _versions(spark, log, before[-1], columns, False) if before else spark.createDataFrame([], f"{columns}, {PERIOD}")
    now, at = F.struct(*(F.col(f"new.`{c}`") for c in extract.columns)), ntz(taken_at)
    then = F.struct(*(F.col(f"old.`{c}`") for c in extract.columns))
    both = held.alias("old").join(extract.where(F.col(key).isNotNull()).alias("new"), F.col(f"old.{key}") == F.col(f"new.{key}"), "full")
    here, known = F.col(f"new.{key}").isNotNull(), F.col(f"old.{key}").isNotNull()
    same = here & known & now.eqNullSafe(then)
    start = F.when(same, F.col("old.effective_start")).otherwise(at)
    opened = F.when(here, F.struct(now.alias("row"), start.alias("effective_start"), F.lit(None).cast("timestamp_ntz").alias("effective_end"), F.lit(False).alias("ended")))
    closed = F.when(known & ~same, F.struct(then.alias("row"), F.col("old.effective_start").alias("effective_start"), at.alias("effective_end"), F.lit(True).alias("ended")))
    versions = both.select(F.explode(F.array_compact(F.array(opened, closed))).alias("v"))
    data = log.new_data()
    versions.select("v.row.*", "v.effective_start", "v.effective_end", "v.ended").write.partitionBy("ended").parquet(f"{log.folder}/data/{data}")
    log.publish(data, taken_at)


def read_history(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    """All versions with effective_start and effective_end, which is null while a version is open.

    ``columns`` are those of the extracts, as a DDL string.
    """
    log = RunLog(spark, folder, RUN_FIELDS)
    runs = _applied(log.runs())
    history = spark.createDataFrame([], f"{columns}, {PERIOD}")
    if runs:
        history = _versions(spark, log, runs[-1], columns, False)
        paths = [f"{log.folder}/data/{run.data}" for run in runs]
        ended = spark.read.schema(f"{columns}, {PERIOD}, run string, ended boolean").option("basePath", f"{log.folder}/data").parquet(*paths)
        history = history.unionByName(ended.where("ended").drop("ended", "run"))
    return history
