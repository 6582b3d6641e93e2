"""Live call activity: distinct calls and accounts per local date and hour bucket, from a stream of call loads.

The phone_call folder is read as a file stream. Two streaming aggregations
run side by side, one per distinct count, because a streaming aggregate
cannot count distinct values directly:

* calls: drop repeated call_id rows (state keyed by call_id), then count per
  (date, hour bucket);
* accounts: drop repeated (date, hour bucket, account_id) triples, then count.

Both keep their de-duplication state in the checkpoint, so a call loaded
again in a later batch, or a restart after a failure, counts nothing twice.
Each aggregate is small (one row per local hour of the calendar, bounded by
the time span, not by the data), so it is written in complete mode: every
batch publishes the whole current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwell.functions.dates import hour_bucket, local_ts
from dunwell.sources.schemas import SCHEMAS
from dunwell.streaming.runner import file_stream, latest_result, publish_each_batch, run_until_caught_up, use_scalable_state_store

KEYS = ["call_date", "time_bucket"]


def _labelled(stream: DataFrame, offset_hours: int) -> DataFrame:
    local = local_ts("created_at", offset_hours)
    return stream.select(
        "call_id", "account_id", F.to_date(local).alias("call_date"), hour_bucket(local).alias("time_bucket")
    )


def call_counts(stream: DataFrame, offset_hours: int) -> DataFrame:
    """Streaming: distinct call_id per local date and hour bucket."""
    return _labelled(stream, offset_hours).dropDuplicates(["call_id"]).groupBy(*KEYS).agg(F.count("*").alias("calls"))


def account_counts(stream: DataFrame, offset_hours: int) -> DataFrame:
    """Streaming: distinct non-NULL account_id per local date and hour bucket."""
    rows = _labelled(stream, offset_hours).where(F.col("account_id").isNotNull())
    return rows.dropDuplicates([*KEYS, "account_id"]).groupBy(*KEYS).agg(F.count("*").alias("accounts"))


def call_activity_stream(
    spark: SparkSession, phone_call_path: str, work_dir: str, offset_hours: int = 8, files_per_batch: int | None = None
) -> DataFrame:
    """Bring the live call-activity table up to date with every file under phone_call_path.

    ``work_dir`` holds the checkpoints and the result folders; running again
    with the same work_dir processes only files that arrived since. Returns
    the current result, read back from the written folders.
    """
    use_scalable_state_store(spark)
    root = work_dir.rstrip("/")
    stream = file_stream(spark, SCHEMAS["phone_call"], phone_call_path, files_per_batch)
    queries = [
        call_counts(stream, offset_hours)
        .writeStream.outputMode("complete")
        .foreachBatch(publish_each_batch(f"{root}/calls"))
        .option("checkpointLocation", f"{root}/checkpoints/calls"),
        account_counts(stream, offset_hours)
        .writeStream.outputMode("complete")
        .foreachBatch(publish_each_batch(f"{root}/accounts"))
        .option("checkpointLocation", f"{root}/checkpoints/accounts"),
    ]
    run_until_caught_up(queries)
    return current_call_activity(spark, root)


def current_call_activity(spark: SparkSession, work_dir: str) -> DataFrame:
    """The live table as last written: calls joined with accounts (0 where no call had an account)."""
    root = work_dir.rstrip("/")
    calls = latest_result(spark, f"{root}/calls")
    accounts = latest_result(spark, f"{root}/accounts")
    return calls.join(accounts, KEYS, "left").select(
        *KEYS, "calls", F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts")
    )
