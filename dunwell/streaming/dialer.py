"""Live talk time of one dialer portfolio, from a stream of dialer calls.

dialer_call is read as a file stream; the contact list, interactions and
wrap-up codes are static tables joined to each batch (stream-static joins).
List membership is reduced to one weight per list key (see
``operators.dialer``) and staged with the qualifying interactions once per
run, so batches join compact tables and never multiply rows by list pairs.
The aggregate has one row per UTC date and wrap-up code, bounded by the
calendar and the code list, and is written in complete mode; the checkpoint
makes a restart resume without counting a batch twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwell.functions.text import fold
from dunwell.operators.dialer import connected_call_rows, list_pair_weights, qualifying_interactions
from dunwell.sources.sinks import export_report
from dunwell.sources.schemas import SCHEMAS
from dunwell.streaming.runner import file_stream, latest_result, publish_each_batch, run_until_caught_up


def talk_time_aggregate(rows: DataFrame) -> DataFrame:
    w = F.col("weight")
    return rows.groupBy("call_date", fold("wrapup_code").alias("_code")).agg(
        F.min("wrapup_code").alias("wrapup_code"),
        F.sum(w).cast("long").alias("cnt_connected_all"),
        F.sum(F.col("connected_sec").cast("long") * w).alias("talk_sec"),
    )


def stage_static_inputs(spark: SparkSession, tables, cfg, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the static sides of the stream once per run: list weights of the portfolio and qualifying talk.

    Every micro-batch joins against these compact, pre-filtered tables
    instead of re-aggregating the contact list and rescanning all
    interactions.
    """
    weights = list_pair_weights(tables.dial_list, cfg.dialer_portfolio)
    talk = qualifying_interactions(tables.interaction, cfg).where(F.col("connected_ms") > 0)
    export_report(weights, f"{folder}/weights")
    export_report(talk, f"{folder}/interaction")
    return spark.read.parquet(f"{folder}/weights"), spark.read.parquet(f"{folder}/interaction")


def talk_time_stream(
    spark: SparkSession, tables, cfg, dialer_call_path: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Bring the live talk-time table up to date with every file under dialer_call_path; every placed date counts.

    Returns the current table read back from ``work_dir``; running again with
    the same work_dir processes only files that arrived since. The static
    inputs are staged afresh for each run, so a restart sees the current
    contact list and interactions.
    """
    root = work_dir.rstrip("/")
    stream = file_stream(spark, SCHEMAS["dialer_call"], dialer_call_path, files_per_batch)
    weights, talk = stage_static_inputs(spark, tables, cfg, f"{root}/static-{uuid.uuid4().hex[:12]}")
    rows = connected_call_rows(stream.join(weights, "list_key", "inner"), talk, tables.ref_code, cfg, ("weight",))
    writer = (
        talk_time_aggregate(rows).writeStream.outputMode("complete")
        .foreachBatch(publish_each_batch(f"{root}/talk_time"))
        .option("checkpointLocation", f"{root}/checkpoints/talk_time")
    )
    run_until_caught_up([writer])
    return current_talk_time(spark, root)


def current_talk_time(spark: SparkSession, work_dir: str) -> DataFrame:
    return latest_result(spark, f"{work_dir.rstrip('/')}/talk_time").select(
        "call_date", "wrapup_code", "cnt_connected_all", "talk_sec"
    )
