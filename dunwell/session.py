"""Session settings the jobs rely on, and the shared work folder.

Jobs that cut lineage or keep state (streams, upserts, staged month-end
tables) write under the folder the cluster names in ``spark.checkpoint.dir``.
That setting is read from the session; ``ensure_checkpoint_dir`` sets one only
where it is unset (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails loudly when none is configured."""
    value = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; set it to a folder every executor can reach")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when the session names none."""
    value = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        spark.conf.set(CHECKPOINT_KEY, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        value = fallback
    return value.rstrip("/")


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run of one job.

    A session in local mode with no checkpoint folder gets a new folder under
    the system temporary folder; on a cluster the setting is required.
    """
    if is_local(spark) and not (
        spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    ):
        ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="dunwell-"))
    return f"{checkpoint_dir(spark)}/dunwell/{name}-{uuid.uuid4().hex[:12]}"


# Settings the reports rely on. Adaptive execution re-plans joins from real sizes and splits skewed
# partitions (the hot account); the compression factor makes the planner's size estimate of a
# Parquet scan (taken from compressed file sizes) conservative before it considers a broadcast.
REPORT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.fileCompressionFactor": "4.0",
}


def tune_for_reports(spark: SparkSession) -> None:
    """Apply REPORT_SETTINGS."""
    for key, value in REPORT_SETTINGS.items():
        spark.conf.set(key, value)
