"""Running streaming queries to completion and writing complete-mode results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_scalable_state_store(spark: SparkSession) -> None:
    """Keep de-duplication state in RocksDB (on local disk, checkpointed) unless the cluster chose a provider.

    The default provider holds all state in executor memory; the set of seen
    call ids grows with the data, so it belongs in RocksDB.
    """
    current = spark.conf.get(STATE_STORE_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def publish_each_batch(path: str):
    """foreachBatch writer for complete mode: each batch adds the whole current result to ``path`` as a folder of its own.

    The result is bounded by the calendar and written as one file, which appears at once, so a reader finds either
    the whole result or the one before. Only the finished rows come together in the task that writes it; the
    aggregates keep a task for each partition of their state. Replaying a batch after a failure adds the same
    result again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.parquet(f"{path}/version={batch_id:012d}-{uuid.uuid4().hex[:8]}")

    return write


def latest_result(spark: SparkSession, path: str) -> DataFrame:
    """What the last finished batch published under ``path``."""
    versions = spark.read.parquet(path)
    last = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == last).drop("version")


def file_stream(spark: SparkSession, schema, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder, read with the declared schema.

    ``files_per_batch`` caps the files per micro-batch; by default each batch
    takes every file that has arrived.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_until_caught_up(writers) -> None:
    """Start each stream writer with an available-now trigger and wait until all input present is processed."""
    started = []
    for w in writers:
        started.append(w.trigger(availableNow=True).start())
    for q in started:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
