"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dunwell.session import work_folder


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new folder and read them back, so later jobs neither repeat the work nor lose it."""
    folder = work_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
