"""Lasting tables that are never overwritten: each run writes new files, then publishes them with one row in a log.

A reader sees the files of finished runs only. A run that stops before its row is written leaves files that nothing refers to,
and can simply be started again. One run at a time may add to a folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession


class RunLog:
    """The runs of one folder. ``fields`` (a DDL string) says what each of them records besides run_no and data."""

    def __init__(self, spark: SparkSession, folder: str, fields: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.schema = f"run_no int, data string, {fields}"

    def runs(self) -> list[Row]:
        """The finished runs in order. Their number grows with the calendar, not with the data."""
        try:
            rows = self.spark.read.schema(self.schema).parquet(f"{self.folder}/log").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(rows, key=lambda run: run.run_no)

    def new_data(self) -> str:
        """A name under ``<folder>/data`` that no other run has."""
        return f"run={uuid.uuid4().hex[:16]}"

    def publish(self, data: str | None, *values) -> Row:
        """End a run: record its files and the values of its fields."""
        runs = self.runs()
        run = (runs[-1].run_no + 1 if runs else 1, data, *values)
        row = self.spark.createDataFrame([run], self.schema)
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        return Row(*row.columns)(*run)
