"""Writing reports to folders and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dunwell.session import work_folder


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new folder that every executor can reach and read them back.

    Later jobs then neither repeat the work nor lose it with an executor.
    """
    folder = work_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def export_report(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None, mode: str = "errorifexists"
) -> str:
    """Write one report to its own new folder (an existing folder is an error unless ``mode`` says otherwise).

    Parquet keeps types exactly; csv writes a header row for spreadsheet users.
    A sorted report keeps its order within the written files because Spark
    writes each range partition in turn.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported report format {fmt!r}")
    return path


def read_report(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
