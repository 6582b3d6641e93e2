"""Vectors as whole numbers, so that sums and products are exact and the same in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components beyond this size could overflow a 64-bit sum of products.
LARGEST = 1 << 26


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """The rows with ``vector``, floor(scale * x) of each component x of ``embedding``, in place of that column.

    Rows take no part if their vector is null or has a component that is null, not finite, or beyond LARGEST once scaled.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * F.lit(float(scale)))
    rows = vectors.withColumn("vector", scaled).where(F.col("vector").isNotNull())
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST)))
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x).cast("int"))).drop("embedding")


def literal(values: list[int], kind: str = "bigint") -> Column:
    """A constant array, sent as one text so that long ones stay one expression."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
