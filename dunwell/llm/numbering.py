"""Gapless numbers within groups, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 512


def numbered(rows: DataFrame, group: str, by: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 in column ``name``.

    Rows are dealt over buckets by a hash of all their columns but maps; each bucket is numbered on its own and starts where the
    ones before it end. A group of any size is spread over all buckets, rows without a value of ``by`` too. The order within a
    group is by bucket, then ``by``, then the hash, so a task that runs again gives every row the same number.
    """
    hashed = F.xxhash64(*(f"`{c}`" for c, kind in rows.dtypes if "map<" not in kind))
    dealt = rows.withColumn("_hash", hashed).withColumn("_bucket", F.pmod("_hash", F.lit(BUCKETS)).cast("int"))
    ahead = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select("_group", "_of", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_ahead"))
    own = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(by, "_hash"))
    joined = dealt.withColumn("_own", own).join(sizes, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_of")))
    return joined.withColumn(name, F.col("_ahead") + F.col("_own") - 1).drop("_hash", "_bucket", "_group", "_of", "_ahead", "_own")
