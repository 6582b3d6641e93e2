"""Assignment of rows to shards by jump consistent hashing (Lamping and Veach, 2014).

A key and the number of shards decide the shard; there is no table of shards. With one more shard, a row either stays
or moves into the new one, and only the share that the new shard needs moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwell.llm.numbering import numbered


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: follow its jumps to ever higher shards until one passes the end."""
    state, at, to = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    left = np.arange(len(keys))
    while len(left):
        at[left] = to[left]
        state[left] = state[left] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[left] >> np.uint64(33)).astype(np.float64) + 1
        to[left] = ((at[left] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        left = left[to[left] < shards]
    return at


def shard_of(key: str | Column, shards: int) -> Column:
    """The shard from 0 to ``shards`` - 1 of a key column of any type; all null keys share one shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy().view(np.uint64), shards).astype(np.int32))

    return place(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """All rows and columns, with shard, slot (gapless from 0 within the shard) and grown_shard (with one more shard).

    Columns of these names are replaced. Rows without a key form one key. Repeated rows each get a slot of their own.
    """
    rows = rows.drop("shard", "slot", "grown_shard")
    placed = rows.withColumn("shard", shard_of(key, shards)).withColumn("grown_shard", shard_of(key, shards + 1))
    return numbered(placed, "shard", key, "slot")
