"""Benchmark items that leaked into documents: size-partitioned MinHash containment search, in built-in functions only.

An item is contained in a document if the document has most of its word shingles. Items are partitioned by size, and the
size bound of a partition fixes how many of an item's smallest shingle hashes (its bottom-k MinHash signature) must
be looked up so that a document that contains the item has at least one of them. So the search misses nothing, however
long the document. What it finds is verified on the items' whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shingles of the items that are broadcast at once (8 bytes each); larger benchmarks are searched in blocks.
BLOCK_SHINGLES = 2_000_000


def words_of(text: str) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def with_shingles(rows: DataFrame, width: int, shorter: Iterable[int] = ()) -> DataFrame:
    """``rows`` with the hashes of their text's distinct shingles of ``width`` words, in place of the text.

    A text of fewer words has one shingle of them all, or none. Shingles of the widths ``shorter`` are added.
    """

    def shingles(words: Column) -> Column:
        def of_width(n: int, otherwise: Column) -> Column:
            every = F.transform(F.sequence(F.lit(0), F.size(words) - n), lambda at: F.xxhash64(*(F.get(words, at + k) for k in range(n))))
            return F.when(F.size(words) >= n, every).otherwise(otherwise)

        none = F.array().cast("array<bigint>")
        few = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(none)
        return F.concat(of_width(width, few), *(of_width(n, none) for n in shorter))

    # The words are bound as a lambda's variable, so a text is split once and not for each of its shingles.
    return rows.withColumn("shingles", F.array_distinct(F.transform(F.array(words_of("text")), shingles)[0])).drop("text")


def signature(shingles: Column, threshold: float) -> Column:
    """The smallest hashes of an item, as many as the largest item of its size partition (a power of two) needs."""
    size = F.size(shingles)
    upper = F.pow(F.lit(2.0), F.floor(F.log2(size)) + 1) - 1
    return F.slice(F.array_sort(shingles), 1, F.least(size, (F.floor((1 - threshold) * upper + 1e-9) + 1).cast("int")))


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """doc_id, item_id, containment: documents that hold at least ``threshold`` of an item's shingles.

    An item of fewer than ``width`` words is contained where all its words follow each other.
    Repeated items or documents give one row; null ids are kept as null, null and empty texts match nothing. Other
    columns are ignored.
    """
    items = items.select("item_id", "text", F.least(F.size(words_of("text")), F.lit(width)).alias("words")).where("text is not null").distinct()
    items = with_shingles(items, width).where(F.size("shingles") > 0)
    total, widths = items.agg(F.sum(F.size("shingles")), F.collect_set("words")).first()
    items = items.select("item_id", F.col("shingles").alias("item"), F.xxhash64("item_id", "shingles").alias("item_key"))
    blocks = max(1, math.ceil((total or 0) / BLOCK_SHINGLES))
    texts = with_shingles(docs.select("doc_id", "text").where("text is not null"), width, sorted({*widths} - {width}))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod("item_key", F.lit(blocks)) == block)
        lookup = part.select("item_key", F.explode(signature(F.col("item"), threshold)).alias("shingle"))
        hits = texts.select("doc_id", "shingles", F.explode("shingles").alias("shingle")).join(F.broadcast(lookup), "shingle")
        common = F.size(F.array_intersect("item", "shingles")) / F.size("item")
        hits = hits.join(F.broadcast(part), "item_key").select("doc_id", "item_id", common.alias("containment")).where(F.col("containment") >= threshold)
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
