"""Groups of documents with equal texts, through an extendible hash index kept in shared files.

Every distinct text has one entry in the index: its 64-bit key, its digest, the document that stays and the number of
copies. Entries lie in buckets by the leading bits of their keys. A directory with a slot for each value of those bits
names the bucket; while a bucket is overfull, the directory doubles and the bucket is split. Texts that share a key are told
apart by comparing their bytes. One task owns a bucket and answers all documents whose keys lie in its range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwell.llm.integer_vectors import literal
from dunwell.llm.tables import staged

#: Texts held by more than this share of all documents are so few that their entries go to every task.
COMMON_SHARE = 1024


def normalised(text: str | Column) -> Column:
    """The text with each run of blanks, tabs and line breaks replaced by one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def leading_bits(key: str, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit key, as a number from 0."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 1), 63 - bits).cast("int")


def build_directory(sizes: dict[int, int], bits: int, capacity: int) -> list[int]:
    """The bucket of each slot, given the number of entries for each value of the keys' first ``bits`` bits.

    Every bucket holds the keys that start with its own bits. One with more than ``capacity`` entries is split by the next
    bit; if the directory has no slots for that bit yet, it doubles first. A bucket that uses all ``bits`` stays as it is.
    """
    slots, depth, own = [0], 0, [0]
    while True:
        held = [0] * len(own)
        for value, n in sizes.items():
            held[slots[value >> (bits - depth)]] += n
        full = [b for b, n in enumerate(held) if n > capacity and own[b] < bits]
        if not full:
            return slots
        if any(own[b] == depth for b in full):
            slots, depth = [b for b in slots for _ in range(2)], depth + 1
        upper = {}
        for b in full:
            own[b] += 1
            own.append(own[b])
            upper[b] = len(own) - 1
        slots = [upper[b] if b in upper and slot >> (depth - own[b]) & 1 else b for slot, b in enumerate(slots)]


def find_copies(docs: DataFrame, capacity: int = 1 << 16) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 for every row of ``docs``, which has doc_id and text.

    Texts are equal if their ``normalised`` forms are. keep_id is the smallest doc_id of the group, group_size its number of rows.
    Rows equal in doc_id and text are kept or dropped together; a row without doc_id is kept only if no row of its
    group has one. ``capacity`` is the number of entries from which a bucket is split.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised("text").alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    # Copies are reduced to one row per task before they move; what moves is compared byte by byte, as a grouping key.
    groups = texts.groupBy("key", "text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    entries = staged(groups.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "entries")
    n, rows = entries.agg(F.count(F.lit(1)), F.coalesce(F.sum("group_size"), F.lit(0))).first()
    bits = math.ceil(math.log2(max(n / capacity, 1))) + 4
    sizes = {r[0]: r[1] for r in entries.groupBy(leading_bits("key", bits)).count().collect()}
    slots = build_directory(sizes, bits, capacity)
    bucket = literal(slots, "int")[leading_bits("key", len(slots).bit_length() - 1)]
    index = staged(entries.withColumn("bucket", bucket).repartition("bucket").sortWithinPartitions("bucket", "key"), "index")

    asked = staged(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "asked")
    common = F.col("group_size") * COMMON_SHARE > rows
    names = ["key", "text_sha256"]
    often = F.broadcast(index.where(common).drop("bucket"))
    rest = asked.join(often.select(*names), names, "left_anti").withColumn("bucket", bucket).repartition("bucket")
    found = rest.join(index.where(~common).repartition("bucket"), ["bucket", *names]).drop("bucket")
    found = found.unionByName(asked.join(often, names))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
