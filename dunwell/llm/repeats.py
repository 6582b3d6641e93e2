"""Shared first step of the repeat finders: which stretches of a text can repeat at all.

Every window of a text holds one or more anchors: short grams whose hash is the smallest of the window. Equal
windows hold equal anchors at equal places, so a window whose anchors occur once in the corpus is unique. Only
anchors are shuffled, a small share of all positions, and what remains holds all repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunwell.llm import hashing

#: The values of each text's positions (words or bytes) and where each text starts among them.
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def keyed(docs: DataFrame, *more: Column) -> DataFrame:
    """doc_id, its text as bytes, and a key of both: rows equal in both are one document, others are apart."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(F.col("doc_id").cast("long"), text).alias("key"), *more)


def grams_within_texts(symbols: np.ndarray, offsets: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the gram at each position; the largest value where it would leave its text."""
    hashes = hashing.Spans(symbols).all(gram)
    hashes[~hashing.inside_texts(len(symbols), offsets, gram)] = hashing.TOP
    return hashes


def spread(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Group values of their own for rows that need no partner, so they never pile up in one group."""
    return hashing.mix(keys.view(np.uint64) ^ hashing.mix(at.astype(np.uint64) + hashing.BASE)).view(np.int64)


def repeated_anchors(docs: DataFrame, symbols: Symbols, window: int, gram: int) -> DataFrame:
    """key, anchors: per document the positions of anchor grams that occur more than once in the corpus.

    Within a slice of texts only one of equal anchors goes to its group; the others are known to repeat.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in hashing.text_slices(batches, "text"):
            values, starts = symbols(data, offsets)
            grams = grams_within_texts(values, starts, gram)
            at = hashing.anchors(grams, window - gram + 1)
            if not len(at):
                continue
            doc = np.searchsorted(starts, at, "right") - 1
            key, at_in_doc = np.asarray(rows.column("key"))[doc], at - starts[doc]
            _, first, group, count = np.unique(grams[at], return_index=True, return_inverse=True, return_counts=True)
            known = count[group] > 1
            later = np.ones(len(at), bool)
            later[first] = False
            group_key = np.where(later, spread(key, at_in_doc), grams[at].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(group_key), pa.array(key), pa.array(at_in_doc.astype(np.int32)), pa.array(known)], ["gram", "key", "at", "known"])

    found = docs.select("key", "text").mapInArrow(find, "gram long, key long, at int, known boolean")
    many = F.count(F.lit(1)).over(Window.partitionBy("gram")) > 1
    return found.withColumn("many", many).where("known or many").groupBy("key").agg(F.collect_set("at").alias("anchors"))


def with_lists(docs: DataFrame, lists: DataFrame) -> DataFrame:
    """The documents with what was found for their key, or null. Both uses in one plan share one shuffle of the texts."""
    return docs.join(lists, "key", "left")


def near_anchors(lists: pa.Array, starts: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Which positions start a window that holds a whole listed anchor, over the texts of a slice end to end."""
    steps = np.zeros(int(starts[-1]) + 1, np.int64)
    flat = np.asarray(lists.flatten(), dtype=np.int64)
    doc = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    at = flat + starts[doc]
    np.add.at(steps, np.maximum(at - (window - gram), starts[doc]), 1)
    np.add.at(steps, at + 1, -1)
    return np.cumsum(steps[:-1]) > 0


def runs(flags: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of each run of true flags; a run ends with its text."""
    first, last = flags.copy(), flags.copy()
    first[1:] &= ~flags[:-1]
    last[:-1] &= ~flags[1:]
    cuts = starts[(starts > 0) & (starts < len(flags))]
    first[cuts] = flags[cuts]
    last[cuts - 1] = flags[cuts - 1]
    begin = np.flatnonzero(first)
    return begin, np.flatnonzero(last) + 1 - begin


def covered(length: int, found: pa.ListScalar, window: int) -> np.ndarray:
    """Which of a text's positions lie in one of the windows given as runs (start, n) of starts."""
    start, n = (np.asarray(found.values.field(c)).astype(np.int64) for c in ("start", "n"))
    steps = np.bincount(start, minlength=length + 1) - np.bincount(np.minimum(length, start + n - 1 + window), minlength=length + 1)
    return np.cumsum(steps[:-1]) > 0
