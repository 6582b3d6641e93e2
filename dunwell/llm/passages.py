"""Removal of word passages that occur earlier in the corpus, by prefix-partitioned suffix trees.

Suffixes are split by prefixes of two lengths. Short prefixes (anchor grams of five words) come first: a prefix with
a single suffix is a leaf near the root and is dropped. Suffixes below a shared prefix are split again by a prefix as
long as the window. A node at that depth with several leaves is a repeated window, and its first leaf in corpus order is
kept; runs of such windows in a text are its maximal repeats. Groups of either level are sorted and scanned by Spark,
which spills, so none has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwell.llm import hashing, repeats

GRAM = 5


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashing.words(data, offsets, hashing.PLAIN_WORDS)


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, text, n_words, n_removed: each document without the words of passages that start earlier.

    Words are runs of anything but ASCII white space. A word goes if a window of ``window`` words that covers it also
    starts earlier: in a document of smaller doc_id, or further up in the same one. Windows are judged on the input.
    The text left is the kept words joined by single spaces. A null or empty text has no words; a null doc_id comes
    before all others; rows equal in doc_id and text are one document. Other columns are ignored.
    """
    texts = repeats.keyed(docs)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each first window of a slice, and one for each run of windows known to be later ones."""
        for rows, data, offsets in hashing.text_slices(batches, "text"):
            if rows.column("anchors").null_count == rows.num_rows:
                continue
            values, starts = plain_words(data, offsets)
            near = repeats.near_anchors(rows.column("anchors"), starts, window, GRAM)[: max(0, len(values) - window + 1)]
            at = np.flatnonzero(near & hashing.inside_texts(len(values), starts, window))
            if not len(at):
                continue
            prefix = hashing.Spans(values).of(at, at + window)
            doc = np.searchsorted(starts, at, "right") - 1
            key = np.asarray(rows.column("key"))
            doc_id = np.asarray(rows.column("doc_id").fill_null(-(2**63)))
            order = np.lexsort((key[doc], at - starts[doc], doc_id[doc], prefix))
            new = np.r_[True, prefix[order[1:]] != prefix[order[:-1]]]
            first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
            later = np.zeros(len(at), bool)
            later[order] = (key[doc[order]] != key[doc[first]]) | (at[order] - starts[doc[order]] != at[first] - starts[doc[first]])
            flags = np.zeros(len(values), bool)
            flags[at[later]] = True
            begin, length = repeats.runs(flags, starts)
            start = np.concatenate([at[~later], begin])
            of = np.searchsorted(starts, start, "right") - 1
            group = np.concatenate([prefix[~later].view(np.int64), repeats.spread(key[of[len(of) - len(begin) :]], begin)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(group), pa.array(doc_id[of]), pa.array(key[of]), pa.array((start - starts[of]).astype(np.int32)),
                 pa.array(np.concatenate([np.ones(len(start) - len(begin), np.int32), length.astype(np.int32)])), pa.array(np.arange(len(start)) >= len(start) - len(begin))],
                ["prefix", "doc_id", "key", "start", "n", "known"],
            )

    candidates = repeats.with_lists(texts, repeats.repeated_anchors(texts, plain_words, window, GRAM))
    leaves = candidates.mapInArrow(suffixes, "prefix long, doc_id long, key long, start int, n int, known boolean")
    order = F.dense_rank().over(Window.partitionBy("prefix").orderBy("doc_id", "start", "key"))
    later = leaves.withColumn("leaf", order).where("known or leaf > 1").groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
                parts = text.as_py().split()
                total.append(len(parts))
                if found.is_valid:
                    gone = repeats.covered(len(parts), found, window)
                    parts = list(compress(parts, ~gone))
                removed.append(total[-1] - len(parts))
                kept.append(b" ".join(parts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    result = repeats.with_lists(texts, later).mapInArrow(cut, "doc_id long, text binary, n_words long, n_removed long")
    return result.withColumn("text", F.col("text").cast("string"))
