"""Removal of every byte covered by a long string that occurs anywhere else in the corpus.

Every window of a text is filed under one of its grams, that of smallest hash. Equal windows choose the same gram at the same
place, and neighbouring windows mostly share it, so a text falls into runs of windows. Runs are compared as wholes first.
Where a gram is shared but the text around it differs, a repeat begins or ends: there runs are cut into blocks and compared
again, and at last single windows are. Only hashes are shuffled for this, and a task sends one row for all that are alike
in a slice of texts, so even the most frequent string gathers no more than a row per slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwell.llm import hashing, repeats

GRAM = 32
#: Windows compared at once where runs differ; the last step compares single ones.
BLOCKS = (16, 1)
LOW = np.uint64(2**32 - 1)
FILED = "core long, content long, key long, at int, n int, gram int, repeated boolean, differs boolean"


def window_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and gram position of each run of windows that share a gram, and the grams' hashes."""
    inside = hashing.inside_texts(len(data), offsets, window)
    if not inside.any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    grams = hashing.Spans(hashing.BYTE_VALUES[data]).all(GRAM)
    # The position rides in the low half, so the leftmost of equal grams is chosen.
    least = hashing.sliding(np.minimum, (grams & ~LOW) | np.arange(len(grams), dtype=np.uint64), window - GRAM + 1)
    gram = np.where(inside, (least & LOW).astype(np.int64), -1)
    start = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
    n = np.diff(np.r_[start, len(gram)])
    start, n = start[gram[start] >= 0], n[gram[start] >= 0]
    return start, n, gram[start], grams[gram[start]]


def filed(rows: pa.RecordBatch, offsets: np.ndarray, start: np.ndarray, n: np.ndarray, gram: np.ndarray, core: np.ndarray, content: np.ndarray) -> pa.RecordBatch:
    """Runs of windows with what a slice of texts tells of them; of those with one core, only the first meets other slices."""
    order = np.lexsort((start, content, core))
    start, n, gram, core, content = (x[order] for x in (start, n, gram, core, content))
    doc = np.searchsorted(offsets, start, "right") - 1
    key, at = np.asarray(rows.column("key"))[doc], start - offsets[doc]
    same_core = np.r_[False, core[1:] == core[:-1]][: len(core)]
    copy = np.r_[False, content[1:] == content[:-1]][: len(core)] & same_core
    contents = np.add.reduceat((~copy).astype(np.int64), np.flatnonzero(~same_core)) if len(core) else np.zeros(0, np.int64)
    columns = [
        np.where(same_core, repeats.spread(key, at), core.view(np.int64)),
        content.view(np.int64),
        key,
        at.astype(np.int32),
        n.astype(np.int32),
        (gram - offsets[doc]).astype(np.int32),
        copy | np.r_[copy[1:], False][: len(core)],
        (contents[np.cumsum(~same_core) - 1] > 1) & ~copy,
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["core", "content", "key", "at", "n", "gram", "repeated", "differs"])


def compared(runs: DataFrame) -> DataFrame:
    """key, runs: per document its runs that are repeated as wholes or differ from others with the same core."""
    alike = Window.partitionBy("core", "content")
    counts = {"n_alike": F.count(F.lit(1)).over(alike), "copy": F.row_number().over(alike.orderBy("key", "at")), "n_core": F.count(F.lit(1)).over(Window.partitionBy("core"))}
    found = runs.withColumns(counts).withColumns({"repeated": F.expr("repeated or n_alike > 1"), "differs": F.expr("differs or (n_core > n_alike and copy = 1)")})
    return found.where("repeated or differs").groupBy("key").agg(F.collect_list(F.struct("at", "n", "gram", "repeated", "differs")).alias("runs"))


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """doc_id, text (binary), n_bytes, n_removed, n_spans: each document without strings that also start elsewhere.

    A byte goes if a string of ``window`` bytes that covers it starts at another place too, in any document or further
    along in the same one; all occurrences go, and strings are judged on the input. n_spans counts maximal removed
    runs. Matches never cross documents. A null text is empty; repeated rows are documents that repeat each other. What
    is left may cut a UTF-8 character, so it is binary. Other columns are ignored.
    """
    texts = repeats.keyed(docs)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in hashing.text_slices(batches, "text"):
            start, n, gram, core = window_runs(data, offsets, window)
            content = hashing.Spans(hashing.BYTE_VALUES[data]).of(start, start + n - 1 + window) ^ hashing.mix((gram - start).astype(np.uint64))
            yield filed(rows, offsets, start, n, gram, core, content)

    def blocks_of(size: int):
        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The runs that differ from others, cut at multiples of ``size`` from their gram."""
            for rows, data, offsets in hashing.text_slices(batches, "text"):
                lists = rows.column("runs")
                doc = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
                run = lists.flatten()
                at, n, gram = (np.asarray(run.field(c)).astype(np.int64) for c in ("at", "n", "gram"))
                low, high = (gram - at - n + 1) // size, (gram - at) // size
                of = np.repeat(np.arange(len(at)), high - low + 1)
                block = np.arange(len(of)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[of]
                at, n, gram = (at + offsets[doc])[of], n[of], (gram + offsets[doc])[of]
                last = gram - block * size
                start, end = np.maximum(at, last - size + 1), np.minimum(at + n, last + 1)
                spans = hashing.Spans(hashing.BYTE_VALUES[data])
                core = spans.of(last, last - size + 1 + window) ^ hashing.mix(block.astype(np.uint64))
                content = spans.of(start, end - 1 + window) ^ hashing.mix((last - start).astype(np.uint64))
                yield filed(rows, offsets, start, end - start, gram, core, content)

        return blocks

    steps = [compared(texts.select("key", "text").mapInArrow(runs, FILED))]
    for size in BLOCKS:
        differing = steps[-1].select("key", F.filter("runs", lambda r: r["differs"]).alias("runs")).where(F.size("runs") > 0)
        steps.append(compared(texts.join(differing, "key").mapInArrow(blocks_of(size), FILED)))
    found = None
    for step in steps:
        part = step.select("key", F.transform(F.filter("runs", lambda r: r["repeated"]), lambda r: F.struct(r["at"].alias("start"), r["n"].alias("n"))).alias("found"))
        found = part if found is None else found.unionByName(part)
    found = found.groupBy("key").agg(F.flatten(F.collect_list("found")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, runs in zip(batch.column("text"), batch.column("found"), strict=True):
                whole = text.as_py()
                gone = repeats.covered(len(whole), runs, window) if runs.is_valid and len(runs) else np.zeros(0, bool)
                kept.append(np.frombuffer(whole, np.uint8)[~gone].tobytes() if gone.any() else whole)
                counts.append((len(whole), int(gone.sum()), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts, strict=True))], ["doc_id", "text", "n_bytes", "n_removed", "n_spans"])

    return repeats.with_lists(texts, found).mapInArrow(cut, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long")
