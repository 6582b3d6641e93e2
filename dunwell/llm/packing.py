"""Packing of token sequences into training sequences: shortest-pack-first over the length histogram.

Documents are tokenized and cut into pieces of at most one sequence. Only the histogram of piece lengths, as many
numbers as a sequence has tokens, reaches the driver. There lengths are placed longest first, each into the emptiest pack
that holds it, for all packs of a pattern at once. Pieces find their place by their rank among pieces of equal length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dunwell.llm import hashing
from dunwell.llm.numbering import numbered
from dunwell.llm.tables import staged

#: Distinct words whose ids a Python worker remembers, over all its tasks, before it starts afresh: about 30 bytes each.
REMEMBERED = 600_000
ENCODED_AT_ONCE = 2_000
#: Texts are encoded in runs of about so many bytes.
SLICE_BYTES = 1 << 19
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"


def word_ids(model: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' ids end to end, and how many each has. Many are encoded as one text, which takes half the time, and told apart by the ids' places in it."""
    ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for first in range(0, len(words), ENCODED_AT_ONCE):
        part = words[first : first + ENCODED_AT_ONCE]
        coded = model.encode_batch([" ".join(part)], add_special_tokens=False)[0]
        starts = np.cumsum([0, *(len(word) + 1 for word in part)])[:-1]
        places = np.fromiter((place for place, _ in coded.offsets), np.int64, len(coded.ids))
        ids.append(np.array(coded.ids, np.uint32))
        counts.append(np.diff(np.searchsorted(places, starts), append=len(places)))
    return np.concatenate(ids), np.concatenate(counts)


class Vocabulary:
    """A tokenizer and the ids of words that it has met, kept in arrays by the words' 64-bit hashes."""

    def __init__(self, path: str):
        self.model = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.start, self.count = np.zeros((2, 0), np.int32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie end to end, and where each text's ids start and end among them."""
        hashes, text_starts = hashing.words(data, offsets, hashing.PLAIN_WORDS)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inner = at < len(self.hashes)
        new[inner] = self.hashes[at[inner]] != distinct[inner]
        if new.any():
            begin, end = (side[first[new]].tolist() for side in hashing.word_spans(hashing.PLAIN_WORDS[data], offsets))
            raw = data.tobytes()
            ids, count = word_ids(self.model, [raw[i:j].decode() for i, j in zip(begin, end, strict=True)])
            self.start = np.insert(self.start, at[new], len(self.ids) + np.cumsum(count) - count)
            self.count = np.insert(self.count, at[new], count)
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.hashes, distinct)
        count = self.count[at][which].astype(np.int64)
        ends = np.r_[0, np.cumsum(count)]
        return self.ids[np.repeat(self.start[at][which] - ends[:-1], count) + np.arange(ends[-1])], ends[text_starts]


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> Vocabulary:
    """The vocabulary that this Python worker keeps over all its tasks."""
    return Vocabulary(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Each text's ids and a final ``end_id``, cut every ``size`` ids: doc_id, start, length, ids_crc32, doc_tokens, ids.

    ``tokenizer`` is a file of the tokenizers library whose model never joins text across white space, reachable from
    every executor. A null text counts as empty and has only the end id. ``ids`` is null unless asked for.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        vocabulary = _vocabulary(tokenizer)
        for batch, data, offsets in hashing.text_slices(batches, "text", SLICE_BYTES):
            rows = []
            coded, bounds = vocabulary.encode(data, offsets)
            for doc_id, low, high in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                ids = np.append(coded[low:high], np.uint32(end_id)).astype("<u4").tobytes()
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start : 4 * (start + size)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total, np.frombuffer(piece, "<u4").astype(np.int32) if with_ids else None))
            types = [pa.int64()] * 5 + [pa.list_(pa.int32())]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(cut, PIECES)


def pack_histogram(histogram: dict[int, int], size: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Packing patterns, each as ((length, how many), ...), and the number of packs that follow each."""
    packs: dict[tuple[tuple[int, int], ...], int] = {}
    room: list[tuple[int, int, tuple[tuple[int, int], ...], int]] = []
    serial = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if room and -room[0][0] >= length:
                free, _, pattern, count = heapq.heappop(room)
                each = min(-free // length, max(1, left // count))
                used = min(count, left // each)
                if used < count:
                    heapq.heappush(room, (free, serial := serial + 1, pattern, count - used))
                free = -free - each * length
            else:
                pattern, each = (), min(size // length, left)
                used = left // each
                free = size - each * length
            left -= used * each
            grown = (*pattern, (length, each))
            if free:
                heapq.heappush(room, (-free, serial := serial + 1, grown, used))
            else:
                packs[grown] = packs.get(grown, 0) + used
    for _, _, pattern, count in room:
        packs[pattern] = packs.get(pattern, 0) + count
    return sorted(packs.items())


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """The pieces with sequence_id (gapless from 0) and offset, no sequence longer than ``size``.

    Needs a column length from 1 to ``size`` and doc_id; other columns ride along. Ties are placed in any fixed order.
    """
    pieces = staged(pieces, "pieces").drop("sequence_id", "offset")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(not length or not 0 < length <= size for length in histogram):
        raise ValueError(f"a piece must have 1 to {size} tokens")
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: dict[int, int] = dict.fromkeys(histogram, 0)
    first = 0
    for pattern, count in pack_histogram(histogram, size):
        offset = 0
        for length, each in pattern:
            places.setdefault(length, []).append((ranks[length], each, first, offset))
            ranks[length] += each * count
            offset += length * each
        first += count

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = []
        for n, r in zip(length.tolist(), rank.tolist(), strict=True):
            begin, each, sequence, offset = places[n][bisect_right(places[n], (r, size + 1)) - 1]
            out.append((sequence + (r - begin) // each, offset + (r - begin) % each * n))
        return pd.DataFrame(out, columns=["sequence_id", "offset"], dtype="int64")

    ranked = numbered(pieces, "length", "doc_id", "_rank").withColumn("_place", place("length", "_rank"))
    return ranked.select("*", "_place.sequence_id", "_place.offset").drop("_rank", "_place")
