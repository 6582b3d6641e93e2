"""Vectorised hashing of the words and bytes of whole texts, for functions that run inside Arrow tasks.

Sequences are hashed by prefix sums of a polynomial over 64-bit integers, so the hash of any span costs a
subtraction and a multiplication. All arithmetic wraps around at 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
TOP = np.uint64(2**64 - 1)
SLICE_BYTES = 2 << 20
#: Words are hashed in runs of about so many bytes, since hashing takes some 40 bytes of memory for each.
RUN_BYTES = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)

#: Byte -> byte tables; 0 marks a separator. Plain words are split at ASCII white space and left unchanged;
#: folded words are runs of letters and digits (any non-ASCII byte counts as one), in lower case for ASCII.
PLAIN_WORDS = np.arange(256, dtype=np.uint8)
PLAIN_WORDS[0] = 9  # a tab is in no word, so its value is free for the zero byte
PLAIN_WORDS[[9, 10, 11, 12, 13, 32]] = 0
FOLDED_WORDS = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b * (b > 127) for b in range(256)], dtype=np.uint8)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i up to n."""
    if len(_powers[0]) <= n:
        for k, b in enumerate((BASE, INVERSE)):
            p = np.full(n + 1, b)
            p[0] = 1
            _powers[k] = np.multiply.accumulate(p)
    return _powers[0][: n + 1], _powers[1][: n + 1]


class Spans:
    """Hashes of spans [start, end) of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def all(self, length: int) -> np.ndarray:
        """The hash of every span of this length, by start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary or string column and the offset of each value; nulls are empty."""
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) if at else np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of whole texts of about ``limit`` bytes; a longer text comes alone.

    Gives the rows, their texts' bytes end to end, and where each text starts in them.
    """
    for batch in batches:
        data, offsets = binary_parts(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
            yield batch.slice(i, j - i), data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            i = j


def word_spans(folded: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, in bytes that a table has folded; words end with their text."""
    inside = folded != 0
    first, last = inside.copy(), inside.copy()
    cuts = offsets[(offsets > 0) & (offsets < len(folded))]
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and where each text's words start among them; words end with their text."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    folded = table[data]
    starts, ends = word_spans(folded, offsets)
    hashes, i = np.zeros(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + RUN_BYTES, "right")))
        hashes[i:j] = Spans(BYTE_VALUES[folded[starts[i] : ends[j - 1]]]).of(starts[i:j] - starts[i], ends[i:j] - starts[i])
        i = j
    return hashes, np.searchsorted(starts, offsets)


def inside_texts(n: int, offsets: np.ndarray, length: int) -> np.ndarray:
    """Which spans of this length, by start, lie within one text."""
    ok = np.ones(max(0, n - length + 1), bool)
    for k in range(1, length):
        cut = offsets[1:-1] - k
        ok[cut[(cut >= 0) & (cut < len(ok))]] = False
    return ok


def sliding(reduce, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values, by doubling."""
    size = 1
    while 2 * size <= width:
        values = reduce(values[:-size], values[size:])
        size *= 2
    return values if size == width else reduce(values[: len(values) - (width - size)], values[width - size :])


def anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest value of some ``width`` consecutive ones.

    The choice depends on the values alone, so equal stretches get anchors at equal places.
    """
    if len(grams) < width:
        return np.zeros(0, np.int64)
    least = np.zeros(len(grams) + width - 1, np.uint64)
    least[width - 1 : len(grams)] = sliding(np.minimum, grams, width)
    return np.flatnonzero((grams == sliding(np.maximum, least, width)) & (grams != TOP))
