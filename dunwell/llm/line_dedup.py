"""Removal of lines that repeat earlier ones nearly or fully: an exact set-similarity join of lines by their words.

A line's distinct words are ordered by rarity. Two lines of the wanted Jaccard similarity share a word among the first
few (their prefixes), so lines meet only in groups of such words. There they are sorted by length, and each is compared with
the longer ones within reach, by sketches of the word sets. A pair that shares the word before too has met there already.
Lines that keep a partner in a group send their whole word sets to it, where the similarity is computed. Lines of equal word
sets share their rarest word; all but the first are found there by a hash of the set and go no further.

Lines of one template share words that are among the rarest of each, so a group can hold a large part of all lines. Such
groups are dealt out in blocks of bounded size. Each line is compared with its own block first, then in rounds with more and
more of the others, until a similar earlier line is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from dunwell.llm import hashing, repeats
from dunwell.llm.tables import staged

#: Word counts are kept in so many counters. Words that share one look more frequent than they are, which costs
#: time but no matches.
COUNTERS = 1 << 18
#: Tasks send their counters in so many parts, which are summed apart from each other.
COUNTER_PARTS = 64
#: A word's identity within a line: 6 bits of frequency class, so rare words sort first, then 43 bits of its hash.
HASH_BITS, CLASS_BITS = np.uint64(43), np.uint64(6)
LINES_AT_ONCE = 1 << 15
#: Up to this size, sets of words have sketches of 64 bits, larger ones of 128.
SMALL_SET = 48
#: Lines with more partners to look at than this are compared one by one, the others many at a time.
MANY_PARTNERS = 256
#: Prefix words are sent in buckets of whole groups, one for so many words of all texts.
BUCKET_WORDS = 1 << 21
#: A task holds lines of about so many words of a group at once; larger groups are cut into blocks of this size.
BLOCK_WORDS = 1 << 21
#: Word sets of pairs are compared in runs of about so many words, which take some 60 bytes of memory each.
COMPARED_WORDS = 1 << 18
#: What a line takes in a block besides its words, counted in words.
LINE_WORDS = 8
#: What is sent of a line to the group of a prefix word: the word and the one before, the line, its sketch and size, and the
#: word's place in it; with the first word also a hash of the whole set and the document, by which copies are told.
POSTING = {
    "word": np.uint32, "before": np.int32, "key": np.int64, "low": np.uint64, "high": np.uint64,
    "line": np.int32, "size": np.int32, "place": np.int32, "whole": np.uint64, "doc_id": np.int64,
}
#: After each round, lines have been compared with so many times the blocks they had been before.
REACH = 16


def packed(columns: list[np.ndarray]) -> bytes:
    """Columns of numbers, compressed byte by byte: first the lowest byte of all values, then the next."""
    return pa.compress(b"".join(c.view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int, types: list[type]) -> list[np.ndarray]:
    """The columns of ``n`` values each that were packed."""
    widths = [np.dtype(t).itemsize for t in types]
    planes = np.frombuffer(pa.decompress(data, n * sum(widths), codec="zstd"), np.uint8).reshape(-1, n)
    return [np.ascontiguousarray(part.T).view(t).ravel() for part, t in zip(np.split(planes, np.cumsum(widths)[:-1]), types, strict=True)]


def merged_postings(sizes: list[int], parts: pa.Array) -> dict[str, np.ndarray]:
    """The columns of all packed parts of a bucket; each part has its words as differences."""
    columns: dict[str, list[np.ndarray]] = {c: [] for c in POSTING}
    for n, data in zip(sizes, parts, strict=True):
        word, *others = unpacked(data.as_py(), n, list(POSTING.values()))
        for values, column in zip(columns.values(), [np.cumsum(word, dtype=np.uint32), *others], strict=True):
            values.append(column)
    return {c: np.concatenate(columns.pop(c)) for c in POSTING}


def summed_counters(texts: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the counters that ``count`` gives for each slice of texts."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for rows, data, offsets in hashing.text_slices(batches, "text"):
            total += count(rows, data, offsets)
        parts = [packed([part]) for part in total.reshape(COUNTER_PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(COUNTER_PARTS, dtype=np.int32)), pa.array(parts, pa.binary())], ["part", "counters"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("counters"), strict=True):
                sums[part] = sums.get(part, 0) + unpacked(data.as_py(), COUNTERS // COUNTER_PARTS, [np.int64])[0]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([packed([c]) for c in sums.values()], pa.binary())], ["part", "counters"])

    schema, total = "part int, counters binary", np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.int64)
    for row in texts.mapInArrow(tally, schema).repartition("part").mapInArrow(add, schema).toArrow().to_pylist():
        total[row["part"]] = unpacked(row["counters"], total.shape[1], [np.int64])[0]
    return total.ravel()


def word_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of the words of all texts, by counter."""

    def count(_: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.bincount(counter_of(hashing.words(data, offsets, hashing.FOLDED_WORDS)[0]), minlength=COUNTERS)

    return summed_counters(texts.select("text"), count)


class Lines:
    """The lines of a slice of texts: their text and number, and their distinct words, rarest first."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray):
        cuts = np.unique(np.r_[offsets, np.flatnonzero(data == 10) + 1])
        self.doc = np.searchsorted(offsets, cuts[:-1], "right") - 1
        self.number = np.arange(len(cuts) - 1) - np.searchsorted(cuts, offsets[self.doc])
        words, starts = hashing.words(data, cuts, hashing.FOLDED_WORDS)
        token = (classes[(words % np.uint64(COUNTERS)).astype(np.int64)] << HASH_BITS) | (words >> np.uint64(21))
        parts, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for low in range(0, len(cuts) - 1, LINES_AT_ONCE):
            high = min(low + LINES_AT_ONCE, len(cuts) - 1)
            line = np.repeat(np.arange(high - low, dtype=np.uint64), np.diff(starts[low : high + 1]))
            both = np.sort((line << (HASH_BITS + CLASS_BITS)) | token[starts[low] : starts[high]])
            both = both[np.r_[True, both[1:] != both[:-1]]] if len(both) else both
            parts.append(both & np.uint64((1 << 49) - 1))
            sizes.append(np.bincount((both >> (HASH_BITS + CLASS_BITS)).astype(np.int64), minlength=high - low))
        self.words, self.size = np.concatenate(parts), np.concatenate(sizes)
        self.start = np.cumsum(self.size) - self.size

    def distinct(self, least_words: int, doc_id: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A hash of each line's word set, the first line of each set of ``least_words`` or more, and the later copies.

        A repeated row has the first line again, which is neither.
        """
        full, some = np.flatnonzero(self.size), np.flatnonzero(self.size >= max(least_words, 1))
        whole = np.zeros(len(self.size), np.uint64)
        if len(full):
            whole[full] = np.add.reduceat(hashing.mix(self.words), self.start[full])
        order = some[np.lexsort((key[self.doc[some]], self.number[some], doc_id[self.doc[some]], whole[some]))]
        first, _ = group_starts(whole[order])
        head = order[first]
        again = (key[self.doc[order]] == key[self.doc[head]]) & (self.number[order] == self.number[head])
        return whole, np.sort(order[first == np.arange(len(order))]), order[~again]

    def prefixes(self, lines: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """For each prefix word of these lines: which of them it is of, and its place in the line."""
        length = self.size[lines] - np.ceil(similarity * self.size[lines] - 1e-9).astype(np.int64) + 1
        of = np.repeat(np.arange(len(lines)), length)
        return of, np.arange(len(of)) - np.repeat(np.cumsum(length) - length, length)


def compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, each with its length in bytes."""
    for batch, _, _ in hashing.text_slices(batches, "text"):
        texts = batch.column("text").to_pylist()
        short = pa.array([pa.compress(t, codec="zstd", asbytes=True) for t in texts], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", short).append_column("n_bytes", pa.array([len(t) for t in texts], pa.int64()))


def restore_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts as they were before they were compressed, a few at a time to save memory."""
    for batch, _, _ in hashing.text_slices(batches, "text", hashing.SLICE_BYTES // 2):
        both = zip(batch.column("text").to_pylist(), batch.column("n_bytes").to_pylist(), strict=True)
        texts = [pa.decompress(t, n, codec="zstd", asbytes=True) for t, n in both]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))


def group_of(words: np.ndarray) -> np.ndarray:
    """The group in which lines of a word meet. Words that share one only cost time."""
    return words.astype(np.uint32).view(np.int32)


def counter_of(words: np.ndarray) -> np.ndarray:
    """The counter that tells how large a word's group is; all words of a group share it."""
    return (words % np.uint64(COUNTERS)).astype(np.int64)


def sketches(words: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per set of words, 128 bits in two halves, each telling whether the words that choose it are odd in number.

    Two sets differ in at least as many words as their sketches differ in bits.
    """
    bit, upper = np.uint64(1) << (words & np.uint64(63)), (words & np.uint64(64)) > 0
    return np.bitwise_xor.reduceat(bit * ~upper, start), np.bitwise_xor.reduceat(bit * upper, start)


def least_common(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Words that lines of these sizes must share."""
    return np.ceil(similarity / (1 + similarity) * (a + b) - 1e-9)


def may_match(rows: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Length, position and sketch filters for pairs of rows that share a word; no similar pair fails at all its words."""
    size_a, size_b = rows["size"][a], rows["size"][b]
    need = least_common(size_a, size_b, similarity)
    ok = np.minimum(size_a - rows["place"][a], size_b - rows["place"][b]) >= need
    ok &= (rows["before"][a] != rows["before"][b]) & ((rows["key"][a] != rows["key"][b]) | (rows["line"][a] != rows["line"][b]))
    wide = np.minimum(size_a, size_b) > SMALL_SET
    apart = np.bitwise_count(rows["low"][a] ^ rows["low"][b]).astype(np.int64) + np.bitwise_count(rows["high"][a] ^ rows["high"][b])
    return ok & (np.where(wide, apart, np.bitwise_count(rows["fold"][a] ^ rows["fold"][b])) <= size_a + size_b - 2 * need)


def with_partners(rows: dict[str, np.ndarray], similarity: float) -> np.ndarray:
    """Which rows may have a similar one at the same word; the rows are sorted by word and size.

    A row looks at those after it, up to the size at which too few of its words are left from the shared one on.
    """
    size, fold, before = rows["size"], rows["fold"], rows["before"]
    both = (rows["word"].astype(np.uint64) << np.uint64(32)) | size.astype(np.uint64)
    longest = np.floor((1 + similarity) / similarity * (size - rows["place"]) - size + 1e-6).astype(np.int64)
    end = np.searchsorted(both, (both & ~np.uint64(2**32 - 1)) | np.clip(longest, 0, 2**32 - 1).astype(np.uint64), "right")
    n = np.maximum(end - np.arange(len(size)) - 1, 0)
    # Words in which a row and the longest one it looks at may differ.
    apart = np.floor((1 - similarity) / (1 + similarity) * (size + np.maximum(longest, size)) + 1e-6).astype(np.int64)
    flagged = np.zeros(len(size), bool)
    some = np.flatnonzero((n > 0) & (n <= MANY_PARTNERS))
    for part in np.split(some, np.flatnonzero(np.diff(np.cumsum(n[some]) >> 17)) + 1):
        a = np.repeat(part, n[part])
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n[part]) - n[part], n[part])
        near = np.flatnonzero(np.bitwise_count(fold[a] ^ fold[b]) <= np.repeat(apart[part], n[part]))
        a, b = a[near], b[near]
        ok = may_match(rows, a, b, similarity)
        flagged[a[ok]] = flagged[b[ok]] = True
    for i in np.flatnonzero(n > MANY_PARTNERS):
        others = slice(i + 1, end[i])
        near = (np.bitwise_count(fold[i] ^ fold[others]) <= apart[i]) & (before[i] != before[others])
        if flagged[i]:
            near &= ~flagged[others]
        b = np.flatnonzero(near) + i + 1
        if len(b):
            b = b[may_match(rows, np.full(len(b), i), b, similarity)]
            flagged[b] = True
            flagged[i] |= len(b) > 0
    return flagged


def similar(words: np.ndarray, start: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the pairs (a, b) of word sets are similar; the sets lie end to end in ``words``."""
    out = np.zeros(len(a), bool)
    piece = np.cumsum(size[a] + size[b]) // COMPARED_WORDS + np.arange(len(a)) // 20_000
    for part in np.split(np.arange(len(a)), np.flatnonzero(np.diff(piece)) + 1):
        ends = np.stack([a[part], b[part]], axis=1).ravel()
        length = size[ends]
        pair = np.repeat(np.arange(len(ends)) // 2, length)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(length) - length, length) + np.repeat(start[ends], length)
        value = np.sort((pair.astype(np.uint64) << np.uint64(49)) | words[at])
        twice = value[1:][value[1:] == value[:-1]] >> np.uint64(49)
        out[part] = np.bincount(twice.astype(np.int64), minlength=len(part)) >= least_common(size[a[part]], size[b[part]], similarity)
    return out


def have_earlier(rows: pa.RecordBatch, held: int, looked_up: int, similarity: float) -> np.ndarray:
    """Which rows from ``looked_up`` on are lines with a similar earlier one among the first ``held`` rows."""
    data, offsets = hashing.binary_parts(rows.column("words"))
    words, start, size = data[offsets[0] : offsets[-1]].view(np.uint64), (offsets[:-1] - offsets[0]) // 8, np.diff(offsets) // 8
    low, high = sketches(words, start)
    place = [np.asarray(rows.column(c)) for c in ("key", "line", "doc_id")]
    order = np.lexsort(place)
    rank = np.zeros(len(order), np.int64)
    rank[order[1:]] = np.cumsum(np.any([p[order[1:]] != p[order[:-1]] for p in place], axis=0))
    heads = np.argsort(rank[:held], kind="stable")
    found = np.zeros(len(order), bool)
    active, k, step = np.arange(looked_up, len(order)), 0, 1
    while k < held and len(active):
        a, b = heads[k : k + step, None], active[None, :]
        need = least_common(size[a], size[b], similarity)
        apart = np.bitwise_count(low[a] ^ low[b]) + np.bitwise_count(high[a] ^ high[b])
        i, j = np.nonzero((rank[a] < rank[b]) & (np.minimum(size[a], size[b]) >= need) & (apart <= size[a] + size[b] - 2 * need))
        found[active[j[similar(words, start, size, heads[k + i], active[j], similarity)]]] = True
        k += step
        active = active[~found[active] & (rank[active] > rank[heads[min(k, held) - 1]])]
        step = max(1, min(2 * step, (1 << 20) // max(len(active), 1)))
    return found[looked_up:]


def later_copies(rows: dict[str, np.ndarray]) -> np.ndarray:
    """Rows of lines whose word set another line has that comes earlier, told at their rarest words."""
    at = np.flatnonzero(rows["place"] == 0)
    whole, doc_id, line, key = (rows[c][at] for c in ("whole", "doc_id", "line", "key"))
    order = np.lexsort((key, line, doc_id, whole))
    head = order[group_starts(whole[order])[0]]
    return at[order[(key[order] != key[head]) | (line[order] != line[head])]]


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches so that all rows of a group come together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.asarray(batch.column(column))
        tail = int(np.searchsorted(values, values[-1], "left"))
        if held and values[0] != held[-1].column(column)[0].as_py():
            yield pa.concat_batches(held)
            held = []
        if tail:
            yield pa.concat_batches([*held, batch.slice(0, tail)])
            held = []
        held.append(batch.slice(tail))
    if held:
        yield pa.concat_batches(held)


def group_starts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted values: each row's first row of its group, and the size of the group."""
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    sizes = np.diff(np.r_[first, len(values)])
    return np.repeat(first, sizes), np.repeat(sizes, sizes)


def group_blocks(texts: DataFrame, classes: np.ndarray, similarity: float, least_words: int) -> np.ndarray:
    """By counter, how many blocks the groups of its words are cut into."""

    def weigh(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        lines = Lines(data, offsets, classes)
        _, kept, _ = lines.distinct(least_words, np.asarray(rows.column("doc_id").fill_null(-(2**63))), np.asarray(rows.column("key")))
        of, place = lines.prefixes(kept, similarity)
        line = kept[of]
        return np.bincount(counter_of(lines.words[lines.start[line] + place]), lines.size[line] + LINE_WORDS, COUNTERS).astype(np.int64)

    sizes = summed_counters(texts.select("doc_id", "key", "text"), weigh)
    return np.maximum(-(-sizes // BLOCK_WORDS), 1).astype(np.int32)


def lines_in_blocks(texts: DataFrame, classes: np.ndarray, blocks: np.ndarray, similarity: float, least_words: int) -> DataFrame:
    """The lines of groups that are cut into blocks, with their word sets, once for each such group."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in hashing.text_slices(batches, "text"):
            lines = Lines(data, offsets, classes)
            key, doc_id = np.asarray(rows.column("key")), np.asarray(rows.column("doc_id").fill_null(-(2**63)))
            _, kept, _ = lines.distinct(least_words, doc_id, key)
            of, place = lines.prefixes(kept, similarity)
            line = kept[of]
            group = counter_of(lines.words[lines.start[line] + place])
            line, group = line[blocks[group] > 1], group[blocks[group] > 1]
            raw, start, end = lines.words.tobytes(), 8 * lines.start, 8 * (lines.start + lines.size)
            piece = np.cumsum(lines.size[line]) // BLOCK_WORDS
            for part in np.split(np.arange(len(line)), np.flatnonzero(np.diff(piece)) + 1):
                i, n = line[part], blocks[group[part]]
                block = repeats.spread(key[lines.doc[i]], lines.number[i]).view(np.uint64) % n.astype(np.uint64)
                columns = [group[part].astype(np.int32), block.astype(np.int32), n, doc_id[lines.doc[i]], key[lines.doc[i]], lines.number[i].astype(np.int32)]
                words = pa.array([raw[start[x] : end[x]] for x in i], pa.binary())
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), words], ["group", "block", "blocks", "doc_id", "key", "line", "words"])

    return texts.select("doc_id", "key", "text").mapInArrow(deal, "group int, block int, blocks int, doc_id long, key long, line int, words binary")


def repeated_in_blocks(lines: DataFrame, most: int, similarity: float) -> DataFrame:
    """key, line of lines with a similar earlier line in their group, which has up to ``most`` blocks.

    A line that has been found is looked up no more, but others are still compared with it.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold each block, which comes first, while the lines looked up in it pass."""
        held: list[pa.RecordBatch] = []
        name = None
        for batch in batches:
            parts = [np.asarray(batch.column(c).cast(pa.int32())) for c in ("group", "block", "ahead")]
            cuts = np.flatnonzero(np.r_[True, np.any([p[1:] != p[:-1] for p in parts], axis=0), True]) if batch.num_rows else []
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                group, block, ahead = (int(p[low]) for p in parts)
                if name != (group, block):
                    held, name = [], (group, block)
                rows = batch.slice(low, high - low).select(["doc_id", "key", "line", "words"])
                if not ahead:
                    held.append(rows)
                elif held:
                    held = [pa.concat_batches(held)]
                    found = have_earlier(pa.concat_batches([*held, rows]), held[0].num_rows, held[0].num_rows, similarity)
                    yield rows.select(["key", "line"]).filter(pa.array(found))

    def compare_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in whole_groups(batches, "name"):
            first = np.flatnonzero(np.r_[True, np.diff(np.asarray(some.column("name"))) != 0, True])
            for low, high in zip(first[:-1], first[1:], strict=True):
                rows = some.slice(low, high - low)
                yield rows.select(["key", "line"]).filter(pa.array(have_earlier(rows, rows.num_rows, 0, similarity)))

    named = lines.withColumn("name", F.col("group").cast("long") * 2**32 + F.col("block")).drop("group", "block", "blocks")
    found = named.repartition("name").sortWithinPartitions("name").mapInArrow(compare_own, "key long, line int")
    gone, seen = staged(found.distinct(), "repeated"), 1
    while seen < most:
        cut = lines.where(F.col("blocks") > seen)
        ahead = F.explode(F.sequence(F.lit(seen), F.least(F.col("blocks"), F.lit(REACH * seen)) - 1))
        left = cut.join(gone, ["key", "line"], "left_anti").withColumn("ahead", ahead).withColumn("block", ((F.col("block") + F.col("ahead")) % F.col("blocks")).cast("int"))
        both = cut.withColumn("ahead", F.lit(0)).unionByName(left.withColumn("ahead", F.lit(1))).drop("blocks")
        found = both.repartition("group", "block").sortWithinPartitions("group", "block", "ahead").mapInArrow(compare, "key long, line int")
        gone, seen = gone.unionByName(staged(found.distinct(), "repeated")), REACH * seen
    return gone


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = 1) -> DataFrame:
    """The documents without lines that are similar to an earlier line, with n_lines and n_removed.

    Lines are similar if the Jaccard similarity of their sets of words (runs of letters and digits, in lower case) is at
    least ``similarity``. Earlier means in a document of smaller doc_id, or further up in the same one; a line that is
    removed itself still counts. Lines without words stay, as do those of fewer than ``least_words`` distinct ones. A null text counts as empty,
    which is one line; null doc_ids come first; rows equal in doc_id and text are one document. Other
    columns are kept, but for columns named n_lines and n_removed, which are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    texts = repeats.keyed(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("rest"))
    counts = word_counts(texts)
    classes = np.minimum(2 * np.log2(np.maximum(counts, 1)), 63).astype(np.uint64)
    blocks = group_blocks(texts, classes, similarity, least_words)
    buckets = 1 + int(counts.sum()) // BUCKET_WORDS

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The prefix words of each distinct line of a slice, but for groups cut into blocks, and each later copy, by bucket."""
        for rows, data, offsets in hashing.text_slices(batches, "text"):
            lines = Lines(data, offsets, classes)
            key, doc_id = np.asarray(rows.column("key")), np.asarray(rows.column("doc_id").fill_null(-(2**63)))
            whole, kept, copies = lines.distinct(least_words, doc_id, key)
            if not len(kept):
                continue
            full = np.flatnonzero(lines.size)
            low, high = np.zeros((2, len(lines.size)), np.uint64)
            low[full], high[full] = sketches(lines.words, lines.start[full])
            of, place = lines.prefixes(kept, similarity)
            small = blocks[counter_of(lines.words[lines.start[kept[of]] + place])] == 1
            of, place = of[small], place[small]
            line = np.r_[kept[of], copies]
            at = lines.start[kept[of]] + place
            place = np.r_[place, np.full(len(copies), -1)]
            word = group_of(np.r_[lines.words[at], repeats.spread(key[lines.doc[copies]], lines.number[copies]).view(np.uint64)]).view(np.uint32)
            short = lines.size[line] <= SMALL_SET
            columns = {
                "word": word,
                "before": group_of(np.r_[lines.words[at - (place[: len(at)] > 0)], np.zeros(len(copies), np.uint64)]),
                "key": key[lines.doc[line]],
                "low": np.where(short, low[line] ^ high[line], low[line]),
                "high": np.where(short, np.uint64(0), high[line]),
                "line": lines.number[line].astype(np.int32),
                "size": lines.size[line].astype(np.int32),
                "place": place.astype(np.int32),
                "whole": np.where(place == 0, whole[line], np.uint64(0)),
                "doc_id": np.where(place == 0, doc_id[lines.doc[line]], 0),
            }
            order = np.argsort(word, kind="stable")
            columns = {c: columns[c][order] for c in POSTING}
            bucket = (columns["word"].astype(np.int64) * buckets) >> 32
            cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
            columns["word"] = np.diff(columns["word"], prepend=np.uint32(0))
            columns["word"][cuts[:-1]] = word[order[cuts[:-1]]]
            parts = [packed([c[i:j] for c in columns.values()]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]].astype(np.int32)), pa.array(np.diff(cuts).astype(np.int32)), pa.array(parts, pa.binary())], ["bucket", "n", "postings"])

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prefix words at which a line may have a similar one that it hasn't met at the word before, and copies."""
        for some in whole_groups(batches, "bucket"):
            cuts = np.flatnonzero(np.r_[True, np.diff(np.asarray(some.column("bucket"))) != 0, True])
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                rows = merged_postings(some.column("n")[i:j].to_pylist(), some.column("postings")[i:j])
                copies = np.r_[np.flatnonzero(rows["place"] < 0), later_copies(rows)]
                yield pa.RecordBatch.from_arrays([pa.array(rows["key"][copies]), pa.array(rows["line"][copies]), pa.array(np.full(len(copies), -1, np.int32))], ["key", "line", "place"])
                others = np.ones(len(rows["word"]), bool)
                others[copies] = False
                others = np.flatnonzero(others)
                others = others[np.argsort((rows["word"][others].astype(np.uint64) << np.uint64(32)) | rows["size"][others].astype(np.uint64))]
                others = others[group_starts(rows["word"][others])[1] > 1]
                rows = {c: rows.pop(c)[others] for c in POSTING if c not in ("whole", "doc_id")}
                rows["fold"] = rows["low"] ^ rows["high"]
                rows["before"] = np.where(rows["place"] > 0, rows["before"], -1 - np.arange(len(others)) - 2**31)
                flagged = with_partners(rows, similarity)
                yield pa.RecordBatch.from_arrays([pa.array(rows[c][flagged]) for c in ("key", "line", "place")], ["key", "line", "place"])

    def word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The marked prefix words of lines, each with the line's whole word set."""
        listed = (batch.filter(batch.column("marked").is_valid()) for batch in batches)
        for rows, data, offsets in hashing.text_slices(restore_texts(listed), "text"):
            lists = rows.column("marked")
            lines = Lines(data, offsets, classes)
            key, doc_id = np.asarray(rows.column("key")), np.asarray(rows.column("doc_id").fill_null(-(2**63)))
            doc = np.repeat(np.arange(rows.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            marked = lists.flatten()
            line = np.searchsorted(lines.doc, doc) + np.asarray(marked.field("line"))
            place = np.asarray(marked.field("place"))
            copies = line[place < 0]
            compared = (place >= 0) & ~np.isin(line, copies)
            kept, place = line[compared], place[compared]
            raw, start, end = lines.words.tobytes(), 8 * lines.start, 8 * (lines.start + lines.size)
            sets = {i: raw[start[i] : end[i]] for i in np.unique(kept)}
            both = np.r_[kept, copies]
            word = group_of(np.r_[lines.words[lines.start[kept] + place], repeats.spread(key[lines.doc[copies]], lines.number[copies]).view(np.uint64)])
            columns = [pa.array(word), pa.array(doc_id[lines.doc[both]]), pa.array(key[lines.doc[both]]), pa.array(lines.number[both].astype(np.int32)), pa.array([sets[i] for i in kept] + [None] * len(copies), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "doc_id", "key", "line", "words"])

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lines with a similar earlier line, from groups sorted by corpus order."""
        for group in whole_groups(batches, "word"):
            first, _ = group_starts(np.asarray(group.column("word")))
            rank = np.arange(len(first)) - first
            data, offsets = hashing.binary_parts(group.column("words"))
            words, offsets = data[offsets[0] : offsets[-1]].view(np.uint64), (offsets - offsets[0]) // 8
            size = np.diff(offsets)
            key, line = np.asarray(group.column("key")), np.asarray(group.column("line"))
            gone = size == 0
            active, k = np.flatnonzero(rank > 0), 0
            while len(active):
                head = first[active] + k
                need = least_common(size[head], size[active], similarity)
                other = (key[head] != key[active]) | (line[head] != line[active])
                try_ = np.flatnonzero((np.minimum(size[head], size[active]) >= need) & other)
                gone[active[try_[similar(words, offsets[:-1], size, head[try_], active[try_], similarity)]]] = True
                k += 1
                active = active[(rank[active] > k) & ~gone[active]]
            yield group.select(["key", "line"]).filter(pa.array(gone))

    found = texts.select("doc_id", "key", "text").mapInArrow(postings, "bucket int, n int, postings binary")
    found = found.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(partners, "key long, line int, place int")
    marked = found.groupBy("key").agg(F.collect_set(F.struct("line", "place")).alias("marked"))
    stored = texts.mapInArrow(compress_texts, StructType([*texts.schema, StructField("n_bytes", LongType())]))
    sets = repeats.with_lists(stored, marked).mapInArrow(word_sets, "word int, doc_id long, key long, line int, words binary")
    gone = sets.repartition("word").sortWithinPartitions("word", "doc_id", "line", "key").mapInArrow(later, "key long, line int")
    if blocks.max() > 1:
        lines = staged(lines_in_blocks(texts, classes, blocks, similarity, least_words), "lines")
        gone = gone.unionByName(repeated_in_blocks(lines, int(blocks.max()), similarity))
    gone = gone.groupBy("key").agg(F.collect_set("line").alias("gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in restore_texts(batches):
            kept, counts = [], []
            for text, lines in zip(batch.column("text"), batch.column("gone"), strict=True):
                parts, left_out = text.as_py().split(b"\n"), set(lines.as_py() or ())
                kept.append(b"\n".join(p for i, p in enumerate(parts) if i not in left_out))
                counts.append((len(parts), len(left_out)))
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts, strict=True))], ["rest", "text", "n_lines", "n_removed"])

    schema = StructType([texts.schema["rest"], StructField("text", BinaryType()), StructField("n_lines", LongType()), StructField("n_removed", LongType())])
    result = repeats.with_lists(stored, gone).mapInArrow(cut, schema)
    kept = (F.col("text").cast("string") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns)
    return result.select(*kept, "n_lines", "n_removed")
