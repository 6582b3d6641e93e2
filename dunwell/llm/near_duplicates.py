"""Classes of near-duplicate documents: BagMinHash signatures of word shingles, banding, and exact verification.

BagMinHash (Ertl, 2018) draws the points of a Poisson process for every shingle, with a rate that grows with the
shingle's weight (how often it occurs). The earliest point of each register makes the signature; two texts agree in a
register with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwell.llm import hashing
from dunwell.llm.components import components
from dunwell.llm.tables import staged

#: Texts are cut into shingles in runs of about so many bytes; signing them takes some 30 bytes of memory for each.
RUN_BYTES = 1 << 19


def shingle_counts(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle hash and count of each distinct shingle; texts of fewer words have one shingle of them all."""
    words, starts = hashing.words(data, offsets, hashing.FOLDED_WORDS)
    size = np.diff(starts)
    per_text = np.where(size >= width, size - width + 1, np.minimum(size, 1))
    doc = np.repeat(np.arange(len(size)), per_text)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + starts[doc]
    value = hashing.Spans(words).of(at, np.minimum(at + width, starts[doc + 1]))
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    first = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])]) if len(doc) else np.zeros(0, np.int64)
    return doc[first], value[first], np.diff(np.r_[first, len(doc)])


def bag_minhash(doc: np.ndarray, value: np.ndarray, count: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Signatures (texts x size) of weighted sets; infinite for a text without elements.

    Weights are cut into the levels [0, 1), [1, 2), [2, 4), ... Each element has one Poisson process per level below
    its weight, at a rate of the level's width. A point also draws a weight within its level and counts only below the
    element's own, so heavier copies of an element share all points of lighter ones. An element is done once its next
    point comes after all registers of its text are settled.
    """
    signature = np.full(texts * size, np.inf)
    levels = np.where(count > 1, np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64) + 1, 1)
    row = np.repeat(np.arange(len(doc)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    doc, weight = doc[row], count[row]
    state = hashing.mix(value[row] + level.astype(np.uint64) * hashing.BASE)
    time = np.zeros(len(row))
    while len(doc):
        state = hashing.mix(state + hashing.BASE)
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / width
        latest = signature.reshape(texts, size).max(axis=1)
        open_ = time < latest[doc]
        doc, weight, low, width, state, time = (x[open_] for x in (doc, weight, low, width, state, time))
        draw = hashing.mix(state ^ hashing.TOP)
        drawn = low + (draw >> np.uint64(40)).astype(np.float64) / 2.0**24 * width
        counts = drawn < weight
        register = (draw & np.uint64(0xFFFFFFFF)) % np.uint64(size)
        np.minimum.at(signature, doc[counts] * size + register[counts].astype(np.int64), time[counts])
    return signature.reshape(texts, size)


def band_keys(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """doc_id, text_key (equal for equal texts), bands: one hash per band of the text's signature; none without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in hashing.text_slices(batches, "text", RUN_BYTES):
            doc, value, count = shingle_counts(data, offsets, width)
            signature = bag_minhash(doc, value, count, part.num_rows, bands * rows).view(np.uint64).reshape(-1, rows)
            key = np.tile(np.arange(bands, dtype=np.uint64), part.num_rows)
            for k in range(rows):
                key = hashing.mix(key * hashing.BASE + signature[:, k])
            some = np.bincount(doc, minlength=part.num_rows) > 0
            ends = np.r_[0, np.cumsum(some * bands)].astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(key[np.repeat(some, bands)].view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), keys], ["doc_id", "text_key", "bands"])

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows_in = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("text_key", F.unhex(F.md5("text")))
    return rows_in.mapInArrow(sign, "doc_id long, text_key binary, bands array<long>")


def verified(pairs: DataFrame, docs: DataFrame, similarity: float, width: int) -> DataFrame:
    """The pairs (a, b) of doc_ids whose texts' shingle multisets have at least this weighted Jaccard similarity."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                texts = [t.as_py() or b"" for pair in zip(part.column("text_a"), part.column("text_b"), strict=True) for t in pair]
                data = np.frombuffer(b"".join(texts), np.uint8)
                doc, value, count = shingle_counts(data, np.r_[0, np.cumsum([len(t) for t in texts])], width)
                pair = doc // 2
                order = np.lexsort((value, pair))
                pair, value, count = pair[order], value[order], count[order]
                twice = np.flatnonzero((pair[1:] == pair[:-1]) & (value[1:] == value[:-1]))
                common = np.bincount(pair[twice], np.minimum(count[twice], count[twice + 1]), part.num_rows)
                total = np.bincount(pair, count, part.num_rows) - common
                yield part.select(["a", "b"]).filter(pa.array(common >= similarity * np.maximum(total, 1e-9)))

    left = pairs.join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
    return left.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def with_classes(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups (band, id, ...) that links leave in several classes, with each member's class and the group's largest."""
    roots = components(links).withColumnRenamed("node", "id")
    placed = groups.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    sizes = placed.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("band").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("classes"))
    return placed.join(main.where("classes > 1").drop("classes"), "band")


def rare_shingle_pairs(ids: DataFrame, docs: DataFrame, similarity: float, width: int) -> DataFrame:
    """Pairs (a, b) of different roots that may be similar, one of them apart; ``ids`` has id, root and apart.

    Similar texts share a shingle among their rarest ones, early enough in both to leave room for all they must have in
    common. Changed copies of one text differ in just these, so copies that aren't similar hardly meet.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in hashing.text_slices(batches, "text", RUN_BYTES):
            doc, value, count = shingle_counts(data, offsets, width)
            total = np.bincount(doc, count, part.num_rows).astype(np.int64)
            columns = [part.column(c).take(pa.array(doc)) for c in ("id", "root", "apart")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(value.view(np.int64)), pa.array(count), pa.array(total[doc])], ["id", "root", "apart", "shingle", "n", "size"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    found = staged(ids.join(texts, "id").dropDuplicates(["id"]).mapInArrow(shingles, "id long, root long, apart boolean, shingle long, n long, size long"), "shingles")
    known = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"))
    before = Window.partitionBy("id").orderBy("texts", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    placed = found.join(known, "shingle").withColumn("left", F.col("size") - F.coalesce(F.sum("n").over(before), F.lit(0)))
    rare = staged(placed.where((F.col("texts") > 1) & (F.col("left") >= F.col("size") * similarity - 1e-6)).select("shingle", "id", "root", "apart", "size", "left"), "rare")
    other = rare.where("apart").select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("id", "root", "size", "left")))
    room = F.least("left", "other_left") >= (F.col("size") + F.col("other_size")) * (similarity / (1 + similarity)) - 1e-6
    pairs = rare.join(other, (rare["shingle"] == other["shingle"]) & (F.col("root") != F.col("other_root")) & room)
    return pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, width: int = 5, bands: int = 24, rows: int = 4) -> DataFrame:
    """doc_id, class_id: each document with the smallest doc_id of its class; alone, it is its own class.

    Documents are in a class if a chain of links ties them: equal texts, or shingle multisets of at least ``similarity``.
    At 0.8, one link in about 300,000 shares none of 24 bands of 4 registers and is missed. Rows of one doc_id are one
    document; rows without a doc_id have a null class. Texts without words link only to equal texts.

    In a band's group, all members are first compared with its head, the one that shares most bands with other texts: among
    changed copies that is the least changed. Where this leaves members outside the group's largest class, they are compared
    with all texts of such groups that share a rare shingle with them. So a group of copies costs a few rows per member, and
    no link between classes is lost.
    """
    signed = staged(band_keys(docs, width, bands, rows), "signatures")
    equal = signed.where("doc_id is not null").groupBy("text_key").agg(F.min("doc_id").alias("first"))
    members = signed.join(equal, "text_key")
    copies = members.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    posts = members.where("doc_id = first").select(F.explode("bands").alias("band"), F.col("doc_id").alias("id"))
    sizes = posts.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("least"), F.max("id").alias("most"))
    groups = staged(posts.join(sizes.where("least < most"), "band").select("band", "id", "size"), "bands")
    shared = groups.join(groups.groupBy("id").agg(F.sum("size").alias("shared")), "id")
    heads = shared.groupBy("band").agg(F.max_by("id", F.struct("shared", -F.col("id"))).alias("head"))

    tested = groups.join(heads, "band").where("id <> head").select(F.least("head", "id").alias("a"), F.greatest("head", "id").alias("b")).distinct()
    links = staged(verified(tested, docs, similarity, width), "links")
    placed = with_classes(groups.select("band", "id"), links)
    ids = staged(placed.groupBy("id").agg(F.first("root").alias("root"), F.max(F.col("root") != F.col("main")).alias("apart")), "outside")
    more = staged(rare_shingle_pairs(ids, docs, similarity, width), "pairs")
    links = links.unionByName(verified(more, docs, similarity, width))
    classes = components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    return signed.select("doc_id").distinct().join(classes, "doc_id", "left").select("doc_id", F.coalesce("root", "doc_id").alias("class_id"))
