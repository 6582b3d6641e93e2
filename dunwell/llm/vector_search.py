"""Approximate nearest neighbours by a permutation index.

Every vector is described by its nearest pivots in order of distance. Each pivot has an inverted file of the vectors
near it, kept per segment of the table and posted once. A query reads the files of its own nearest pivots, ranks what it finds by how well
the orders agree (the footrule distance of the two permutations), and computes exact distances for the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwell.llm.tables import staged

#: Rows of a segment, whose inverted files one task holds while all queries pass.
SEGMENT_ROWS = 1 << 14
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector, without vectors that are null or zero or hold null or non-finite components."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where("vec_id is not null and vector is not null").where(finite & F.exists("vector", lambda x: x != 0))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, near: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    distance = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :near]


def parts_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a batch whose vectors have one length."""
    return np.asarray(batch.column("vec_id")), np.asarray(batch.column("vector").flatten()).reshape(batch.num_rows, -1)


class Files:
    """The inverted files of a segment: for each pivot, the rows near it and its place among their nearest pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, near: int):
        self.ids, self.vectors, self.near = ids, vectors, near
        posts = nearest_pivots(vectors, pivots, near).ravel()
        order = np.argsort(posts, kind="stable")
        self.ends = np.searchsorted(posts[order], np.arange(len(pivots) + 1))
        self.row, self.place = order // near, order % near

    def search(self, query_id: int, query: np.ndarray, order: np.ndarray, k: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the best ``k`` rows among those whose pivots come in the order most like the query's."""
        agreement = np.zeros(len(self.ids), np.int64)
        for at, pivot in enumerate(order):
            file = slice(self.ends[pivot], self.ends[pivot + 1])
            agreement[self.row[file]] += self.near - np.maximum(self.place[file], at)
        most = min(len(self.ids), max(10 * k, int(np.ceil(share * len(self.ids)))))
        best = np.argpartition(-agreement, most - 1)[:most]
        best = best[self.ids[best] != query_id]
        score = np.sqrt(((self.vectors[best] - query) ** 2).sum(axis=1))
        nearest = np.lexsort((self.ids[best], score))[:k]
        return self.ids[best][nearest], score[nearest]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 256, near: int = 64, share: float = 0.15) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the ``k`` nearest vectors found for each query, nearest first.

    Both inputs have vec_id and embedding. Unusable vectors (see ``usable``) and those that aren't of the most frequent
    length take no part. Of rows that share a vec_id, the one with the smallest vector counts. A query's own vec_id is no
    candidate. Score is the Euclidean distance; ties go to the smaller vec_id. Of equal vectors only the k + 1 smallest
    vec_ids can be among the nearest, so the rest is left out early.

    ``pivots`` distinct vectors, picked by a hash, are the pivots; all vectors are indexed. Segments are posted once, and every
    query visits each of them. There it compares exactly the ``share`` of vectors (at least 10 k) whose footrule distance
    is smallest.
    """
    rows, asked = (usable(x).groupBy("vec_id").agg(F.min("vector").alias("vector")) for x in (vectors, queries))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (x.where(F.size("vector") == length["n"]) for x in (rows, asked))
    points = np.array([r["vector"] for r in rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(pivots).collect()])
    near = min(near, len(points))
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = staged(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("vec_id", "vector"), "candidates")
    segments = -(-candidates.count() // SEGMENT_ROWS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by segment, those of the table first."""
        held: list[pa.RecordBatch] = []
        name, files = None, None
        for batch in batches:
            kind = np.asarray(batch.column("segment")) * 2 + np.asarray(batch.column("asks").cast(pa.int8()))
            cuts = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1], True]) if batch.num_rows else []
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(low, high - low)
                if name != kind[low] // 2:
                    name, held, files = kind[low] // 2, [], None
                if not kind[low] % 2:
                    held.append(part)
                    continue
                if not held:
                    continue
                files = files or Files(*parts_of(pa.concat_batches(held)), points, near)
                ids, wanted = parts_of(part)
                found = [(np.full(k, i), *files.search(i, query, order, k, share)) for i, query, order in zip(ids, wanted, nearest_pivots(wanted, points, near), strict=True)]
                columns = zip(*((i[: len(best)], best, score) for i, best, score in found), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["query_id", "vec_id", "score"])

    table = candidates.withColumn("segment", F.pmod(F.xxhash64("vec_id"), F.lit(segments))).withColumn("asks", F.lit(False))
    visits = asked.withColumn("segment", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(segments - 1).cast("long")))).withColumn("asks", F.lit(True))
    both = table.unionByName(visits).repartition("segment").sortWithinPartitions("segment", "asks")
    closest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return both.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
