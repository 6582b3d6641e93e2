"""Hard negatives: rows of another label that are nearly as close to an anchor as one of its positives.

Closeness is the inner product of whole-number vectors. The table is cut into segments of bounded size, tile by tile along its
first two coordinates. In a segment, rows are packed into an R-tree by sort-tile-recursive order. A node's bounding box gives,
coordinate by coordinate, the interval that an anchor's inner product with its rows can lie in. A search visits the nodes with
the highest upper ends first, and leaves out those outside the wanted scores or strictly below the k-th best so far.

Each anchor first searches its own segment. What it finds there is the bar for all other segments: an anchor is sent only
to those whose boxes reach it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunwell.llm.integer_vectors import integer_vectors
from dunwell.llm.tables import staged

LEAF_ROWS = 128
FANOUT = 16
#: Anchors that are looked up together.
QUERIES = 256
#: Open ends of score ranges; no inner product reaches them.
LOWEST, HIGHEST = -(2**62), 2**62


def packed_order(vectors: np.ndarray) -> np.ndarray:
    """Rows in sort-tile-recursive order over the coordinates that vary most, so that each run of LEAF_ROWS is a compact tile."""
    pages = -(-len(vectors) // LEAF_ROWS)
    spread = np.argsort(-vectors.astype(float).var(axis=0), kind="stable")[: max(1, math.ceil(math.log2(max(pages, 2))))]

    def tile(rows: np.ndarray, left: int) -> Iterator[np.ndarray]:
        pages = -(-len(rows) // LEAF_ROWS)
        if pages <= 1 or not left:
            yield rows
            return
        rows = rows[np.argsort(vectors[rows, spread[len(spread) - left]], kind="stable")]
        slabs = math.ceil(pages ** (1 / left))
        width = LEAF_ROWS * -(-pages // slabs)
        for low in range(0, len(rows), width):
            yield from tile(rows[low : low + width], left - 1)

    return np.concatenate([*tile(np.arange(len(vectors)), len(spread))])


class Tree:
    """An R-tree over the rows of a segment; level 0 holds the leaves, and the last level the root."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = packed_order(vectors)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), LEAF_ROWS)
        self.levels = [(np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, query_labels: np.ndarray, same: bool, least: np.ndarray, most: np.ndarray, k: int,
    ) -> tuple[np.ndarray, ...]:
        """query, range, id, score: for each range of scores of each query, the best ``k`` rows of the same or of other labels.

        ``least`` and ``most`` have a row for each query and a column for each of its ranges. The queries go down the tree
        together, so that each node is compared once with all that still need it.
        """
        above, below, kth = np.maximum(queries, 0), np.minimum(queries, 0), least.copy()
        best = tuple(np.zeros(0, np.int64) for _ in range(4))
        everyone = np.arange(len(queries))
        queue = [(-HIGHEST, len(self.levels) - 1, 0, everyone, np.full(len(queries), HIGHEST), np.full(len(queries), LOWEST))]
        while queue:
            _, level, node, asking, top, bottom = heapq.heappop(queue)
            asking = asking[((top[:, None] >= kth[asking]) & (bottom[:, None] <= most[asking])).any(1)]
            if not len(asking):
                continue
            if level:
                low, high = (side[node * FANOUT : (node + 1) * FANOUT] for side in self.levels[level - 1])
                tops, bottoms = (high @ above[asking].T + low @ below[asking].T, low @ above[asking].T + high @ below[asking].T)
                for i in range(len(low)):
                    heapq.heappush(queue, (-int(tops[i].max()), level - 1, node * FANOUT + i, asking, tops[i], bottoms[i]))
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            fit = ((query_labels[asking, None] == self.labels[rows]) == same) & (query_ids[asking, None] != self.ids[rows])
            scores = (queries[asking] @ self.vectors[rows].T)[:, None]
            query, wanted, row = np.nonzero(fit[:, None] & (scores >= kth[asking, :, None]) & (scores <= most[asking, :, None]))
            if len(query):
                new = asking[query], wanted, self.ids[rows][row], scores[query, 0, row].astype(np.int64)
                best, full = best_of_each(*(np.r_[old, more] for old, more in zip(best, new, strict=True)), k)
                kth[best[0][full], best[1][full]] = best[3][full]
        return best


def best_of_each(query: np.ndarray, wanted: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """The best ``k`` rows of each range of each query, ties to the smaller id; and where the k-th ones stand."""
    order = np.lexsort((ids, -scores, wanted, query))
    query, wanted = query[order], wanted[order]
    starts = np.flatnonzero(np.r_[True, (query[1:] != query[:-1]) | (wanted[1:] != wanted[:-1])])
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    kept = rank < k
    return (query[kept], wanted[kept], ids[order][kept], scores[order][kept]), np.flatnonzero(rank[kept] == k - 1)


def arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a batch whose vectors have one length."""
    flat = np.asarray(batch.column("vector").flatten())
    return np.asarray(batch.column("vec_id")), np.asarray(batch.column("label")), flat.reshape(batch.num_rows, -1)


def score_ranges(wanted: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """positive_id, least and most with a row for each list and a column for each place in it; no score fits where a list is shorter."""
    sizes = np.asarray(wanted.value_lengths())
    filled = np.arange(sizes.max(initial=0)) < sizes[:, None]
    out = []
    for values, blank in zip(wanted.flatten().flatten(), (0, HIGHEST, LOWEST), strict=True):
        out.append(np.full(filled.shape, blank))
        out[-1][filled] = np.asarray(values)
    return tuple(out)


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """Floating point where it computes these inner products exactly, which is faster; else integers."""
    largest = [int(np.abs(x.astype(np.int64)).max(initial=0)) for x in (a, b)]
    return np.float64 if largest[0] * largest[1] * max(a.shape[1], 1) < 2**52 else np.int64


def searcher(same: bool, k: int):
    """A function for sorted rows of whole segments: builds each segment's tree, then looks up the anchors that follow."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        name, trees = None, {}
        for batch in batches:
            if not batch.num_rows:
                continue
            segments, asks = np.asarray(batch.column("segment")), np.asarray(batch.column("asks").cast(pa.int8()))
            cuts = np.flatnonzero(np.r_[True, (segments[1:] != segments[:-1]) | (asks[1:] != asks[:-1]), True])
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(low, high - low)
                if name != segments[low]:
                    name, held, trees = segments[low], [], {}
                if not asks[low]:
                    held.append(part)
                    continue
                ids, labels, vectors = arrays(part)
                if not trees:
                    rows = arrays(pa.concat_batches(held))
                kind = exact_type(rows[2], vectors)
                if kind not in trees:
                    trees[kind] = Tree(*rows[:2], rows[2].astype(kind))
                for start in range(0, len(ids), QUERIES):
                    some = slice(start, start + QUERIES)
                    positives, least, most = score_ranges(part.column("wanted")[some])
                    query, wanted, own, scores = trees[kind].search(vectors[some].astype(kind), ids[some], labels[some], same, least, most, k)
                    yield pa.RecordBatch.from_arrays([ids[some][query], positives[query, wanted], own, scores], ["anchor_id", "positive_id", "vec_id", "score"])

    return search


FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def divided(rows: DataFrame, keys: list[str], coordinate: str, segment_rows: int, dimensions: int, name: str) -> DataFrame:
    """The rows of each key cut into slabs along one coordinate, as many as a cube of segments has along ``dimensions`` sides.

    Slabs are runs of 64ths of the rows, told by approximate quantiles; where they fall affects speed only.
    """
    slabs = F.ceil(F.pow(F.ceil(F.count(F.lit(1)) / segment_rows), 1 / dimensions))
    cuts = rows.groupBy(*keys).agg(slabs.alias("slabs"), F.percentile_approx(coordinate, [i / 64 for i in range(1, 64)], 1000).alias("cuts"))
    below = F.coalesce(F.size(F.filter("cuts", lambda cut: cut < F.col(coordinate))), F.lit(0))
    return rows.join(cuts, keys).withColumn(name, F.floor(below * F.col("slabs") / 64)).drop("slabs", "cuts")


def with_segments(rows: DataFrame, segment_rows: int) -> DataFrame:
    """The rows with ``length`` and ``segment``, a tile of about ``segment_rows`` rows whose vectors have one length.

    A tile that is larger, as where many rows are equal, is dealt out over several segments by a hash of the ids. Tiles are found
    from the ids and first two coordinates alone, so that vectors are moved only once, to meet their segment.
    """
    coordinates = {name: F.try_element_at("vector", F.lit(at)) for name, at in (("first", 1), ("second", 2))}
    rows = staged(rows.withColumns({"length": F.size("vector"), **coordinates}), "vectors")
    tiles = divided(rows.select("vec_id", "length", *coordinates), ["length"], "first", segment_rows, 2, "slab")
    tiles = divided(tiles, ["length", "slab"], "second", segment_rows, 1, "tile")
    keys = ["length", "slab", "tile"]
    parts = tiles.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / segment_rows).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    segments = tiles.join(parts, keys).select("vec_id", F.concat_ws("/", *keys, part).alias("segment"))
    return rows.drop(*coordinates).join(segments, "vec_id")


def bounding_boxes(rows: DataFrame) -> DataFrame:
    """segment, length, box: least and greatest value of each coordinate."""
    values = rows.select("segment", "length", F.posexplode("vector").alias("at", "x"))
    sides = values.groupBy("segment", "length", "at").agg(F.min("x").alias("low"), F.max("x").alias("high"))
    return sides.groupBy("segment", "length").agg(F.sort_array(F.collect_list(F.struct("at", "low", "high"))).alias("box"))


def furthest(end: str, other: str) -> Column:
    """The greatest inner product of ``vector`` with any point of ``box`` (ends high, low), or the least (low, high)."""
    parts = F.zip_with("vector", "box", lambda x, side: x.cast("long") * F.when(x > 0, side[end]).otherwise(side[other]))
    return F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total + part)


def best_rows(table: DataFrame, anchors: DataFrame, wanted: DataFrame, same: bool, k: int) -> DataFrame:
    """anchor_id, positive_id, vec_id, score, rank: the best ``k`` rows for each row of ``wanted``, ties to the smaller vec_id.

    ``table`` has vec_id, label, vector, length and segment, ``anchors`` some of its rows, and ``wanted`` anchor_id,
    positive_id and the range of scores, least and most.
    """

    def visit(asked: DataFrame) -> DataFrame:
        rows = table.select("segment", F.lit(False).alias("asks"), "vec_id", "label", "vector", F.lit(None).cast(asked.schema["wanted"].dataType).alias("wanted"))
        both = rows.unionByName(asked.select("segment", F.lit(True).alias("asks"), "vec_id", "label", "vector", "wanted"))
        return staged(both.repartition("segment").sortWithinPartitions("segment", "asks").mapInArrow(searcher(same, k), FOUND), "found")

    def with_vectors(wanted: DataFrame) -> DataFrame:
        ranges = wanted.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "least", "most")).alias("wanted"))
        return anchors.join(ranges, "vec_id")

    pair = ["anchor_id", "positive_id"]
    near = visit(with_vectors(wanted))
    bar = near.groupBy(*pair).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("bar"))
    raised = wanted.join(bar, pair, "left").withColumn("least", F.greatest("least", "bar"))
    elsewhere = with_vectors(raised).withColumnRenamed("segment", "home").join(bounding_boxes(table), "length").where("segment <> home")
    reached = F.exists("wanted", lambda w: (furthest("high", "low") >= w["least"]) & (furthest("low", "high") <= w["most"]))
    order = Window.partitionBy(*pair).orderBy(F.desc("score"), "vec_id")
    return near.unionByName(visit(elsewhere.where(reached))).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
    scale: int = 256, segment_rows: int = 1 << 14,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score for the anchors, the rows where ``anchors`` holds.

    ``vectors`` has vec_id, embedding and a whole-number label. Scores are inner products of vectors scaled to whole
    numbers. An anchor's positives are the ``positives`` best other rows of its label. For each of them, the ``negatives`` best
    rows of other labels are returned whose score is between ``least_percent`` and ``most_percent`` of the positive's; a
    positive below 0 has none. Ties go to the smaller vec_id.

    Rows take no part if they lack a vec_id or label, if their vector is empty, or as said in ``integer_vectors``. Vectors are only
    compared with those of their length. Of rows that share a vec_id, the one with the smallest vector and label counts.
    """
    rows = integer_vectors(vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label")), scale)
    rows = rows.where("vec_id is not null and label is not null and size(vector) > 0")
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("vector", "label")).alias("row")).select("vec_id", "row.*")
    table = staged(with_segments(rows, segment_rows), "segments")
    chosen = table.where(anchors)
    everything = [F.lit(LOWEST).alias("least"), F.lit(HIGHEST).alias("most")]
    near = best_rows(table, chosen, chosen.select(F.col("vec_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"), *everything), True, positives)
    near = staged(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    least, most = F.expr(f"({least_percent} * positive_score + 99) div 100"), F.expr(f"{most_percent} * positive_score div 100")
    wanted = near.where("positive_score >= 0").select("anchor_id", "positive_id", least.alias("least"), most.alias("most"))
    found = best_rows(table, chosen, wanted, False, negatives).join(near, ["anchor_id", "positive_id"])
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
