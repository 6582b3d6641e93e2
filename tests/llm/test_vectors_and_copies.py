"""Clusters, hard negatives and groups of equal texts, against plain versions on rows made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dunwell.llm import centroids, exact_duplicates, hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int, vector string, distance int"


def vectors(spark, rows):
    """Columns that clash with the operators' own names come along."""
    return spark.createDataFrame([(i, v, l, "kept", 1) for i, v, l in rows], VECTORS).repartition(4)


@pytest.fixture(scope="module")
def points():
    """Clustered vectors, many equal ones, ties, and rows that take no part."""
    rng = random.Random(3)
    hubs = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in hubs[i % 5]], i % 3) for i in range(900)]
    rows += [(i, hubs[0], i % 2) for i in range(900, 1200)]
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("-inf")], [0.0] * 6, [1e300] * 6]
    return rows + [(1200 + i, v, 1) for i, v in enumerate(odd)] + [(1300, hubs[1], None)]


def usable(v, size=None):
    return v and all(x is not None and np.isfinite(x) and abs(x) <= 1 << 18 for x in v) and (size is None or len(v) == size)


def test_clusters(spark, points):
    kept = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v, _ in points if usable(v, 6)]
    first = sorted(kept, key=lambda row: hashlib.sha256(f"9:{row[0]}".encode()).hexdigest())[:4]
    centres, values = np.array([v for _, v in first]), np.array([v for _, v in kept])
    for _ in range(3):
        to = ((values[:, None] - centres) ** 2).sum(2).argmin(1)
        for c in set(to):
            centres[c] = values[to == c].sum(0) // (to == c).sum()
    apart = ((values[:, None] - centres) ** 2).sum(2)
    to, distance = apart.argmin(1), apart.min(1)
    found = centroids.cluster_vectors(vectors(spark, points), 4, 3, 6, 64, 9).collect()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    assert {tuple(r) for r in found} == {(i, c, d, distance[to == c].sum(), distance.sum(), digest[c]) for (i, _), c, d in zip(kept, to, distance)}
    assert len(found) == len(kept)


def test_clusters_of_few_and_repeated_rows(spark):
    rows = [(1, [0.5, 0.5], None), (1, [0.5, 0.5], None), (2, [-0.5, 0.25], None), (None, [0.0, 0.0], None)]
    found = centroids.cluster_vectors(vectors(spark, rows), dimensions=2).collect()
    assert len(found) == 4 and {r.cluster for r in found} == {0, 1, 2} and {r.inertia for r in found} == {0}
    assert centroids.cluster_vectors(vectors(spark, rows).where("false")).count() == 0
    assert centroids.cluster_vectors(vectors(spark, rows)).count() == 0


def plain_hard_negatives(rows, anchors, positives=5, negatives=3):
    rows = {i: (np.floor(256 * np.array(v)).astype(int), l) for i, v, l in rows if l is not None and usable(v)}
    out = set()
    for anchor in filter(anchors, rows):
        own, label = rows[anchor]
        scores = {i: int(v @ own) for i, (v, _) in rows.items() if len(v) == len(own) and i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if rows[i][1] == label][:positives]:
            near = [i for i in order if rows[i][1] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out |= {(anchor, p, n + 1, i, scores[p], scores[i]) for n, i in enumerate(near[:negatives])}
    return out


@pytest.mark.parametrize("segment_rows", [50, 1 << 14])
def test_hard_negatives(spark, points, segment_rows):
    repeated = points + points[:40]
    found = hard_negatives.mine_hard_negatives(vectors(spark, repeated), F.col("vec_id") % 20 == 0, segment_rows=segment_rows).collect()
    assert {tuple(r) for r in found} == plain_hard_negatives(points, lambda i: i % 20 == 0)
    assert len(found) == len({tuple(r) for r in found}) > 100


def test_hard_negatives_of_large_numbers_and_none(spark):
    rows = [(i, [1000.0 * i, 900_000.0 / (i + 1)], i % 2) for i in range(30)]
    found = hard_negatives.mine_hard_negatives(vectors(spark, rows), F.col("vec_id") < 9).collect()
    assert found and {tuple(r) for r in found} == plain_hard_negatives(rows, lambda i: i < 9)
    assert hard_negatives.mine_hard_negatives(vectors(spark, rows), F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors(spark, rows).where("false"), F.lit(True)).count() == 0


def test_segments_are_found_without_the_vectors(spark):
    """Short, equal and long vectors; only one scan reads them, to join them to their segment."""
    rows = [(i, [i % 7, -i, 3][: 1 + i % 3], i % 2) for i in range(300)] + [(i, [5, 5], 0) for i in range(300, 400)]
    table = hard_negatives.with_segments(spark.createDataFrame(rows, "vec_id long, vector array<int>, label long"), 20)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert plan.count("vector:array<int>") == 1
    found = table.collect()
    assert sorted((r.vec_id, r.vector, r.label) for r in found) == rows
    assert all(r.length == len(r.vector) for r in found)
    assert len({(r.segment, r.length) for r in found}) == len({r.segment for r in found}) > 15


def test_boxes_bound_the_inner_products():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (3000, 9))
    tree = hard_negatives.Tree(np.arange(3000), np.zeros(3000, int), vectors)
    low, high = tree.levels[0]
    for query in rng.integers(-50, 50, (20, 9)):
        scores = np.split(tree.vectors @ query, np.arange(hard_negatives.LEAF_ROWS, 3000, hard_negatives.LEAF_ROWS))
        above, below = np.maximum(query, 0), np.minimum(query, 0)
        assert all(s.max() <= top for s, top in zip(scores, high @ above + low @ below, strict=True))
        assert all(s.min() >= bottom for s, bottom in zip(scores, low @ above + high @ below, strict=True))


@pytest.mark.parametrize("kind", [np.float64, np.int64])
def test_tree_answers_many_queries_in_few_steps(kind, monkeypatch):
    """Ties, ranges that nothing fits, and a label with fewer rows than wanted; each node is visited once, not once for each query."""
    rng = np.random.default_rng(4)
    ids, labels, vectors = rng.permutation(2000), np.r_[7, 7, rng.integers(0, 3, 1998)], rng.integers(-9, 9, (2000, 5)).astype(kind)
    tree, asked = hard_negatives.Tree(ids, labels, vectors), np.arange(100)
    least = np.tile([hard_negatives.LOWEST, 20, hard_negatives.HIGHEST], (100, 1))
    most = np.tile([hard_negatives.HIGHEST, 60, hard_negatives.LOWEST], (100, 1))
    visits, pop = [], hard_negatives.heapq.heappop
    monkeypatch.setattr(hard_negatives.heapq, "heappop", lambda queue: visits.append(1) or pop(queue))
    for same in (True, False):
        visits.clear()
        found = tree.search(vectors[asked], ids[asked], labels[asked], same, least, most, 4)
        assert len(visits) <= sum(len(low) for low, _ in tree.levels)
        expected = set()
        for q in asked:
            scores = (vectors @ vectors[q]).astype(int)
            fit = ((labels == labels[q]) == same) & (ids != ids[q])
            for r in range(3):
                rows = np.flatnonzero(fit & (scores >= least[q, r]) & (scores <= most[q, r]))
                expected |= {(q, r, ids[i], scores[i]) for i in sorted(rows, key=lambda i: (-scores[i], ids[i]))[:4]}
        assert len(found[0]) == len(expected) and set(zip(*found, strict=True)) == expected


def plain_copies(docs):
    texts = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in docs]
    groups = defaultdict(list)
    for i, t in texts:
        groups[t].append(i)
    least = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, least[t], len(groups[t]), i == least[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in texts), key=repr)


@pytest.mark.parametrize("capacity", [4, 1 << 16])
def test_copies(spark, documents, corpus, capacity):
    found = exact_duplicates.find_copies(documents, capacity).collect()
    assert sorted(map(tuple, found), key=repr) == plain_copies(corpus)


def test_copies_of_odd_rows(spark):
    rows = [(i, "template\t text") for i in range(3000)] + [(5, "template  text"), (None, "template text"), (None, "alone"), (None, "alone"), (7000, None), (7001, ""), (7002, " "), (7003, "\n\t "), (7004, " "), (7005, "A"), (7006, "a")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, key int, bucket string").repartition(6)
    assert sorted(map(tuple, exact_duplicates.find_copies(docs, 3).collect()), key=repr) == plain_copies(rows)
    assert exact_duplicates.find_copies(docs.where("false")).count() == 0


def test_copies_use_no_python_workers(documents):
    plan = exact_duplicates.find_copies(documents)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", plan)


def test_directory_splits_overfull_buckets():
    rng = random.Random(2)
    sizes = {value: rng.choice([0, 1, 2, 30, 400]) for value in range(256)}
    slots = exact_duplicates.build_directory(sizes, 8, 100)
    depth = len(slots).bit_length() - 1
    held, values = defaultdict(int), defaultdict(set)
    for value, n in sizes.items():
        held[slots[value >> (8 - depth)]] += n
        values[slots[value >> (8 - depth)]].add(value)
    for bucket, of in values.items():
        assert held[bucket] <= 100 or len(of) == 1
        assert len(of) & (len(of) - 1) == 0 and max(of) - min(of) == len(of) - 1 and min(of) % len(of) == 0
    assert exact_duplicates.build_directory({0: 5}, 4, 5) == [0] == exact_duplicates.build_directory({}, 4, 5)
