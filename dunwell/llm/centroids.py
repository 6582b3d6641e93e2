"""Clusters of vectors around centroids, computed in whole numbers by Spark's own expressions.

Distances to the centroids are folds over pairs of arrays, the nearest centroid is the smallest of (distance, number), and new
centroids come from one sum per component. Only the centroids and their sums reach the driver; everything is exact, so the
result doesn't depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwell.llm.integer_vectors import integer_vectors, literal
from dunwell.llm.tables import staged

CLUSTERED = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def squared_distance(vector: str, centroid: list[int]) -> Column:
    """Squared Euclidean distance of a column of whole-number vectors to a fixed one."""
    apart = F.zip_with(F.col(vector).cast("array<bigint>"), literal(centroid), lambda x, c: (x - c) * (x - c))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x)


def nearest(vector: str, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid; of equally near ones the first."""
    return F.array_min(F.array(*(F.struct(squared_distance(vector, c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids))))


def first_centroids(points: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The vectors of the ``k`` ids with the smallest hashes, in that order; of several vectors of one id the smallest."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = points.select(name.alias("name")).distinct().orderBy("name").limit(k)
    found = points.withColumn("name", name).join(F.broadcast(chosen), "name").groupBy("name").agg(F.min("vector").alias("vector"))
    return [r["vector"] for r in sorted(found.collect(), key=lambda r: r["name"])]


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256 for each usable vector.

    ``vectors`` has vec_id and embedding. Vectors with exactly ``dimensions`` components are scaled to whole numbers (see
    ``integer_vectors`` for those that take no part). In each of ``rounds`` rounds every vector joins its nearest centroid, and
    each centroid that has vectors moves to the floor of their mean. Distances are squared; inertia is their sum over the
    cluster and over all, null if it doesn't fit a long. Repeated rows are vectors of their own; fewer than ``k`` ids
    give fewer clusters, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    points = staged(integer_vectors(vectors.select("vec_id", "embedding"), scale).where(F.size("vector") == dimensions), "points")
    centroids = first_centroids(points, k, seed)
    if not centroids:
        return spark.createDataFrame([], CLUSTERED)
    sums = [F.sum(F.col("vector")[i].cast("long")).alias(f"sum_{i}") for i in range(dimensions)]
    for _ in range(rounds):
        joined = points.select("vector", nearest("vector", centroids)["cluster"].alias("cluster"))
        for r in joined.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
            centroids[r["cluster"]] = [r[f"sum_{i}"] // r["n"] for i in range(dimensions)]
    last = staged(points.select(F.col("vec_id").cast("long").alias("vec_id"), nearest("vector", centroids).alias("to")).select("vec_id", "to.*"), "clusters")
    sizes = {r["cluster"]: int(r["total"]) for r in last.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    whole = [total if total < 2**63 else None for total in (*(sizes.get(i, 0) for i in range(len(centroids))), sum(sizes.values()))]
    own = F.array(*(F.lit(total).cast("long") for total in whole))
    digests = F.array(*(F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for c in centroids))
    return last.select("vec_id", "cluster", "distance", own[F.col("cluster")].alias("cluster_inertia"), own[len(centroids)].alias("inertia"), digests[F.col("cluster")].alias("centroid_sha256"))
