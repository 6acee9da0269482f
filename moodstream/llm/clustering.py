"""Cluster vectors around centroids with integer arithmetic in Spark expressions.

Components are scaled to integers, so distances and centroids are exact and do
not depend on how the rows are partitioned. A row is compared with the
centroids as literal arrays in the plan, and each round's new centroids come
from column sums that are combined in every task before the shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.llm.common import constant_longs, stored
from moodstream.llm.vectors import usable_vectors


def nearest_centroid(vector: Column, centroids: list[list[int]]) -> Column:
    """struct(distance, cluster) of the centroid nearest to ``vector``, ties to the smaller number."""
    literals = F.array(*[constant_longs(centroid) for centroid in centroids])
    squares = lambda centroid: F.zip_with(vector, centroid, lambda x, c: (x - c) * (x - c))
    distance = lambda centroid: F.aggregate(squares(centroid), F.lit(0).cast("long"), lambda total, square: total + square)
    return F.array_min(F.transform(literals, lambda centroid, i: F.struct(distance(centroid).alias("distance"), i.alias("cluster"))))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest seeded SHA-256 digests, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    return [r["vector"] for r in points.orderBy(digest, "vector").limit(clusters).select("vector").collect()]


def moved_centroids(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid moved to the floored mean of the vectors nearest to it; one without vectors stays."""
    width = len(centroids[0])
    sums = (points.select("vector", nearest_centroid(F.col("vector"), centroids)["cluster"].alias("cluster")).groupBy("cluster")
            .agg(F.count("*"), *[F.sum(F.get("vector", F.lit(i))) for i in range(width)]))
    means = {cluster: [total // count for total in totals] for cluster, count, *totals in sums.collect()}
    return [means.get(cluster, centroid) for cluster, centroid in enumerate(centroids)]


def cluster_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", width: int = 64, clusters: int = 16,
                    rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector of ``width`` components.

    Components x count as floor(scale * x). ``distance`` is squared Euclidean to
    the row's centroid, the inertias are its sums over the cluster and over all
    rows, and the digest is that of the centroid's components joined by commas.
    Null vectors, those of another width and those with null or non-finite
    components are left out. Repeated rows count each time. With fewer vectors
    than ``clusters``, each vector starts a cluster. Distances must fit 63 bits.
    """
    kept = usable_vectors(table, id_col, vector_col).where(F.size("vector") == width)
    points = stored(kept.select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")), "integer-vectors")
    centroids = first_centroids(points, clusters, seed) or [[0] * width]
    for _ in range(rounds):
        centroids = moved_centroids(points, centroids)
    assigned = stored(points.select("id", nearest_centroid(F.col("vector"), centroids).alias("nearest")), "assigned-vectors")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("nearest.cluster").agg(F.sum("nearest.distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    of_cluster = lambda values: F.get(F.array(*[F.lit(value) for value in values]), F.col("nearest.cluster"))
    return assigned.select("id", "nearest.cluster", "nearest.distance",
                           of_cluster([inertia.get(i, 0) for i in range(len(centroids))]).cast("long").alias("cluster_inertia"),
                           F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(digests).alias("centroid_sha256"))
