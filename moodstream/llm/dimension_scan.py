"""Approximate nearest neighbours by an adaptive dimension scan within inverted lists.

Vectors are dealt to lists by their nearest centroid; a query probes its nearest
lists. A sample of all vectors gives each query a first bound on the distance of
its neighbours. Within a list, randomly rotated vectors are scanned in blocks of
dimensions, for many queries at once. After each block a hypothesis test on the
partial distances drops the candidates that are unlikely to be near enough; once
most are gone, only the rest are read further.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.common import stored
from moodstream.llm.vectors import best_per_query, k_best, lifted, matrix, usable_vectors

SAMPLE_ROWS = 10_000  # for the centroids; every row is indexed
PROBED_SHARE = 0.75  # of the lists
DIMENSIONS_PER_BLOCK = 16
# A candidate is dropped if its scaled partial distance exceeds the bound by
# more than this many standard errors (about 1 in 10,000 wrongly).
TEST_WIDTH = 2.1
QUERIES_PER_GROUP = 20_000
QUERIES_AT_ONCE = 500
# Below this share of candidates left, the rest are read pair by pair.
FEW_LEFT = 0.1


def centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of a sample."""
    rng = np.random.default_rng(11)
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = closest(sample, centres, 1)[:, 0]
        for c in range(lists):
            if (own := nearest == c).any():
                centres[c] = sample[own].mean(axis=0)
    return centres


def closest(points: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    distance = (centres ** 2).sum(axis=1) - 2 * points @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :count]


def scan(queries: np.ndarray, bounds: np.ndarray, blocks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(query, candidate) index pairs that no test drops; all within a query's bound are among them save for rare errors."""
    total, read, pairs = sum(b.shape[1] for b in blocks), 0, None
    partial, alive = np.zeros((len(queries), len(blocks[0]))), np.ones((len(queries), len(blocks[0])), bool)
    for block in blocks:
        part = queries[:, read:read + block.shape[1]]
        read += block.shape[1]
        limits = bounds * (1.0 if read == total else read / total * (1 + TEST_WIDTH / np.sqrt(read)) ** 2)
        if pairs is None:
            partial += (part ** 2).sum(axis=1)[:, None] + (block ** 2).sum(axis=1) - 2 * part @ block.T
            alive &= partial <= limits[:, None]
            if alive.mean() < FEW_LEFT:
                pairs = np.nonzero(alive)
                partial = partial[pairs]
        else:
            partial += ((part[pairs[0]] - block[pairs[1]]) ** 2).sum(axis=1)
            near = partial <= limits[pairs[0]]
            pairs, partial = (pairs[0][near], pairs[1][near]), partial[near]
    return np.nonzero(alive) if pairs is None else pairs


def nearest_neighbours(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", every: int = 20, k: int = 20) -> DataFrame:
    """(query_id, rank, id, score): the k largest inner products found for each row whose id is divisible by ``every``.

    All rows but the query's own are candidates. Scores are inner products of the
    original vectors in double precision, ties go to the smaller id. Null and
    zero vectors and those with null or non-finite components take no part;
    neither do rows without an id. Vectors of unequal length are compared as if
    filled with zeros. Rows that share an id are one query, the first of them in
    order, and all take part as candidates of others.
    """
    points = usable_vectors(table, id_col, vector_col).where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    count, longest, width = points.agg(F.count("*"), F.sqrt(F.max(norm)), F.max(F.size("vector"))).first()
    longest, width = longest or 1.0, width or 1
    lists = max(1, min(count // 400, max(24, int(count ** 0.5 / 4))))
    probed = int(np.ceil(lists * PROBED_SHARE)) if lists > 5 else lists
    rng = np.random.default_rng(3)
    rotation = np.linalg.qr(rng.normal(size=(width + 1, width + 1)))[0]
    drawn = points.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
    sample = lifted(matrix([r["vector"] for r in drawn] or [[0.0]], width), longest)
    sample_ids = np.array([r["id"] for r in drawn], np.int64)
    centres = centroids(sample, min(lists, len(sample)))
    sample_lists = closest(sample, centres, 1)[:, 0]

    def to_lists(batches):
        for batch in batches:
            own = closest(lifted(matrix(batch["vector"], width), longest), centres, 1)
            yield batch.assign(list=own[:, 0])

    def to_probes(batches):
        for batch in batches:
            lengthened = np.column_stack([matrix(batch["vector"], width), np.zeros(len(batch))])
            wanted = closest(lengthened, centres, probed)
            yield batch.assign(lists=list(wanted), bound=first_bounds(batch["id"].to_numpy(), lengthened, wanted))

    def first_bounds(ids, queries, wanted):
        """A squared distance within which the probed lists hold 2k candidates, so that k are left after rare errors."""
        bounds = np.full(len(queries), np.inf)
        if len(drawn) < 2 * k:
            return bounds
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            own, part = ids[at:at + QUERIES_AT_ONCE], queries[at:at + QUERIES_AT_ONCE]
            distances = (part ** 2).sum(axis=1)[:, None] + (sample ** 2).sum(axis=1) - 2 * part @ sample.T
            probes = np.zeros((len(part), len(centres)), bool)
            np.put_along_axis(probes, wanted[at:at + QUERIES_AT_ONCE], True, axis=1)
            distances[(own[:, None] == sample_ids) | ~probes[:, sample_lists]] = np.inf
            bounds[at:at + QUERIES_AT_ONCE] = np.partition(distances, 2 * k - 1, axis=1)[:, 2 * k - 1]
        return bounds + 1e-9 * longest ** 2

    placed = stored(points.mapInPandas(to_lists, "id long, vector array<double>, list int"), "vector-lists")
    # Long lists are cut into parts of at most twice the mean length.
    most = max(512, 2 * count // lists)
    parts = {r["list"]: -(-r["count"] // most) for r in placed.groupBy("list").count().collect()}
    part_count = F.element_at(F.array(*[F.lit(parts.get(i, 0)) for i in range(lists)]), F.col("list") + 1)
    queries = points.where(F.col("id") % every == 0).groupBy("id").agg(F.min("vector").alias("vector"))
    shares = F.lit(-(-max(count // every, 1) // QUERIES_PER_GROUP))
    members = (placed.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "id"), part_count))
               .withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))))
    asked = (queries.mapInPandas(to_probes, "id long, vector array<double>, lists array<int>, bound double")
             .select("id", "vector", "bound", F.explode("lists").alias("list"))
             .where(part_count > 0).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), part_count.cast("long") - 1)))
             .withColumn("share", F.pmod(F.xxhash64(F.lit("share"), "id"), shares).cast("int")))

    def search(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "id": [], "score": []})]
        if len(own) and len(asking):
            ids, plain = own["id"].to_numpy(), matrix(own["vector"], width)
            turned = lifted(plain, longest) @ rotation
            blocks = [np.ascontiguousarray(turned[:, i:i + DIMENSIONS_PER_BLOCK]) for i in range(0, width + 1, DIMENSIONS_PER_BLOCK)]
        for at in range(0, len(asking) if len(own) else 0, QUERIES_AT_ONCE):
            part = asking.iloc[at:at + QUERIES_AT_ONCE]
            wanted, query_ids = matrix(part["vector"], width), part["id"].to_numpy()
            asked_by, near = scan(np.column_stack([wanted, np.zeros(len(wanted))]) @ rotation, part["bound"].to_numpy(), blocks)
            others = ids[near] != query_ids[asked_by]
            asked_by, near = asked_by[others], near[others]
            # Summed row by row, so that equal vectors get equal scores wherever they stand.
            scores = (plain[near] * wanted[asked_by]).sum(axis=1)
            out.append(k_best(pd.DataFrame({"query_id": query_ids[asked_by], "id": ids[near], "score": scores}), k))
        return pd.concat(out)

    key = ["list", "part", "share"]
    found = members.groupBy(key).cogroup(asked.groupBy(key)).applyInPandas(search, "query_id long, id long, score double")
    return best_per_query(found, k)
