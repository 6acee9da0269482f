"""Exact top-k search by best-first traversal of M-trees.

Vectors are dealt over many tasks, and each builds a tree of pages over its own.
A page has a centre, the radius that covers its members, and their distances to
the centre. A search visits pages in order of the least distance that they could
hold. Stored distances and the triangle inequality rule out pages and members
before their distance to the query is computed. Many queries go down a tree
together, each leaving it where its own bound allows.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.vectors import best_per_query, lifted, matrix, usable_vectors

PAGE_ROWS = 128
FANOUT = 16
LEAST_TREES, LEAST_ROWS, MOST_ROWS = 24, 400, 20_000
QUERIES_PER_GROUP = 20_000
QUERIES_AT_ONCE = 1_000
NO_SCORE = -(1 << 62)
SLACK = 1e-6  # relative allowance for rounding in distances


@dataclass
class Page:
    """A tree node: children with their centres, radii and distances to this page's centre, or members of a leaf."""

    rows: np.ndarray | None  # a leaf's members
    from_centre: np.ndarray  # of members or of children's centres
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None
    children: list["Page"] | None = None


def build(points: np.ndarray, rows: np.ndarray, centre: np.ndarray, rng: np.random.Generator) -> Page:
    """Bulk-load the tree over ``points[rows]``: split around random members until a page holds the rest."""
    distances = np.linalg.norm(points[rows] - centre, axis=1)
    if len(rows) <= PAGE_ROWS or not distances.max() > 0:
        return Page(rows, distances)
    picked = points[rng.choice(rows, FANOUT, replace=False)]
    nearest = np.argmin((picked ** 2).sum(axis=1) - 2 * points[rows] @ picked.T, axis=1)
    groups = [(c, rows[nearest == i]) for i, c in enumerate(picked) if (nearest == i).any()]
    if len(groups) == 1:  # equal picks: halve the rows instead
        groups = [(picked[0], half) for half in np.array_split(rows, 2)]
    centres = np.array([c for c, _ in groups])
    return Page(None, np.linalg.norm(centres - centre, axis=1), centres,
                np.array([np.linalg.norm(points[own] - c, axis=1).max() for c, own in groups]),
                [build(points, own, c, rng) for c, own in groups])


@dataclass
class Search:
    """The k largest inner products found so far for each of several queries."""

    query_ids: np.ndarray
    scores: np.ndarray  # one row per query, best first
    ids: np.ndarray

    def offer(self, asked_by: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add candidates' ``scores``, one row per query of ``asked_by``; ties go to the smaller id."""
        k = self.scores.shape[1]
        at, column = np.nonzero(scores >= self.scores[asked_by, -1][:, None])
        others = ids[column] != self.query_ids[asked_by[at]]
        at, column = at[others], column[others]
        changed = np.unique(asked_by[at])
        query = np.concatenate([np.repeat(changed, k), asked_by[at]])
        score = np.concatenate([self.scores[changed].ravel(), scores[at, column].astype(np.int64)])
        found = np.concatenate([self.ids[changed].ravel(), ids[column]])
        order = np.lexsort((found, -score, query))
        first = order[np.searchsorted(query[order], changed)[:, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = score[first], found[first]


def search(root: Page, root_centre: np.ndarray, points: np.ndarray, exact: np.ndarray, ids: np.ndarray, queries: np.ndarray,
           exact_queries: np.ndarray, query_ids: np.ndarray, k: int) -> Search:
    """The k largest inner products of each query with the tree's points."""
    best = Search(query_ids, np.full((len(queries), k), NO_SCORE), np.full((len(queries), k), np.iinfo(np.int64).max))
    # All points are equally long, so a score gives the distance.
    lengths = points[0] @ points[0] + (queries ** 2).sum(axis=1)

    def bounds(asked_by: np.ndarray) -> np.ndarray:
        worst = best.scores[asked_by, -1]
        return np.where(worst == NO_SCORE, np.inf, np.sqrt(np.maximum(lengths[asked_by] - 2.0 * worst, 0.0) + SLACK * lengths[asked_by]))

    visits, everyone = 0, np.arange(len(queries))
    # Pages wait with the queries that may need them, these queries' least distances to a member, and their distances to the centre.
    heap = [(0.0, 0, root, everyone, np.zeros(len(queries)), np.linalg.norm(queries - root_centre, axis=1))]
    while heap:
        _, _, page, asked_by, least, to_centre = heapq.heappop(heap)
        bound = bounds(asked_by)
        still = least <= bound
        asked_by, to_centre, bound = asked_by[still], to_centre[still], bound[still]
        if not len(asked_by):
            continue
        if page.children is None:
            needed = (page.from_centre >= (to_centre - bound).min()) & (page.from_centre <= (to_centre + bound).max())
            rows = page.rows[needed]
            best.offer(asked_by, ids[rows], exact_queries[asked_by] @ exact[rows].T)
            continue
        for from_centre, centre, radius, child in zip(page.from_centre, page.centres, page.radii, page.children):
            near = np.abs(to_centre - from_centre) - radius <= bound
            if near.any():
                distance = np.linalg.norm(queries[asked_by[near]] - centre, axis=1)
                closest = np.maximum(distance - radius, 0.0)
                visits += 1
                heapq.heappush(heap, (float(closest.mean()), visits, child, asked_by[near], closest, distance))
    return best


def highest_products(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", every: int = 50, k: int = 5,
                     scale: int = 256) -> DataFrame:
    """(query_id, rank, id, score): the k highest integer inner products for each row whose id is divisible by ``every``.

    Components x count as floor(scale * x). All rows but the query's own are
    candidates, ties go to the smaller id. Null vectors and those with null or
    non-finite components take no part; neither do rows without an id. Vectors of
    unequal length are compared as if filled with zeros. Products must fit 62 bits.
    Rows that share an id are one query, the first of them in order, and all take
    part as candidates of others.
    """
    points = (usable_vectors(table, id_col, vector_col).where(F.col("id").isNotNull())
              .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale))))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    count, longest, width = points.agg(F.count("*"), F.sqrt(F.max(norm)), F.max(F.size("vector"))).first()
    longest, width = longest or 0.0, width or 1
    trees = max(LEAST_TREES if count >= LEAST_TREES * LEAST_ROWS else -(-count // LEAST_ROWS), -(-count // MOST_ROWS), 1)
    shares = -(-max(count // every, 1) // QUERIES_PER_GROUP)
    # Rows are dealt out by a hash, so that equal vectors spread over all trees.
    members = (points.withColumn("tree", F.pmod(F.xxhash64(F.lit("tree"), "id"), F.lit(trees)).cast("int"))
               .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))))
    queries = points.where(F.col("id") % every == 0).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = (queries.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
             .withColumn("share", F.pmod(F.xxhash64(F.lit("share"), "id"), F.lit(shares)).cast("int")))

    def search_tree(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)]
        if len(own) and len(asking):
            plain, ids = matrix(own["vector"], width), own["id"].to_numpy()
            # Doubles multiply faster, and are exact below 2**53.
            number = np.float64 if longest ** 2 < 2 ** 52 else np.int64
            lifted_points = lifted(plain, longest)
            centre = lifted_points.mean(axis=0)
            root = build(lifted_points, np.arange(len(ids)), centre, np.random.default_rng(len(ids)))
        for at in range(0, len(asking) if len(own) else 0, QUERIES_AT_ONCE):
            part = asking.iloc[at:at + QUERIES_AT_ONCE]
            wanted, query_ids = matrix(part["vector"], width), part["id"].to_numpy()
            best = search(root, centre, lifted_points, plain.astype(number), ids, np.column_stack([wanted, np.zeros(len(wanted))]),
                          wanted.astype(number), query_ids, k)
            found = best.scores != NO_SCORE
            out.append(pd.DataFrame({"query_id": np.repeat(query_ids, found.sum(axis=1)), "id": best.ids[found], "score": best.scores[found]}))
        return pd.concat(out)

    key = ["tree", "share"]
    found = members.groupBy(key).cogroup(asked.groupBy(key)).applyInPandas(search_tree, "query_id long, id long, score long")
    return best_per_query(found, k)
