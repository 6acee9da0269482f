"""Clusters against the same steps in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from moodstream.llm import clustering


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors with ties, repeated rows, and rows that take no part."""
    rng = random.Random(4)
    rows = [(i, [rng.choice((-0.5, 0.0, 0.25)) if i % 3 else rng.gauss(0, 1) for _ in range(8)], "x") for i in range(300)]
    rows += [rows[5], rows[5], (None, rows[1][1], None), (901, None, None), (902, [1.0] * 7, None), (903, [1.0] * 7 + [None], None),
             (904, [1.0] * 7 + [float("nan")], None), (905, [float("inf")] * 8, None), (906, [], None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")


def expected(rows, clusters, rounds):
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(points, key=lambda p: (digest(p[0]), p[1]))[:clusters]]
    nearest = lambda v: min((sum((x - c) ** 2 for x, c in zip(v, centroid)), n) for n, centroid in enumerate(centroids))
    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in points:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(column) // len(vs) for column in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    found = [(i, *reversed(nearest(v))) for i, v in points]
    inertia = [sum(d for _, c, d in found if c == n) for n in range(len(centroids))]
    return sorted([(i, c, d, inertia[c], sum(inertia), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                   for i, c, d in found], key=str)


@pytest.mark.parametrize("clusters,rounds", [(5, 3), (40, 1), (1000, 2)])
def test_equals_plain_steps(vectors, clusters, rounds):
    got = clustering.cluster_vectors(vectors, width=8, clusters=clusters, rounds=rounds).collect()
    assert sorted(map(tuple, got), key=str) == expected([(r.vec_id, r.embedding) for r in vectors.collect()], clusters, rounds)


def test_no_usable_rows(vectors):
    assert clustering.cluster_vectors(vectors, width=9).count() == 0
    assert clustering.cluster_vectors(vectors.limit(0)).count() == 0
