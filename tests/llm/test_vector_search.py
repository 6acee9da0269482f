"""Vector searches against comparison with every row."""

from __future__ import annotations

import numpy as np
import pytest

from moodstream.llm import dimension_scan, metric_tree


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered and scattered vectors of unequal length, ties, a very common vector, and rows that take no part."""
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.normal(size=(1500, 12)), rng.normal(size=12) * 3 + rng.normal(size=(700, 12)) * 0.1, np.tile(rng.normal(size=12), (600, 1))])
    rows = [(i, [float(x) for x in p.astype("f4")], "x") for i, p in enumerate(points)]
    rows += [(3000, None, None), (3020, [0.0] * 12, None), (3040, [None] * 12, None), (3060, [float("nan")] * 12, None),
             (3080, [float("inf")] * 12, None), (None, [1.0] * 12, None), (3100, [1.0, 2.0], None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string")


def brute(table, every, k, convert, zeros):
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.vec_id is not None and r.embedding
            and all(x is not None and np.isfinite(x) for x in r.embedding) and (zeros or any(r.embedding))]
    ids = np.array([i for i, _ in rows])
    m = convert(np.array([[*v, *[0.0] * (12 - len(v))] for _, v in rows]))
    out = {}
    for i in np.flatnonzero(ids % every == 0):
        scores, others = m @ m[i], ids != ids[i]
        best = np.lexsort((ids[others], -scores[others]))[:k]
        out[int(ids[i])] = list(zip(ids[others][best].tolist(), scores[others][best].tolist()))
    return out


def grouped(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_metric_tree_is_exact(vectors):
    expected = brute(vectors, 50, 5, lambda m: np.floor(m * 256).astype(np.int64), zeros=True)
    assert grouped(metric_tree.highest_products(vectors)) == expected


def test_dimension_scan_recall_and_scores(vectors):
    expected = brute(vectors, 20, 20, lambda m: m, zeros=False)
    got = grouped(dimension_scan.nearest_neighbours(vectors))
    assert got.keys() == expected.keys()
    floor = {q: best[-1][1] for q, best in expected.items()}
    assert np.mean([score >= floor[q] - 1e-9 for q, best in got.items() for _, score in best]) >= 0.9
    assert all(len(best) == 20 for best in got.values())


def test_few_and_no_rows(vectors, spark):
    few = vectors.where("vec_id < 4")
    for search, every in ((metric_tree.highest_products, 50), (dimension_scan.nearest_neighbours, 20)):
        assert {q: len(best) for q, best in grouped(search(few)).items()} == {0: 3}
        assert search(vectors.where("vec_id = 3040")).count() == 0
        assert search(vectors.limit(0)).count() == 0


def test_repeated_rows_are_one_query(vectors):
    """A query's repeated rows neither repeat nor displace its neighbours; repeated candidates count each time."""
    few = vectors.where("vec_id between 90 and 110")
    repeated = few.union(few.where("vec_id = 100")).union(few.where("vec_id = 100")).union(few.where("vec_id = 95"))
    for search in (metric_tree.highest_products, dimension_scan.nearest_neighbours):
        once, found = grouped(search(few, k=30))[100], grouped(search(repeated, k=30))[100]
        assert len(once) == 20 and found == sorted([*once, *[f for f in once if f[0] == 95]], key=lambda f: (-f[1], f[0]))


def test_recall_where_lists_are_skipped(spark):
    """Vectors without any clusters, for which skipping lists costs most."""
    rng = np.random.default_rng(8)
    points = rng.normal(size=(12_000, 24))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = grouped(dimension_scan.nearest_neighbours(table, every=100))
    expected = {q: np.argsort(-np.where(np.arange(len(points)) == q, -np.inf, points @ points[q]), kind="stable")[:20] for q in got}
    recall = np.mean([len({i for i, _ in got[q]} & set(expected[q].tolist())) / 20 for q in got])
    assert len(got) == 120 and recall >= 0.9, recall
