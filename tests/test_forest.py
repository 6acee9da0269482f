"""The forest for deep trees: upper nodes split on summed counts, subtrees grown in tasks, votes summed per row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from moodstream.operators import forest


@pytest.fixture(scope="module")
def words(spark):
    # Made-up words: the label is 1 where exactly one of a and b occurs, and the rest is noise.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        a, b = (int(v) for v in rng.integers(0, 2, 2))
        rows.append((i, float(a != b), ["a"] * a + ["b"] * b + [f"n{rng.integers(4)}"]))
    df = spark.createDataFrame(rows, "id long, label double, words array<string>")
    return HashingTF(inputCol="words", outputCol="counts", numFeatures=16).transform(df).persist()


def fitted(df, depth=12):
    return forest.DeepForestClassifier(trees=10, featuresCol="counts", labelCol="label", seed=5, maxDepth=depth).fit(df)


@pytest.mark.parametrize("node_rows", [50_000, 40])
def test_every_row_is_predicted_once(words, node_rows, monkeypatch):
    monkeypatch.setattr(forest, "NODE_ROWS", node_rows)
    model = fitted(words)
    # With few rows per task, the upper nodes are split on counts from all tasks.
    assert (len(model.forest.top.left) > 10) == (node_rows == 40)
    rows = model.transform(words).collect()
    assert sorted(r["id"] for r in rows) == list(range(600))
    assert sum(r["prediction"] == r["label"] for r in rows) > 540  # by chance: 300


def test_no_process_holds_the_forest(spark, monkeypatch):
    monkeypatch.setattr(forest, "NODE_ROWS", 200)
    # Made-up words with labels by chance, so that trees grow until every row is told apart.
    rng = np.random.default_rng(2)
    rows = spark.createDataFrame([(float(rng.integers(2)), [f"w{v}" for v in rng.integers(0, 50, 12)]) for _ in range(1000)],
                                 "label double, words array<string>")
    model = fitted(HashingTF(inputCol="words", outputCol="counts", numFeatures=16).transform(rows), 30)
    nodes = [r["nodes"] for r in model.forest.subtrees.select(F.size("left").alias("nodes")).collect()]
    assert max(nodes) < 400 and len(model.forest.top.left) < sum(nodes) / 5


@pytest.mark.parametrize("node_rows", [50_000, 40])
def test_cut_trees_equal_trees_grown_less_deep(words, node_rows, monkeypatch):
    monkeypatch.setattr(forest, "NODE_ROWS", node_rows)
    both = {r["id"]: r["predictions"] for r in fitted(words).at_depths(words, [2, 12]).collect()}
    for i, depth in enumerate([2, 12]):
        assert {r["id"]: r["prediction"] for r in fitted(words, depth).transform(words).collect()} == {k: v[i] for k, v in both.items()}


def test_a_level_reads_only_the_features_it_asks_for():
    # Three rows with features 1 and 3, none, and 3 and 7.
    cells = forest.Cells.of(np.array([2, 0, 2], dtype=np.int32), np.array([1, 3, 3, 7], dtype=np.int32) * forest.BINS + 2)
    row, cell = cells.having(np.isin(np.arange(8), [3, 5]))
    assert row.tolist() == [0, 2] and (cell // forest.BINS).tolist() == [3, 3]


def test_rows_go_on_from_the_node_they_are_at():
    rng = np.random.default_rng(4)
    dense = rng.integers(0, 3, (200, 6)) * rng.integers(0, 2, (200, 6))
    row, feature = np.nonzero(dense)
    cells = forest.Cells.of(np.bincount(row, minlength=200), (feature * forest.BINS + dense[row, feature]).astype(np.int32))
    # The root and both its children are split.
    left = np.array([1, 3, 5, 0, 0, 0, 0], dtype=np.int32)
    nodes = forest.Nodes(np.array([2, 0, 5, 0, 0, 0, 0], dtype=np.int32), np.array([0, 1, 0, 0, 0, 0, 0], dtype=np.int32), left, left, left)
    root = np.zeros(200, dtype=np.int32)
    one = [1 + int(x[2] > 0) for x in dense]
    two = [3 + int(x[0] > 1) if at == 1 else 5 + int(x[5] > 0) for x, at in zip(dense, one)]
    assert cells.descend(nodes, root, 1).tolist() == one
    assert cells.descend(nodes, np.array(one, dtype=np.int32), 1).tolist() == two == cells.descend(nodes, root, 9).tolist()


def test_best_split_equals_plain_gini():
    counts = np.random.default_rng(3).integers(0, 9, (20, 1, 5, 3)).astype(float)
    gini = lambda c: c.sum() - (c ** 2).sum() / max(c.sum(), 1)
    _, _, cut, left = forest.best_splits(counts)
    for node, c, found in zip(counts[:, 0], cut, left):
        loss = [gini(node[:i + 1].sum(axis=0)) + gini(node[i + 1:].sum(axis=0)) for i in range(4)]
        assert loss[c] == pytest.approx(min(loss)) and (found == node[:c + 1].sum(axis=0)).all()


def test_features_of_a_node_differ():
    drawn = forest.draw_features(np.random.default_rng(0), 3000, 10)
    assert all(len(set(row)) == 4 for row in drawn.tolist())
    assert np.bincount(drawn.ravel()) / 3000 == pytest.approx(np.full(10, 0.4), abs=0.05)
