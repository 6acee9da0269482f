"""A random forest for deep trees on many rows.

A deep tree on noisy texts has about as many nodes as rows, so no process holds
a whole forest. Nodes with many rows are split on counts summed over all tasks.
Below them, the rows of each smaller node are grouped, and one task grows the
subtree. Subtrees stay in a table; rows to score are sent to the subtrees they
reach, and the votes are summed per row.

Rows are handled in blocks of arrays. A block keeps its rows' nodes from level to
level, and reads only the features that a level asks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodstream.session import work_path

BINS = 32
# A node with at most this many rows is finished by one task.
NODE_ROWS = 50_000
# Counts held at once while nodes are split.
COUNTS_HELD = 1 << 22
# A tree's vote for all classes together; whole numbers add up alike in any order.
VOTE = 1 << 30


def binned(features_col: str) -> Column:
    """Each non-zero count of a sparse vector as feature * BINS + bin: one bin per count up to 15, then two per doubling."""
    parts = F.unwrap_udt(features_col)
    def to_bin(v: Column) -> Column:
        return F.least(F.when(v < 16, F.ceil(v)).otherwise(8 + F.floor(2 * F.log2(v))), F.lit(BINS - 1)).cast("int")
    return F.zip_with(parts["indices"], parts["values"], lambda i, v: i * BINS + to_bin(v))


@dataclass
class Nodes:
    """Nodes of one or more trees, roots first. A right child follows its left one; ``left`` is 0 at a leaf."""

    feature: np.ndarray
    cut: np.ndarray  # bins up to this one go left
    left: np.ndarray
    depth: np.ndarray
    counts: np.ndarray  # nodes x classes

    def mixed(self) -> np.ndarray:
        return (self.counts > 0).sum(axis=1) > 1

    def votes(self, at: np.ndarray) -> np.ndarray:
        counts = self.counts[at]
        return np.rint(counts * (VOTE / counts.sum(axis=1, keepdims=True))).astype(np.int64)


def draw_features(rng: np.random.Generator, nodes: int, features: int) -> np.ndarray:
    """For every node, the square root of ``features`` many different ones."""
    number = int(np.ceil(np.sqrt(features)))
    drawn = np.empty((nodes, number), dtype=np.int64)
    for i, last in enumerate(range(features - number, features)):
        pick = rng.integers(0, last + 1, nodes)
        drawn[:, i] = np.where((drawn[:, :i] == pick[:, None]).any(axis=1), last, pick)
    return drawn


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places in ranges of these starts and sizes, one range after another."""
    return np.repeat(starts + sizes - sizes.cumsum(), sizes) + np.arange(sizes.sum())


@dataclass
class Cells:
    """The non-zero bins of a block of rows, one entry each, ordered by feature."""

    row: np.ndarray
    cell: np.ndarray  # see ``binned``

    @staticmethod
    def of(sizes: np.ndarray, cells: np.ndarray) -> Cells:
        """From the ``cells`` of all rows, one row after another; ``sizes`` is how many each row has."""
        order = np.argsort(cells, kind="stable")
        return Cells(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order], cells[order])

    def by_row(self, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """What ``of`` takes."""
        return np.bincount(self.row, minlength=rows).astype(np.int32), self.cell[np.argsort(self.row, kind="stable")]

    def having(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cells of ``features`` (a mask)."""
        wanted = np.flatnonzero(features).astype(np.int32)
        starts, ends = np.searchsorted(self.cell, wanted * BINS), np.searchsorted(self.cell, (wanted + 1) * BINS)
        places = ranges(starts, ends - starts)
        return self.row[places], self.cell[places]

    def descend(self, nodes: Nodes, at: np.ndarray, steps: int) -> np.ndarray:
        """Where the rows at nodes ``at`` are after at most ``steps`` steps down."""
        for _ in range(steps):
            split = np.zeros(len(nodes.left), dtype=bool)
            split[at] = True
            split &= nodes.left > 0
            if not split.any():
                break
            features = np.zeros(nodes.feature.max() + 1, dtype=bool)
            features[nodes.feature[split]] = True
            row, cell = self.having(features)
            # Few entries are of the one feature that their row's node asks for.
            hits = np.flatnonzero(cell // BINS == np.where(split, nodes.feature, -1).astype(np.int32)[at][row])
            row = row[hits]
            right = row[cell[hits] % BINS > nodes.cut[at[row]]]
            at = np.where(split, nodes.left, np.arange(len(split))).astype(np.int32)[at]
            at[right] += 1
        return at

    def keys(self, slot: np.ndarray, label: np.ndarray, drawn: np.ndarray, places: np.ndarray, bins: int, classes: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows with drawn features, once for each, and where they count in an array of nodes x drawn features x bins x classes.

        ``slot`` is every row's node, or -1; ``places`` is from ``drawn_places``.
        """
        features, reached = np.zeros(places.shape[1], dtype=bool), np.zeros(len(drawn) + 1, dtype=bool)
        reached[slot] = True  # -1 marks the last one, which is no node
        features[drawn[reached[:-1]]] = True
        row, cell = self.having(features)
        # The last row of ``places``, where slot -1 leads, holds no drawn feature.
        place = places.ravel()[(slot % len(places) * places.shape[1])[row] + cell // BINS]
        hits = np.flatnonzero(place >= 0)
        row = row[hits]
        return row, ((slot[row].astype(np.int64) * drawn.shape[1] + place[hits]) * bins + cell[hits] % BINS) * classes + label[row]


def arrays(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` cut at ``ends`` (from 0 on) into binary values."""
    offsets = (ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def joined(column: pa.ChunkedArray, dtype: type = np.int32) -> np.ndarray:
    """The arrays in a binary column, one after another."""
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), dtype=dtype)


def by_node(at: np.ndarray, inside: np.ndarray, sizes: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[pa.Array]]:
    """The nodes of rows ``inside``, these rows ordered by node, where each node's end, and their sizes and cells (see ``Cells.of``) by node."""
    rows = inside[np.argsort(at[inside], kind="stable")]
    nodes, starts = np.unique(at[rows], return_index=True)
    ends, taken = np.append(starts, len(rows)), sizes[rows]
    cells = cells[ranges((sizes.cumsum() - sizes)[rows], taken)]
    return nodes, rows, ends, [arrays(taken, ends), arrays(cells, np.append(0, taken.cumsum())[ends])]


def drawn_places(drawn: np.ndarray, features: int) -> np.ndarray:
    """Nodes x features: the place of each feature among the node's drawn ones, or -1; a last row is for rows at no node."""
    places = np.full((len(drawn) + 1, features), -1, dtype=np.int16)
    places[np.arange(len(drawn))[:, None], drawn] = np.arange(drawn.shape[1])
    return places


def with_zeros(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Fill in bin 0: the rows of each node (``totals``, by class) that are in no other bin."""
    counts[:, :, 0] = totals[:, None] - counts.sum(axis=2)
    return counts


def best_splits(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per node: whether a split lowers the Gini impurity, the best one's drawn feature and bin, and the counts to its left."""
    left = counts.cumsum(axis=2)[:, :, :-1]
    total = counts[:, :1].sum(axis=2, keepdims=True)
    purity = lambda c: (c ** 2).sum(axis=-1) / np.maximum(c.sum(axis=-1), 1)
    gains = (purity(left) + purity(total - left)).reshape(len(counts), -1)
    best, nodes = gains.argmax(axis=1), np.arange(len(counts))
    number, cut = np.divmod(best, left.shape[2])
    return gains[nodes, best] > purity(total).ravel() * (1 + 1e-9), number, cut, left[nodes, number, cut]


def grow(roots: np.ndarray, features: int, depth: int, rng: np.random.Generator, least_rows: int,
         count: Callable[[Nodes, np.ndarray, np.ndarray], Iterator[np.ndarray]]) -> Nodes:
    """Split all nodes above ``least_rows`` rows, level by level, from roots with these class counts.

    ``count`` gets the nodes so far, those to split and their drawn features, and
    yields their counts by drawn feature, bin and class, some nodes at a time.
    """
    empty = lambda n: np.zeros(n, dtype=np.int32)
    nodes = Nodes(*[empty(len(roots)) for _ in range(4)], roots)
    for level in range(depth):
        todo = np.flatnonzero((nodes.depth == level) & nodes.mixed() & (nodes.counts.sum(axis=1) > least_rows))
        if not len(todo):
            break
        drawn = draw_features(rng, len(todo), features)
        useful, number, cut, left = map(np.concatenate, zip(*map(best_splits, count(nodes, todo, drawn))))
        split = todo[useful]
        nodes.feature[split], nodes.cut[split] = drawn[useful, number[useful]], cut[useful]
        nodes.left[split] = len(nodes.left) + 2 * np.arange(len(split))
        children = np.stack([left[useful], nodes.counts[split] - left[useful]], axis=1).reshape(-1, roots.shape[1])
        nodes = Nodes(*[np.append(a, empty(len(children))) for a in (nodes.feature, nodes.cut, nodes.left)],
                      np.append(nodes.depth, empty(len(children)) + level + 1), np.concatenate([nodes.counts, children]))
    return nodes


def grow_subtree(cells: Cells, label: np.ndarray, weight: np.ndarray, features: int, classes: int, depth: int,
                 rng: np.random.Generator) -> Nodes:
    """The whole tree of rows that one task holds."""
    at = np.zeros(len(label), dtype=np.int32)
    bins = max(2, int((cells.cell % BINS).max(initial=0)) + 1)

    def count(nodes: Nodes, todo: np.ndarray, drawn: np.ndarray) -> Iterator[np.ndarray]:
        at[:] = cells.descend(nodes, at, 1)
        number = drawn.shape[1]
        step = max(1, COUNTS_HELD // max(number * bins * classes, features))
        for start in range(0, len(todo), step):
            some, part = todo[start:start + step], drawn[start:start + step]
            slots = np.full(len(nodes.left), -1, dtype=np.int32)
            slots[some] = np.arange(len(some))
            row, keys = cells.keys(slots[at], label, part, drawn_places(part, features), bins, classes)
            counts = np.bincount(keys, weight[row], len(some) * number * bins * classes)
            yield with_zeros(counts.reshape(-1, number, bins, classes), nodes.counts[some])

    return grow(np.bincount(label, weight, classes)[None], features, depth, rng, 1, count)


@dataclass
class Forest:
    """The upper nodes of all trees, and the table of subtrees that continue ``continued`` ones."""

    top: Nodes
    continued: np.ndarray
    subtrees: DataFrame  # node, feature, cut, left, counts
    features: int


@dataclass
class Block:
    """Training rows, with each row's repeats in every tree's sample and its node there (trees x rows)."""

    label: np.ndarray
    repeats: np.ndarray
    at: np.ndarray
    cells: Cells


# Places and values of the non-zero sums in an array.
Sums = tuple[np.ndarray, np.ndarray]


def added(a: Sums, b: Sums) -> Sums:
    keys, places = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    return keys, np.bincount(places, np.concatenate([a[1], b[1]]), len(keys)).astype(np.int64)


def learn(rows: DataFrame, trees: int, depth: int, seed: int) -> Forest:
    """Grow ``trees`` trees on ``rows`` (label int, cells; see ``binned``; features: the vectors' size), each on a bootstrap sample."""
    spark = rows.sparkSession
    slots = spark.sparkContext.defaultParallelism

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            if batch.num_rows:
                label, found = batch.column(0).to_numpy(), batch.column(1)
                cells = Cells.of(np.diff(found.offsets.to_numpy()), found.flatten().to_numpy())
                repeats = rng.poisson(1.0, (len(label), trees)).T.astype(np.uint8)
                yield pa.RecordBatch.from_arrays([*[pa.array([a.tobytes()], pa.binary()) for a in (label, repeats, cells.row, cells.cell)],
                                                  batch.column(2).slice(0, 1)], ["label", "repeats", "row", "cell", "features"])

    def unpacked(row: Row) -> Block:
        label, row_of, cell = (np.frombuffer(row[c], dtype=np.int32) for c in ("label", "row", "cell"))
        at = np.repeat(np.arange(trees, dtype=np.int32)[:, None], len(label), axis=1)
        return Block(label, np.frombuffer(row["repeats"], dtype=np.uint8).reshape(trees, -1), at, Cells(row_of, cell))

    def root_sums(block: Block) -> Sums:
        keys = block.label * trees + np.arange(trees)[:, None]
        return np.arange(keys.max() + 1), np.bincount(keys.ravel(), block.repeats.ravel()).astype(np.int64)

    stored = (rows.select("label", "cells", "features").repartition(slots)
              .mapInArrow(packed, "label binary, repeats binary, row binary, cell binary, features int").persist())
    features = stored.agg(F.max("features")).first()[0]
    # After every level, the blocks of each task are followed by the sums over them.
    blocks = stored.rdd.map(unpacked)
    keys, n = blocks.map(root_sums).treeReduce(added)
    classes = int(keys.max()) // trees + 1
    roots = np.bincount(keys, n, trees * classes).reshape(classes, trees).T

    def count(nodes: Nodes, todo: np.ndarray, drawn: np.ndarray) -> Iterator[np.ndarray]:
        nonlocal blocks
        number = drawn.shape[1]
        size = number * BINS * classes
        level = spark.sparkContext.broadcast((nodes, todo, drawn))

        def counted(found: Iterator[Block | Sums]) -> Iterator[Block | Sums]:
            nodes, todo, drawn = level.value
            slot = np.full(len(nodes.left), -1, dtype=np.int32)
            slot[todo] = np.arange(len(todo))
            places, counts = drawn_places(drawn, features), np.zeros(len(todo) * size, dtype=np.int64)
            for block in found:
                if isinstance(block, Block):
                    at = np.stack([block.cells.descend(nodes, a, 1) for a in block.at])
                    for tree in range(trees):
                        row, keys = block.cells.keys(slot[at[tree]], block.label, drawn, places, BINS, classes)
                        np.add.at(counts, keys, block.repeats[tree, row].astype(np.int64))
                    yield Block(block.label, block.repeats, at, block.cells)
            keys = np.flatnonzero(counts)
            yield keys, counts[keys]

        before, blocks = blocks, blocks.mapPartitions(counted).persist(StorageLevel.MEMORY_AND_DISK)
        keys, n = blocks.filter(lambda found: isinstance(found, tuple)).treeReduce(added)
        before.unpersist()
        step = max(1, COUNTS_HELD // size)
        for start in range(0, len(todo), step):
            some = slice(*np.searchsorted(keys, [start * size, (start + step) * size]))
            totals = nodes.counts[todo[start:start + step]]
            counts = np.bincount(keys[some] - start * size, n[some], len(totals) * size)
            yield with_zeros(counts.reshape(-1, number, BINS, classes), totals)

    top = grow(roots, features, depth, np.random.default_rng(seed), NODE_ROWS, count)
    continued = (top.left == 0) & top.mixed() & (top.counts.sum(axis=1) <= NODE_ROWS) & (top.depth < depth)

    def sent(block: Block | Sums) -> Iterator[tuple]:
        if isinstance(block, Block):
            by_row = block.cells.by_row(len(block.label))
            for at, repeats in zip(block.at, block.repeats):
                at = block.cells.descend(top, at, 1)
                node, row, ends, parts = by_node(at, np.flatnonzero((repeats > 0) & continued[at]), *by_row)
                parts = [arrays(repeats[row].astype(np.int32), ends), arrays(block.label[row], ends), *parts]
                yield from zip(node.tolist(), *[part.to_pylist() for part in parts])

    def subtree(group: pa.Table) -> pa.Table:
        node = group["node"][0].as_py()
        repeats, label, sizes, cells = (joined(group[c]) for c in ("repeats", "label", "sizes", "cells"))
        nodes = grow_subtree(Cells.of(sizes, cells), label, repeats, features, classes, depth - int(top.depth[node]),
                             np.random.default_rng([seed, node]))
        found = [nodes.feature, nodes.cut, nodes.left, nodes.counts.ravel().astype(np.int32)]
        return pa.table([pa.array([node]), *[pa.array([a], pa.list_(pa.int32())) for a in found]],
                        names=["node", "feature", "cut", "left", "counts"])

    schema = "node long, feature array<int>, cut array<int>, left array<int>, counts array<int>"
    folder = work_path(spark, "subtrees")
    (spark.createDataFrame(blocks.flatMap(sent), "node long, repeats binary, label binary, sizes binary, cells binary", verifySchema=False)
     .repartition(4 * slots, "node").groupBy("node").applyInArrow(subtree, schema).write.parquet(folder))
    blocks.unpersist()
    stored.unpersist()
    return Forest(top, continued, spark.read.schema(schema).parquet(folder), features)


def predict(forest: Forest, df: DataFrame, features_col: str, depths: list[int]) -> DataFrame:
    """``df`` without its vectors and arrays, with ``predictions``: the class index by the trees cut at each of ``depths`` (ascending)."""
    top, continued, classes = forest.top, forest.continued, forest.top.counts.shape[1]
    kept = T.StructType([f for f in df.schema if not isinstance(f.dataType, (VectorUDT, T.ArrayType))])
    # The rows of a block, or the votes of one subtree for some of them.
    schema = T.StructType().add("block", "long").add("kept", T.ArrayType(kept)).add("rows", "binary").add("votes", "binary")
    names = ["block", "kept", "rows", "votes", "node", "sizes", "cells"]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
            if not batch.num_rows:
                continue
            found, everyone = batch.column(1), np.arange(batch.num_rows, dtype=np.int32)
            by_row = np.diff(found.offsets.to_numpy()), found.flatten().to_numpy()
            cells, votes = Cells.of(*by_row), np.zeros((len(everyone), len(depths), classes), dtype=np.int64)
            rows = pa.ListArray.from_arrays(pa.array([0, len(everyone)], pa.int32()), batch.column(0))
            for tree in range(int((top.depth == 0).sum())):
                at, passed = np.full(len(everyone), tree, dtype=np.int32), 0
                for i, depth in enumerate(depths):
                    at, passed = cells.descend(top, at, depth - passed), depth
                    waits = continued[at] & (top.depth[at] < depth)
                    votes[~waits, i] += top.votes(at[~waits])
                node, on, ends, parts = by_node(at, np.flatnonzero(waits), *by_row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(node), number)), pa.nulls(len(node), rows.type), arrays(everyone[on], ends),
                     pa.nulls(len(node), pa.binary()), pa.array(node, pa.int64()), *parts], names)
            # The block itself goes to no subtree; negative numbers spread the blocks.
            yield pa.RecordBatch.from_arrays([pa.array([number]), rows, *[pa.array([a.tobytes()], pa.binary()) for a in (everyone, votes)],
                                              pa.array([-1 - number]), *[pa.nulls(1, pa.binary())] * 2], names)

    def vote(rows: pa.Table, subtree: pa.Table) -> pa.Table:
        if rows.num_rows and subtree.num_rows:
            feature, cut, left, counts = (subtree[c].combine_chunks().flatten().to_numpy() for c in ("feature", "cut", "left", "counts"))
            nodes = Nodes(feature, cut, left, left, counts.reshape(-1, classes))
            sizes, above = joined(rows["sizes"]), int(top.depth[subtree["node"][0].as_py()])
            cells, votes = Cells.of(sizes, joined(rows["cells"])), np.zeros((len(sizes), len(depths), classes), dtype=np.int64)
            at, passed = np.zeros(len(sizes), dtype=np.int32), above
            for i, depth in enumerate(depths):
                if depth > above:
                    at, passed = cells.descend(nodes, at, depth - passed), depth
                    votes[:, i] = nodes.votes(at)
            ends = np.append(0, np.cumsum([len(r) // 4 for r in rows["rows"].to_pylist()]))
            rows = rows.set_column(3, "votes", arrays(votes.ravel(), ends * len(depths) * classes))
        return rows.select(names[:4])

    def decide(block: pa.Table) -> pa.Table:
        rows = joined(block["rows"])
        votes = np.zeros((rows.max() + 1, len(depths), classes), dtype=np.int64)
        np.add.at(votes, rows, joined(block["votes"], np.int64).reshape(-1, len(depths), classes))
        out = block["kept"].drop_null().combine_chunks().flatten()
        predictions = pa.array(list(votes.argmax(axis=2).astype(np.float64)), pa.list_(pa.float64()))
        return pa.table([*out.flatten(), predictions], names=[*kept.names, "predictions"])

    slots = 4 * df.sparkSession.sparkContext.defaultParallelism
    rows = (df.select(F.struct(*kept.names).alias("kept"), binned(features_col).alias("cells"))
            .mapInArrow(route, T.StructType([*schema, *T.StructType().add("node", "long").add("sizes", "binary").add("cells", "binary")])))
    votes = (rows.repartition(slots, "node").groupBy("node").cogroup(forest.subtrees.repartition(slots, "node").groupBy("node"))
             .applyInArrow(vote, schema))
    return votes.groupBy("block").applyInArrow(decide, T.StructType([*kept, T.StructField("predictions", T.ArrayType(T.DoubleType()))]))


class _ForestParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    maxDepth = Param(Params._dummy(), "maxDepth", "greatest depth of a tree", TypeConverters.toInt)


class DeepForestClassifier(Estimator, _ForestParams):
    """Gini trees on bootstrap samples of sparse counts; every node chooses from the square root of all features."""

    def __init__(self, trees: int, featuresCol: str, labelCol: str, seed: int, maxDepth: int = 20):
        super().__init__()
        self.trees = trees
        self._set(featuresCol=featuresCol, labelCol=labelCol, seed=seed, maxDepth=maxDepth)

    def _fit(self, dataset: DataFrame) -> DeepForestModel:
        features = self.getFeaturesCol()
        rows = dataset.select(F.col(self.getLabelCol()).cast("int").alias("label"), binned(features).alias("cells"),
                              F.unwrap_udt(features)["size"].alias("features"))
        return self._copyValues(DeepForestModel(learn(rows, self.trees, self.getOrDefault("maxDepth"), self.getSeed())))


class DeepForestModel(Model, _ForestParams):
    """Adds the predicted class index to the rows, which lose their vectors and arrays."""

    def __init__(self, forest: Forest):
        super().__init__()
        self.forest = forest

    def at_depths(self, dataset: DataFrame, depths: list[int]) -> DataFrame:
        """``predictions`` as if the trees had been grown to each of ``depths`` (ascending, at most ``maxDepth``)."""
        return predict(self.forest, dataset, self.getFeaturesCol(), depths)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.at_depths(dataset, [self.getOrDefault("maxDepth")]).withColumn(
            self.getPredictionCol(), F.get("predictions", F.lit(0))).drop("predictions")
