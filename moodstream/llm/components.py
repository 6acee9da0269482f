"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.common import stored


def follow(parents: DataFrame) -> DataFrame:
    """(node, root) with every node led along its parents to the last one; the way left halves with each step."""
    while True:
        onward = parents.select(F.col("node").alias("parent"), F.col("root").alias("onward"))
        stepped = stored(parents.join(onward, F.col("root") == F.col("parent"))
                         .select("node", F.col("onward").alias("root"), (F.col("onward") != F.col("root")).alias("moved")), "parents")
        parents = stepped.select("node", "root")
        if not stepped.where("moved").head(1):
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node reachable.

    Every node takes its smallest neighbour, if smaller, as its parent. The trees
    this makes are contracted to their roots, and the links left between them are
    treated alike, until none is left. Each round at least halves the nodes and
    drops all links inside a tree. An empty link table gives an empty result.
    """
    placed = None
    ordered = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    links = stored(links.select(*ordered("a", "b")).distinct(), "links")
    while placed is None or links.head(1):
        both = links.union(links.select("b", "a"))
        roots = follow(stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "parents"))
        of = lambda end: roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        links = stored(links.join(of("a"), "a").join(of("b"), "b").where("root_a != root_b")
                       .select(*ordered("root_a", "root_b")).distinct(), "links")
        placed = roots if placed is None else placed.join(of("a"), F.col("root") == F.col("a"), "left").select(
            "node", F.coalesce("root_a", "root").alias("root"))
    return placed
