"""Helpers for searches in a table of vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) as doubles, without null vectors and those with null or non-finite components."""
    vector = F.col(vector_col).cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.select(F.col(id_col).alias("id"), vector.alias("vector")).where(F.col("vector").isNotNull() & ~odd)


def matrix(vectors, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled with zeros."""
    if len(vectors) and all(len(v) == width for v in vectors):
        return np.stack(list(vectors)).astype(np.float64)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def lifted(points: np.ndarray, longest: float) -> np.ndarray:
    """Points with a further coordinate that gives all the length ``longest``.

    Then the point nearest to a query (lifted by 0) is the one with the largest inner product.
    """
    rest = np.maximum(longest ** 2 - np.einsum("ij,ij->i", points, points), 0)
    return np.column_stack([points, np.sqrt(rest)])


def k_best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k highest scores of each ``query_id``, ties to the smaller id."""
    return found.sort_values(["score", "id"], ascending=[False, True], kind="stable").groupby("query_id", sort=False).head(k)


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each ``query_id`` with their rank, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
