"""Deal records to shards of near equal size by sampled splitters.

Records are ordered by a hash of their text, then of their id, so that equal
texts stand side by side. Keys drawn with a chance proportional to record size
give quantiles that cut this order into ranges of about equal size. Exact sizes
are then taken, and ranges that turn out overfull are cut again. Each range is
one unit of work, and the sizes of the ranges before it place its records in
the whole order and so in a shard.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.llm.common import constant_longs, stored

RANGE_BYTES = 64 << 20
LEAST_RANGES_PER_SHARD = 4
MOST_RANGES = 1 << 16
DRAWS_PER_RANGE = 32
# Equal texts stay in one shard if they fill at most this share of one.
WHOLE_GROUP_SHARE = 0.02
FIRST_ID = -(1 << 63)


def range_of(bounds: list[tuple[int, int]]) -> Column:
    """Number of ``bounds`` at or below the row's (text_key, id_key), by binary search."""
    texts, ids = constant_longs([b[0] for b in bounds]), constant_longs([b[1] for b in bounds])
    text, key = F.col("text_key"), F.col("id_key")
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))] or [F.lit(0)])
    reached = lambda at: (F.get(texts, at) < text) | ((F.get(texts, at) == text) & (F.get(ids, at) <= key))
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(reached(found + step - 1), found + step).otherwise(found))


def sampled_quantiles(keys: DataFrame, goal: float, salt: int) -> list[tuple[int, int]]:
    """(text_key, id_key) pairs that cut every ``range`` of ``keys`` about every ``goal`` bytes."""
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(salt), "text_key", "id_key"), 11) / float(1 << 53)
    drawn = keys.withColumn("draws", F.floor(F.col("size") * (DRAWS_PER_RANGE / goal) + chance)).where(F.col("draws") > 0)
    before = Window.partitionBy("range").orderBy("text_key", "id_key").rowsBetween(Window.unboundedPreceding, -1)
    part = F.floor(F.coalesce(F.sum("draws").over(before), F.lit(0)) / DRAWS_PER_RANGE)
    cuts = (drawn.withColumn("part", part).where(F.col("part") > 0).groupBy("range", "part")
            .agg(F.min(F.struct("text_key", "id_key")).alias("cut")))
    return sorted((r["text_key"], r["id_key"]) for r in cuts.select("cut.*").collect())


def splitters(keys: DataFrame, goal: float) -> tuple[list[tuple[int, int]], dict[int, tuple[int, int]]]:
    """Bounds between ranges of at most about ``goal`` bytes, and each range's exact (bytes, rows).

    A range is cut again while it has over twice ``goal`` bytes and a sample
    finds a new place to cut. A bound stands before all equal texts, unless
    these alone fill several ranges.
    """
    bounds: list[tuple[int, int]] = []
    while True:
        ranged = keys.withColumn("range", range_of(bounds))
        filled = {r["range"]: (r["bytes"], r["rows"]) for r in ranged.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
        overfull = [number for number, (size, _) in filled.items() if size > 2 * goal]
        texts, known = {b[0] for b in bounds}, len(bounds)
        more = set(bounds)
        for text, key in sampled_quantiles(ranged.where(F.col("range").isin(overfull)), goal, known) if overfull else []:
            more.add((text, key if text in texts else FIRST_ID))
            texts.add(text)
        if len(more) == known:
            return bounds, filled
        bounds = sorted(more)


def balanced_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16) -> DataFrame:
    """Every row of ``docs`` as ``row`` with its size, shard (from 0) and slot in the shard (from 0, without gaps).

    A record's size is its text's UTF-8 bytes plus 1; a null text has none. Shard
    sizes differ from each other by a few hundredths at most, or by the largest
    record if that is more. Equal texts share a shard unless there are many of
    them; null texts count as equal. Reruns agree, except for the order of rows
    that are equal in id and text.
    """
    size = (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), size.alias("size"),
                       F.xxhash64(text_col).alias("text_key"), F.xxhash64(id_col).alias("id_key"))
    keys = stored(rows.drop("row"), "record-keys")
    total = keys.agg(F.sum("size")).first()[0] or 1
    goal = max(min(RANGE_BYTES, total / (shards * LEAST_RANGES_PER_SHARD)), total / MOST_RANGES)
    bounds, filled = splitters(keys, goal)
    exact = [filled.get(i, (0, 0)) for i in range(len(bounds) + 1)]
    bytes_before, rows_before = (F.get(constant_longs(list(accumulate([0, *column]))), F.col("range")) for column in zip(*exact))

    in_order = Window.partitionBy("range").orderBy("text_key", "id_key")
    equal_texts = Window.partitionBy("range", "text_key")
    begin = bytes_before + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    together = F.col("group_size") <= total / shards * WHOLE_GROUP_SHARE
    middle = F.when(together, F.col("group_begin") + F.col("group_size") / 2).otherwise(F.col("begin") + F.col("size") / 2)
    placed = (rows.withColumn("range", range_of(bounds))
              .withColumn("place", rows_before + F.row_number().over(in_order) - 1).withColumn("begin", begin)
              .withColumn("group_begin", F.min("begin").over(equal_texts)).withColumn("group_size", F.sum("size").over(equal_texts))
              .select("row", "size", "place", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard")))
    sharded = stored(placed, "shards")
    first = {r["shard"]: r["first"] for r in sharded.groupBy("shard").agg(F.min("place").alias("first")).collect()}
    start = F.get(constant_longs([first.get(i, 0) for i in range(shards)]), F.col("shard"))
    return sharded.select("row", "size", "shard", (F.col("place") - start).alias("slot"))
