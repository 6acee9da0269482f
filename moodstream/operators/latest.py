"""Latest version of every post, merged batch by batch.

The merged table holds one row per post and arrival time, the versions of the
post. Of rows with equal arrival time it keeps the one with the greatest text
in byte order (null lowest), then the other columns, so the choice never depends
on the order of arrival. Merging is an aggregation over the union of the table and a batch,
so it is idempotent, and any split of the input into batches, in any order, gives
the same table. No post's versions are gathered in one row, however many there are.

A micro-batch only appends the merged rows of its own, and readers merge what
was appended. A batch applied again, in any order and under any checkpoint, adds
rows that are already there, so it changes no result. The table grows with the rows
that arrive; ``compact`` brings it back to one row per version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.streaming import sinks

POST_COLUMNS = ["post_id", "created_at", "received_at", "user_id", "lang", "text"]

# Preference order among rows of a post that arrived at the same time; a null counts lowest in every field.
ORDER_COLUMNS = ["text", "created_at", "user_id", "lang"]


def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The merged table, one row per (post_id, received_at), after adding ``batch`` to ``current``."""
    rows = batch.select(*POST_COLUMNS)
    if current is not None:
        rows = current.select(*POST_COLUMNS).unionByName(rows)
    best = rows.groupBy("post_id", "received_at").agg(F.max(F.struct(*ORDER_COLUMNS)).alias("best"))
    return best.select("post_id", "received_at", "best.*").select(*POST_COLUMNS)


def as_posts(merged: DataFrame) -> DataFrame:
    """The merged table as the public one: each post's latest row and its number of versions."""
    order = F.struct("received_at", *ORDER_COLUMNS)
    return (merged.groupBy("post_id").agg(F.max(order).alias("latest"), F.count("*").alias("versions"))
            .select("post_id", "latest.*", "versions").select(*POST_COLUMNS, "versions"))


def upsert_batch(batch: DataFrame, table: str) -> None:
    """Add one batch of post rows to the table; adding it again changes nothing that a reader sees."""
    merge(None, batch).write.mode("append").parquet(table)


def read_state(spark: SparkSession, table: str) -> DataFrame:
    """The merged table: one row per (post_id, received_at)."""
    return merge(None, spark.read.parquet(table))


def compact(spark: SparkSession, table: str, into: str) -> None:
    """Write the merged rows of ``table`` to the new folder ``into``, one row per version, to go on from there."""
    read_state(spark, table).write.parquet(into)


def upsert_stream(posts_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Add every micro-batch of landed posts to the table."""
    # With an empty first batch the table exists even if no post ever arrives.
    upsert_batch(posts_stream.sparkSession.createDataFrame([], posts_stream.schema), table)
    sinks.run(posts_stream.writeStream.foreachBatch(lambda batch, batch_id: upsert_batch(batch, table)), checkpoint, trigger)
