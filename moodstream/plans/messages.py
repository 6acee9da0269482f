"""Batch jobs over published sentiment messages read back from their topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators import scoring
from moodstream.plans.common import decoded_messages, lexicon


def messages_dedup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per (topic, label) with producer resends counted once.

    A resend repeats topic, key, value and timestamp; grouping on those four
    (null keys equal) keeps one record of each, with a partial aggregation in
    every task before the shuffle.
    """
    msgs = decoded_messages(spark, tables_dir).select("topic", "key", "value", "timestamp", "label")
    distinct = msgs.groupBy("topic", "key", "value", "timestamp").agg(F.first("label").alias("label"))
    return distinct.groupBy("topic", "label").agg(F.count("*").alias("messages"))


def messages_vs_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per (topic, published label, label the current scorer gives the text)."""
    msgs = decoded_messages(spark, tables_dir).select("topic", "text", F.col("label").alias("published"))
    scored = scoring.label_only(msgs, lexicon(spark, tables_dir), out="rescored")
    return scored.groupBy("topic", "published", "rescored").agg(F.count("*").alias("records"))
