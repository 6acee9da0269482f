"""Shared inputs of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators.scoring import Lexicon, load_lexicon
from moodstream.sources.records import decode_messages
from moodstream.sources.tables import read_table


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    return load_lexicon(read_table(spark, tables_dir, "lexicon"))


def labelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_posts")


def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled tweets with both text and label present, repeats kept."""
    return labelled_posts(spark, tables_dir).where(
        F.col("text").isNotNull() & F.col("airline_sentiment").isNotNull())


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published messages with key and value decoded as UTF-8 text."""
    return decode_messages(read_table(spark, tables_dir, "messages"))
