"""Headered CSV ingest of labelled tweets.

Exports quote any field holding a comma, quote or line break and double inner
quotes (RFC 4180). The reader declares every column as text and parses quoted
line breaks; such files cannot be split inside a record, so each file is read
by one task and parallelism comes from the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.sources.tables import LABELLED_POSTS

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def read_labelled_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read labelled tweets from CSV with a declared all-text schema.

    ``multiline=False`` reads line by line (splittable, but breaks quoted
    line breaks), as plain CSV readers do.
    """
    opts = dict(CSV_OPTIONS)
    opts["multiLine"] = "true" if multiline else "false"
    return spark.read.schema(LABELLED_POSTS).options(**opts).csv(path)
