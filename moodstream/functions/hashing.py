"""Keyed, partition-independent buckets for splits and samples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_bucket(key, salt: str = "42", buckets: int = 100) -> Column:
    """Bucket of a key: md5 of ``'<salt>:' || key``, first 8 hex digits read
    as an unsigned integer, modulo ``buckets``.

    The value depends only on the key, so repeats of a key share a bucket and
    the result is the same under any order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(buckets)).cast("int")
