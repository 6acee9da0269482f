"""Row filters of the stream job: language tag, keywords, non-null text.

All are plain predicates, so Catalyst pushes the language test into the
Parquet scan and the keyword test runs in the same stage, before scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions import text as tx

DEFAULT_KEYWORDS = ["happy"]
DEFAULT_LANG = "en"


def language_filter(df: DataFrame, lang: str = DEFAULT_LANG, col: str = "lang") -> DataFrame:
    """Keep rows whose tag equals ``lang`` exactly (case-sensitive; null dropped)."""
    return df.where(F.col(col) == F.lit(lang))


def keyword_filter(df: DataFrame, keywords: list[str] | None = None, col: str = "text") -> DataFrame:
    """Keep rows whose text has a keyword as a whole word, ignoring case.

    ``None`` means the default keyword list; an empty list keeps every row
    with text. Null text is never kept.
    """
    kws = DEFAULT_KEYWORDS if keywords is None else keywords
    return df.where(F.col(col).isNotNull() & tx.mentions_any(F.col(col), kws))


def non_null_text(df: DataFrame, col: str = "text") -> DataFrame:
    """Drop rows with null text; empty and blank texts stay."""
    return df.where(F.col(col).isNotNull())
