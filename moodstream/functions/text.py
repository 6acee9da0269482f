"""Text column expressions shared by the filters, the scorer and the features.

All of them are built-in Spark expressions (regular expressions and
higher-order array functions), so they run inside the JVM on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WS = r"[ \t\n\x0B\f\r]"

# A sentence starts at a character that is neither sentence punctuation nor
# white space, runs to the next punctuation, and keeps the punctuation run.
SENTENCE_PATTERN = r"[^.!?\s][^.!?]*[.!?]*"

# A word is a maximal run of Unicode letters (general category L).
WORD_PATTERN = r"\p{L}+"

# A hashtag is '#' and a maximal run of Unicode letters, digits and underscores.
HASHTAG_PATTERN = r"#[\p{L}\p{Nd}_]+"

# A mention is '@' and a maximal run of Unicode letters, digits and underscores.
MENTION_PATTERN = r"@[\p{L}\p{Nd}_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text) -> Column:
    """Maximal letter runs of the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def utf16_length(text) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts 2."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def strip_trailing_ws(text) -> Column:
    return F.regexp_replace(_col(text), ASCII_WS + r"+\z", "")


def sentences(text, pattern: str = SENTENCE_PATTERN) -> Column:
    """Ordered sentences of a text, each without trailing ASCII white space.

    Null text gives null; empty or blank text gives an empty array.
    """
    return F.transform(F.regexp_extract_all(_col(text), F.lit(pattern), 0), strip_trailing_ws)


def hashtags(text) -> Column:
    """Lower-cased hashtags of a text, with their '#', in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(HASHTAG_PATTERN), 0)


def mentions(text) -> Column:
    """Lower-cased account mentions of a text, with their '@', in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(MENTION_PATTERN), 0)


def normalise_keywords(keywords: list[str] | None) -> list[str]:
    """Keywords as they are matched: trimmed and lower-cased, empties dropped."""
    return sorted({k.strip().lower() for k in (keywords or []) if k and k.strip()})


def clean_keywords(keywords) -> Column:
    """An array column of keywords as they are matched: trimmed of white space and lower-cased, empties dropped."""
    trimmed = F.transform(_col(keywords), lambda k: F.lower(F.regexp_replace(k, r"(?U)^\s+|\s+$", "")))
    return F.array_distinct(F.filter(trimmed, lambda k: k != ""))


def mentions_any(text, keywords: list[str] | None) -> Column:
    """True when some keyword equals a word of the text; an empty list is always true.

    Null text never matches a non-empty list, and a list of blank keywords matches no text.
    """
    if not keywords:
        return F.lit(True)
    kws = normalise_keywords(keywords)
    if not kws:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(words(text), F.array(*[F.lit(k) for k in kws])), F.lit(False))

