"""Sentiment labels and the thresholds that turn a weighted score into one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label names, as published in messages.
NOT_UNDERSTOOD = "NOT_UNDERSTOOD"
NEGATIVE = "NEGATIVE"
NEUTRAL = "NEUTRAL"
POSITIVE = "POSITIVE"
# Declared by the label set but never produced by the thresholds below.
VERY_NEGATIVE = "VERY_NEGATIVE"
VERY_POSITIVE = "VERY_POSITIVE"

LABELS = [NEGATIVE, NEUTRAL, POSITIVE, NOT_UNDERSTOOD]

# Upper bounds of the weighted score for each label, first match wins:
# s <= 0 is not understood, then below 1.5 negative, below 3 neutral,
# below 4.5 positive; 4.5 and above, NaN and null are not understood.
NEGATIVE_BELOW = 1.5
NEUTRAL_BELOW = 3.0
POSITIVE_BELOW = 4.5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment_label(weighted) -> Column:
    s = _col(weighted)
    return (F.when(s.isNull() | F.isnan(s), F.lit(NOT_UNDERSTOOD))
            .when(s <= 0.0, F.lit(NOT_UNDERSTOOD))
            .when(s < NEGATIVE_BELOW, F.lit(NEGATIVE))
            .when(s < NEUTRAL_BELOW, F.lit(NEUTRAL))
            .when(s < POSITIVE_BELOW, F.lit(POSITIVE))
            .otherwise(F.lit(NOT_UNDERSTOOD)))
