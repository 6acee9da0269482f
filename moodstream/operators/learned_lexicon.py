"""A word lexicon for the sentence scorer, learned from labelled texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions import text as tx

# Rows added to each word's counts, shared out as the labels are, so that rare words stay near a lift of 1.
PRIOR_ROWS = 10
LARGEST_WEIGHT = 3


def learn_weights(rows: DataFrame, text_col: str = "text", label_col: str = "airline_sentiment") -> DataFrame:
    """Per word of the ``positive`` and ``negative`` rows: term, positive_rows, negative_rows, lift and weight.

    The lift is how much likelier the word is in a positive text than in a
    negative one; the weight is its rounded binary logarithm. Without rows of
    both labels there is nothing to compare and the result is empty.
    """
    label = F.col(label_col)
    used = rows.where(F.col(text_col).isNotNull() & label.isin("positive", "negative"))
    positive, negative = used.agg(F.count_if(label == "positive"), F.count_if(label == "negative")).first()
    counts = (used.select(label.alias("label"), F.explode(F.array_distinct(tx.words(text_col))).alias("term")).groupBy("term")
              .agg(F.count_if(F.col("label") == "positive").alias("positive_rows"), F.count_if(F.col("label") == "negative").alias("negative_rows"))
              .where(F.lit(positive > 0 and negative > 0)))
    total = max(positive + negative, 1)
    share = lambda count, of: (F.col(count) + PRIOR_ROWS * of / total) / max(of, 1)
    weight = F.least(F.greatest(F.round(F.log2("lift")), F.lit(-LARGEST_WEIGHT)), F.lit(LARGEST_WEIGHT)).cast("int")
    return (counts.withColumn("lift", F.try_divide(share("positive_rows", positive), share("negative_rows", negative)))
            .withColumn("weight", weight))
