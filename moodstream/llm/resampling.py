"""Draw the documents that resemble a target collection most, by importance resampling.

Words are hashed to buckets. A bucket's gain compares its share of the target
texts with its share of all documents, and a document's weight is its mean gain.
Gumbel noise added to the weights turns a draw without replacement into taking
the highest scores. The lowest score still drawn is found without sorting all
documents: a quantile sketch brackets it, exact counts outside the bracket
confirm or widen it, and only scores inside the bracket are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.llm.common import stored

# Words are runs of ASCII letters and digits and of anything beyond ASCII. Byte by
# byte, this lower-cases A-Z and turns all that stands between words into spaces.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SKETCH_ACCURACY = 1000
BRACKET_MARGIN = 0.005  # of all documents, on both sides of the expected place


def word_buckets(text: bytes | None, buckets: int) -> np.ndarray:
    """The hash bucket of every word of a UTF-8 text, in order; null text has none."""
    words = (text or b"").translate(FOLDED).split()
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % buckets


def bucket_counts(table: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """Words of all texts per bucket; every task adds up its own first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                held += np.bincount(word_buckets(text, buckets), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(held), "count": held[held > 0]})

    texts = table.select(F.col(text_col).cast("binary").alias("text"))
    counts = np.zeros(buckets, np.int64)
    for bucket, total in texts.mapInPandas(count, "bucket int, count long").groupBy("bucket").agg(F.sum("count")).collect():
        counts[bucket] = total
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in ``target`` to that in ``docs``, floored."""
    held, wanted = bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets)
    all_held, all_wanted = float(held.sum() + buckets), float(wanted.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_held / ((s + 1.0) * all_wanted))) for s, t in zip(held, wanted)])


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a Gumbel variate, floored, that depends only on ``key`` and ``seed``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000.0 * F.ln(-F.ln((head + 0.5) / 4294967296.0)))


def lowest_drawn(scores: DataFrame, rows: int, drawn: int) -> int:
    """The ``drawn``-th highest ``score`` of the ``rows`` rows of ``scores``."""
    place, margin = 1 - drawn / rows, BRACKET_MARGIN
    while True:
        ends = [max(place - margin, 0.0), min(place + margin, 1.0)]
        low, high = scores.select(F.percentile_approx("score", ends, SKETCH_ACCURACY)).first()[0]
        score = F.col("score")
        above, inside = scores.agg(F.count_if(score > high), F.count_if(score.between(low, high))).first()
        if above < drawn <= above + inside:
            break
        margin *= 8
    within = Window.orderBy(F.desc("score"))  # one row per distinct whole score of the bracket
    return (scores.where(F.col("score").between(low, high)).groupBy("score").count()
            .withColumn("reached", above + F.sum("count").over(within)).where(F.col("reached") >= drawn)
            .agg(F.max("score")).first()[0])


def importance_draw(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None,
                    percent: int = 10, least_words: int = 20, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Every row of ``docs`` with its n_features, weight, score and, if drawn, its rank from 1.

    ``row`` holds the columns named in ``keep`` (default: all). Of the documents
    with at least ``least_words`` words, ``percent`` per cent are drawn, rounded
    down: the highest scores, ties to the smaller id, a null id first. Both
    tables have their texts in ``text_col``; null and empty texts have no words
    and weight 0. Repeated rows count each time and have equal scores.
    """
    gains = bucket_gains(docs, target, text_col, buckets)

    @F.pandas_udf("n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        found = [gains[word_buckets(text, buckets)] for text in texts]
        return pd.DataFrame({"n_features": [len(own) for own in found], "weight": [int(own.sum()) // max(len(own), 1) for own in found]})

    weighed = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"), F.col(id_col).alias("id"),
                          weigh(F.col(text_col).cast("binary")).alias("w"))
    scored = stored(weighed.select("row", "id", "w.*", (F.col("w.weight") + gumbel_noise(F.col("id"), seed)).alias("score")),
                    "importance-scores")
    eligible = scored.where(F.col("n_features") >= least_words)
    rows = eligible.count()
    drawn = rows * percent // 100
    if drawn == 0:
        return scored.drop("id").withColumn("rank", F.lit(None).cast("long"))
    last = lowest_drawn(eligible.select("score"), rows, drawn)
    high = (F.col("n_features") >= least_words) & (F.col("score") >= last)
    # Whole scores span a few ten thousand values at most, so this table is small however many documents there are.
    before = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = (scored.where(high).groupBy("score").count()
              .select("score", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    place = F.col("start") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    ranked = scored.where(high).join(F.broadcast(starts), "score").withColumn("place", place)
    columns = ["row", "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
            .unionByName(scored.where(~high).select(*columns, F.lit(None).cast("long").alias("rank"))))
