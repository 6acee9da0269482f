"""Score texts for toxicity with gradient-boosted trees over dense features.

The features are counts and densities of insulting words, insults near a
second-person word, capitals, punctuation and obfuscated spelling. Insults are a
short English list and word stems learned from labelled texts, so that other
languages are covered. Scores are calibrated by isotonic regression. Stems, trees
and calibration are learned from separate rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.common import fold, stored

# Insults in English.
INSULTS = frozenset("""idiot idiots stupid moron morons loser losers pathetic scum worthless trash clown disgusting dumb imbecile
    jerk filthy vermin garbage freak""".split())
SECOND_PERSON = frozenset("you your you're yourself u ur du dein tu ton toi usted vous vosotros".split())
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Characters that stand for letters in obfuscated words.
LOOKALIKES = str.maketrans("013457@$!*", "oieastasi?")
# At most this many labelled texts are used for learning.
TRAINING_ROWS = 12_000
# A stem is an insult if at least this many toxic texts and this share of them hold it, so that the rare words of a
# few copied texts don't count, and if the share is this many times that of the clean texts.
STEM_TEXTS, STEM_SHARE, STEM_RATIO = 5, 0.015, 20.0
PUNCTUATION = ".,;:()[]{}<>\"'!?*_-"


def stems_of(text: str | None) -> set[str]:
    words = {w.strip(PUNCTUATION) for w in (text or "").lower().split()}
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}


def learned_stems(labelled: DataFrame) -> list[str]:
    """Word stems that mark toxic texts, from (text, toxic)."""
    def stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(s, int(t)) for text, t in zip(batch["text"], batch["toxic"]) for s in stems_of(text)]
            yield pd.DataFrame(rows, columns=["stem", "toxic"])

    labelled = labelled.dropDuplicates(["text"])
    toxic, clean = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    counts = (labelled.select("text", "toxic").mapInPandas(stems, "stem string, toxic int")
              .groupBy("stem").agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c")))
    ratio = (F.col("t") / max(toxic, 1)) / ((F.col("c") + 0.5) / max(clean, 1))
    # Few stems are in so many of the at most TRAINING_ROWS texts.
    return [r["stem"] for r in counts.where((F.col("t") >= max(STEM_TEXTS, STEM_SHARE * toxic)) & (ratio >= STEM_RATIO)).collect()]


def text_features(text: str | None, insults: frozenset[str], stems: frozenset[str], heads: frozenset[str]) -> list[float]:
    """The dense features of one whole text; null counts as empty. ``heads`` are the first four letters of insults and stems."""
    text = text or ""
    raw, words = text.encode(), text.lower().split()
    listed, learned = [], []
    for i, word in enumerate(words):
        if word[:4] in heads or not word[0].isalpha():
            bare = word.strip(PUNCTUATION)
            if bare in insults:
                listed.append(i)
            if any(bare[:n] in stems for n in STEM_LENGTHS):
                learned.append(i)
    hidden = 0
    if any(c in text for c in "013457@$!*"):
        for word in words:
            if not word.isalpha() and word.strip(PUNCTUATION).translate(LOOKALIKES) in insults and word.strip(PUNCTUATION) not in insults:
                hidden += 1
    found = sorted({*listed, *learned})
    near_you = sum(any(w.strip(PUNCTUATION) in SECOND_PERSON for w in words[max(0, i - 4):i + 5]) for i in found)
    n, size = max(len(words), 1), max(len(raw), 1)
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = len(raw) - len(raw.translate(None, b"!?*#@$%"))
    return [math.log1p(len(listed)), len(listed) / n, math.log1p(len(learned)), len(learned) / n, near_you / n, math.log1p(near_you),
            capitals / size, marks / size, hidden / n, math.log1p(hidden)]


def with_features(docs: DataFrame, stems: list[str]) -> DataFrame:
    """``docs`` with column ``features`` from its column ``text``."""
    stem_set = frozenset(stems)
    heads = frozenset(w[:4] for w in INSULTS | stem_set)

    @F.pandas_udf("array<double>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_features(t, INSULTS, stem_set, heads) for t in batch])

    return docs.withColumn("features", features("text"))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 5,
                   held_out_fold: int = 0) -> DataFrame:
    """``docs`` as ``row`` with ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5).

    ``labels`` (doc_id, toxic 0 or 1) teaches only through rows outside the
    held-out fold; null labels are skipped. Beyond ``TRAINING_ROWS`` labels, those
    with the smallest hashed ids are used. Only the text enters a score. Null
    and empty texts score like texts without any mark. If the labels lack one of
    the two classes, every score is 0, or 1 if all are toxic.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), row.alias("row"))
    usable = (labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
              .where((fold(F.col("id"), folds) != held_out_fold) & F.col("toxic").isin(0, 1)).dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS))
    sample = stored(texts.select("id", "text").join(F.broadcast(usable), "id"), "labelled-texts")
    part = F.pmod(F.xxhash64(F.lit("part"), F.col("id")), F.lit(4))
    toxic, rows = sample.where(part == 2).agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    held_out = fold(F.col("id"), folds) == held_out_fold
    if not 0 < toxic < rows:
        flat = F.lit(1.0 if toxic else 0.0)
        return texts.select("row", held_out.alias("held_out"), flat.alias("score"), flat.cast("int").alias("predicted"))

    stems = learned_stems(sample.where(part < 2))
    known = with_features(sample.where(part >= 2).withColumn("part", part), stems).select("part", F.col("toxic").cast("double"), "features")
    known = stored(known.repartition(4), "toxicity-features").withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(known.where("part = 2"))
    chance = lambda df: trees.transform(df).withColumn("chance", vector_to_array("probability")[1])
    calibration = IsotonicRegression(featuresCol="chance", labelCol="toxic", predictionCol="score").fit(chance(known.where("part = 3")).select("chance", "toxic"))
    scored = calibration.transform(chance(with_features(texts, stems).withColumn("features", array_to_vector("features"))))
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score")))
    return scored.select("row", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that are not predicted to be toxic, all columns kept."""
    return score_toxicity(docs, labels, **settings).where("predicted = 0").select("row.*")
