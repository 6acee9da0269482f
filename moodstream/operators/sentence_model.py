"""Learned sentence scorer: a classifier in place of the lexicon.

It is trained on single sentences labelled on five levels, mapped to classes
0 (very negative) to 4 (very positive), with the classification job's token,
stop-word and hashed-count stages. Posts are scored per distinct text: texts
are split into sentences, every sentence gets a predicted class, and the
classes are combined exactly as the lexicon scorer combines them. Scores are
joined back to the posts on the text, so repeated texts are scored once and a
hot text is spread over tasks by the skew-aware join.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.labels import sentiment_label
from moodstream.operators import evaluation, features, scoring

# Five-level label names in class order 0..4.
LEVELS = ["very negative", "negative", "neutral", "positive", "very positive"]

NUM_FEATURES = 1000
MAX_ITER = 50
REG_PARAM = 0.01


def labelled(sentences: DataFrame) -> DataFrame:
    """Sentences with a known level, with its class as a double ``label``."""
    levels = F.array(*[F.lit(x) for x in LEVELS])
    cls = F.array_position(levels, F.col("sentiment")) - 1
    return (sentences.where(F.col("sentiment").isNotNull())
            .withColumn("label", cls.cast("double")).where(F.col("label") >= 0))


def train(rows: DataFrame) -> PipelineModel:
    stages = [features.tokenizer(), features.stop_words_remover(), features.hashing_tf(NUM_FEATURES),
              LogisticRegression(featuresCol="rawFeatures", labelCol="label", family="multinomial",
                                 maxIter=MAX_ITER, regParam=REG_PARAM)]
    return Pipeline(stages=stages).fit(rows)


def predict_classes(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``class`` (int 0..4) predicted from the ``text`` column."""
    return model.transform(df).withColumn("class", F.col("prediction").cast("int"))


def score_posts(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds main_class, average, weighted and label computed from predicted sentence classes."""
    texts = df.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    sent = texts.select("_text", F.inline(scoring.split_array(F.col("_text"))))
    classed = predict_classes(model, sent.withColumnRenamed("sentence", "text")).select("_text", "pos", "n", "class")
    per_text = (classed.groupBy("_text")
                .agg(F.array_sort(F.collect_list(F.struct("pos", "n", "class"))).alias("_sent")))
    empty = F.array().cast("array<struct<pos:int,n:int,class:int>>")
    joined = (df.join(per_text, df[text_col] == per_text["_text"], "left")
              .withColumn("_sent", F.coalesce("_sent", empty)).drop("_text"))
    cols = scoring.score_columns("_sent")
    return joined.withColumns(cols).withColumn("label", sentiment_label(F.col("weighted"))).drop("_sent")


def evaluate(model: PipelineModel, test: DataFrame) -> DataFrame:
    """test_rows, accuracy, weighted F1 over the level names, and share within one level."""
    levels = F.array(*[F.lit(x) for x in LEVELS])
    pred = predict_classes(model, test).select(
        F.col("sentiment").alias("truth"), F.element_at(levels, F.col("class") + 1).alias("prediction"),
        (F.abs(F.col("class") - F.col("label")) <= 1).alias("_near"))
    summary = evaluation.summary(evaluation.confusion(pred))
    # The share within one level is a scalar subquery over the same rows.
    near = pred.agg(F.avg(F.col("_near").cast("double"))).scalar()
    return summary.select(F.col("rows").alias("test_rows"), "accuracy", "weighted_f1", near.alias("within_one"))
