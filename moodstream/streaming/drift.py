"""Watch how far live posts move away from the tweets a classifier was trained on.

The stream is scored once. Each micro-batch adds its counts per UTC day: posts
per predicted class, and words known and unknown to the training texts. The report
adds them up, so late posts count for their own day.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.timeutil import utc_day
from moodstream.operators import features, models
from moodstream.streaming import sinks

CLASS_COUNTS = "day date, class string, posts long"
WORD_COUNTS = "day date, words long, unseen long"


def training_words(train: DataFrame) -> DataFrame:
    """Distinct words of the training texts, as the classifier sees them."""
    return features.remove_stop_words(train.select("text")).select(F.explode("without_stopwords").alias("word")).distinct()


def predicted_shares(model: PipelineModel, held_out: DataFrame) -> dict[str, float | None]:
    """Share of held-out texts that the model gives each class it was trained on; null without any texts."""
    counts = {r["class"]: r["count"] for r in models.name_predictions(model, held_out.select("text"), "class").groupBy("class").count().collect()}
    total = sum(counts.values())
    return {label: counts.get(label, 0) / total if total else None for label in model.stages[3].labels}


def follow_classes(posts_stream: DataFrame, model: PipelineModel, known_words: DataFrame, classes_out: str, words_out: str,
                   checkpoint: str, trigger: dict | None = None, keep_running: bool = False) -> None:
    """Count each day's posts per predicted class, and its words that ``known_words`` lacks."""

    def class_counts(batch: DataFrame) -> DataFrame:
        return batch.groupBy("day", "class").agg(F.count("*").alias("posts"))

    def word_counts(batch: DataFrame) -> DataFrame:
        words = batch.select("day", F.explode("without_stopwords").alias("word")).where("word != ''").groupBy("day", "word").count()
        known = words.join(known_words.withColumn("known", F.lit(True)), "word", "left")
        return known.groupBy("day").agg(F.sum("count").alias("words"), F.sum(F.when(F.col("known"), 0).otherwise(F.col("count"))).alias("unseen"))

    scored = models.name_predictions(model, posts_stream, "class").select(utc_day("created_at").alias("day"), "class", "without_stopwords")
    add = sinks.fan_out([(class_counts, classes_out), (word_counts, words_out)])
    sinks.run(scored.writeStream.foreachBatch(add), checkpoint, trigger, keep_running=keep_running)


def report(spark: SparkSession, classes_table: str, words_table: str, shares: dict[str, float | None]) -> DataFrame:
    """Per day and class: posts, share of unseen words, posts predicted as the class, and as many as the held-out share suggests."""
    counts = sinks.read_batches(spark, classes_table, CLASS_COUNTS).groupBy("day", "class").agg(F.sum("posts").alias("posts"))
    days = counts.groupBy("day").agg(F.sum("posts").alias("posts"), F.map_from_entries(F.collect_list(F.struct("class", "posts"))).alias("by_class"))
    classes = F.array(*[F.struct(F.lit(label).alias("class"), F.coalesce(F.col("by_class")[label], F.lit(0)).cast("long").alias("predicted"),
                                 F.lit(share).cast("double").alias("share")) for label, share in shares.items()])
    words = (sinks.read_batches(spark, words_table, WORD_COUNTS).groupBy("day")
             .agg((F.sum("unseen") / F.sum("words")).alias("unseen_share")))
    return (days.join(words, "day", "left").select("day", "posts", "unseen_share", F.inline(classes))
            .select("day", "class", "posts", "unseen_share", "predicted", (F.col("posts") * F.col("share")).alias("expected")))
