"""Batch jobs over the hand-labelled tweets: label summaries, lexicon scorer
quality, and the classifier features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.functions.hashing import keyed_bucket
from moodstream.functions.timeutil import utc_day
from moodstream.operators import evaluation, features, filters, learned_lexicon, scoring
from moodstream.plans.common import labelled_posts, labelled_rows, lexicon
from moodstream.sources import csv_export


def airline_label_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline: labelled rows, rows per label, share of negative rows."""
    df = labelled_posts(spark, tables_dir).select("airline", "airline_sentiment").where(
        F.col("airline_sentiment").isNotNull())
    s = F.col("airline_sentiment")
    out = df.groupBy("airline").agg(
        F.count("*").alias("rows"), F.count_if(s == "negative").alias("negative"),
        F.count_if(s == "neutral").alias("neutral"), F.count_if(s == "positive").alias("positive"))
    return out.withColumn("negative_share", F.col("negative") / F.col("rows"))


def negative_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (airline, reason) among tweets labelled negative."""
    df = labelled_posts(spark, tables_dir).select("airline", "negativereason", "airline_sentiment")
    return (df.where(F.col("airline_sentiment") == "negative")
            .groupBy("airline", "negativereason").agg(F.count("*").alias("rows")))


def _lexicon_predictions(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    df = labelled_rows(spark, tables_dir).select(*cols, "airline_sentiment", "text")
    scored = scoring.label_only(df, lexicon(spark, tables_dir))
    return scored.select(*cols, F.col("airline_sentiment").alias("truth"),
                         F.lower(F.col("label")).alias("prediction"))


def lexicon_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (human label, lexicon label)."""
    return evaluation.confusion(_lexicon_predictions(spark, tables_dir))


def lexicon_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of the lexicon scorer."""
    return evaluation.summary(evaluation.confusion(_lexicon_predictions(spark, tables_dir)))


def lexicon_per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of the lexicon scorer per human label."""
    pc = evaluation.per_class(evaluation.confusion(_lexicon_predictions(spark, tables_dir)))
    return pc.select("truth", "support", "predicted", "tp", "precision", "recall", "f1")


def lexicon_metrics_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of the lexicon scorer per airline."""
    conf = evaluation.confusion(_lexicon_predictions(spark, tables_dir, "airline"), group=["airline"])
    return evaluation.summary(conf, ["airline"]).select("airline", "rows", "accuracy", "weighted_f1")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case white-space tokens of every labelled tweet with text."""
    df = labelled_posts(spark, tables_dir).select("tweet_id", "text").where(F.col("text").isNotNull())
    return features.tokenize(df).select("tweet_id", "words")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and tokens without English stop words."""
    df = labelled_posts(spark, tables_dir).select("tweet_id", "text").where(F.col("text").isNotNull())
    return features.remove_stop_words(df).select("tweet_id", "words", "without_stopwords")


def hashing_tf(spark: SparkSession, tables_dir: str, num_features: int = features.DEFAULT_NUM_FEATURES) -> DataFrame:
    """One row per (tweet, hashed bucket) with the bucket's token count."""
    df = labelled_posts(spark, tables_dir).select("tweet_id", "text").where(F.col("text").isNotNull())
    return features.bucket_rows(df, ["tweet_id"], num_features)


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric class index of every human label, by falling frequency."""
    df = labelled_rows(spark, tables_dir).select("airline_sentiment")
    return features.label_index_table(df)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed 80/20 split of the labelled tweets with text."""
    df = labelled_posts(spark, tables_dir).select("tweet_id", "text").where(F.col("text").isNotNull())
    return df.select("tweet_id", keyed_bucket(F.col("tweet_id")).alias("bucket"),
                     features.split_column("tweet_id").alias("split"))


def feature_vectors(spark: SparkSession, tables_dir: str,
                    num_features: int = features.DEFAULT_NUM_FEATURES) -> DataFrame:
    """The table the classifiers train on: tokens, filtered tokens, hashed counts, label."""
    df = labelled_rows(spark, tables_dir).select("tweet_id", "text", "airline_sentiment")
    model = features.feature_pipeline(num_features).fit(df)
    out = model.transform(df)
    idx, vals = features.sparse_parts("rawFeatures")
    return out.select("tweet_id", "words", "without_stopwords", idx.alias("feature_indices"),
                      vals.alias("feature_counts"), "label")


def lexicon_from_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A lexicon for the sentence scorer, learned from the human labels in place of hand-set weights."""
    return learned_lexicon.learn_weights(labelled_posts(spark, tables_dir))


# Limits between the labels are tried at all multiples of this step.
LIMIT_STEP, HIGHEST_LIMIT = 0.25, 4.0


def label_limit_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 of the lexicon scorer under every pair of score limits, and the pair that suits the training rows best.

    ``low`` divides negative from neutral and ``high`` neutral from positive.
    """
    rows = labelled_rows(spark, tables_dir).select("tweet_id", "text", F.col("airline_sentiment").alias("truth"))
    # All scores within one step are labelled alike, so a few dozen counts stand for all rows.
    step = F.when(F.col("weighted") > 0, F.floor(F.col("weighted") / LIMIT_STEP))
    counts = (scoring.score_posts(rows, lexicon(spark, tables_dir))
              .groupBy(features.split_column("tweet_id").alias("split"), "truth", step.alias("step")).agg(F.count("*").alias("rows")))
    steps = F.sequence(F.lit(1), F.lit(round(HIGHEST_LIMIT / LIMIT_STEP)))
    pairs = F.flatten(F.transform(steps, lambda low: F.transform(F.filter(steps, lambda high: high > low),
                                                                lambda high: F.struct(low.alias("low"), high.alias("high")))))
    limits = spark.range(1).select(F.inline(pairs))
    label = (F.when(F.col("step").isNull(), "not_understood").when(F.col("step") < F.col("low"), "negative")
             .when(F.col("step") < F.col("high"), "neutral").otherwise("positive"))
    cells = (counts.select("*", F.inline(pairs)).groupBy("low", "high", "split", "truth", label.alias("prediction"))
             .agg(F.sum("rows").alias("rows")))
    f1 = evaluation.summary(cells, ["low", "high", "split"]).groupBy("low", "high").agg(
        *[F.max(F.when(F.col("split") == split, F.col("weighted_f1"))).alias(f"{split}_f1") for split in ("train", "test")])
    best_first = Window.orderBy(F.round("train_f1", 9).desc_nulls_last(), "low", "high")  # one row per pair of limits
    return limits.join(f1, ["low", "high"], "left").withColumn("chosen", F.row_number().over(best_first) == 1).select(
        (F.col("low") * LIMIT_STEP).alias("low"), (F.col("high") * LIMIT_STEP).alias("high"), "train_f1", "test_f1", "chosen")


def labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labelled tweets read from a headered CSV export, every column as text."""
    return csv_export.read_labelled_csv(spark, path)


def non_null_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled tweets with text present; empty and blank texts stay."""
    return filters.non_null_text(labelled_posts(spark, tables_dir))


# Export format of tweet_created: local time with a numeric UTC offset.
TWEET_CREATED_FORMAT = "yyyy-MM-dd HH:mm:ss Z"


def airline_daily_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human labels per airline and UTC day of the tweet, from the labelled tweets.

    tweet_created is parsed with its offset; rows whose time does not parse
    keep a null day. Rows without a label are left out; repeats count.
    """
    df = labelled_posts(spark, tables_dir).select("airline", "airline_sentiment", "tweet_created").where(
        F.col("airline_sentiment").isNotNull())
    ts = F.try_to_timestamp(F.col("tweet_created"), F.lit(TWEET_CREATED_FORMAT))
    s = F.col("airline_sentiment")
    return (df.withColumn("day", utc_day(ts)).groupBy("airline", "day")
            .agg(F.count("*").alias("rows"), F.count_if(s == "negative").alias("negative"),
                 F.count_if(s == "neutral").alias("neutral"), F.count_if(s == "positive").alias("positive")))
