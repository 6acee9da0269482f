"""Named jobs that train, tune, compare and apply the text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodstream.functions.hashing import keyed_bucket
from moodstream.functions.labels import NEGATIVE
from moodstream.operators import evaluation, features, filters, label_review, models, refresh, scoring, sentence_model
from moodstream.plans.common import labelled_posts, labelled_rows, lexicon, posts
from moodstream.plans.labelled import TWEET_CREATED_FORMAT
from moodstream.session import work_path
from moodstream.sources.tables import read_table, stream_table
from moodstream.streaming import drift, sinks

# Local time with its offset from UTC, as in 2026-02-04 11:21:05 -0800.
TWEET_CREATED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"

COMPARED = ["random_forest", "logistic_regression"]

REPORT_TITLES = {"random_forest": " Random Forest:", "logistic_regression": " Logistic Regression::"}


def training_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """Keyed 80/20 split of labelled tweets with text and label, plus the label count.

    The training side carries a keyed fold column and is cached, as every grid
    point and fold reads it.
    """
    rows = labelled_rows(spark, tables_dir).select("tweet_id", "text", "airline_sentiment")
    split = features.split_column("tweet_id")
    train = rows.where(split == "train").withColumn("fold", models.fold_column("tweet_id"))
    stats = train.agg(F.count("*").alias("n"), F.count_distinct("airline_sentiment").alias("labels")).first()
    train = models.sized(train, stats["n"]).persist()
    test = rows.where(split == "test")
    return train, test, int(stats["labels"])


def _tuned_predictions(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    train, test, num_labels = training_split(spark, tables_dir)
    tuned = models.tune(name, train, num_labels)
    train.unpersist()
    out = models.predicted_names(tuned, test)
    return out.select("tweet_id", F.col("airline_sentiment").alias("truth"), F.col("prediction_name").alias("prediction"))


def random_forest_tuned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split predictions of a 10-tree forest tuned by 2-fold cross-validation."""
    return _tuned_predictions(spark, tables_dir, "random_forest")


def logistic_regression_tuned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split predictions of a logistic regression tuned by 2-fold cross-validation."""
    return _tuned_predictions(spark, tables_dir, "logistic_regression")


def gbt_regression_tuned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split predictions of boosted regression trees on the label index, rounded to a class."""
    return _tuned_predictions(spark, tables_dir, "gbt_regression")


def tree_regression_tuned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split predictions of one regression tree on the label index, rounded to a class."""
    return _tuned_predictions(spark, tables_dir, "tree_regression")


def _compare(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list]:
    train, test, num_labels = training_split(spark, tables_dir)
    tuned = [models.tune(name, train, num_labels) for name in COMPARED]
    train.unpersist()
    parts = []
    for t in tuned:
        pred = models.predicted_names(t, test).select(F.col("airline_sentiment").alias("truth"),
                                                      F.col("prediction_name").alias("prediction"))
        parts.append(evaluation.summary(evaluation.confusion(pred)).withColumn("model", F.lit(t.name)))
    metrics = parts[0].unionByName(parts[1])
    # Two rows: a tie in accuracy goes to the logistic regression.
    rf_acc = F.max(F.when(F.col("model") == "random_forest", F.col("accuracy"))).over(_whole())
    lr_acc = F.max(F.when(F.col("model") == "logistic_regression", F.col("accuracy"))).over(_whole())
    best = F.when(F.col("model") == "random_forest", rf_acc > lr_acc).otherwise(~(rf_acc > lr_acc))
    metrics = metrics.withColumn("best", best).select(
        "model", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "best")
    return metrics, tuned


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def report_text(metrics: DataFrame) -> DataFrame:
    """One row, ``value``: the plain-text comparison report of the two models."""
    def block(name: str) -> F.Column:
        row = F.first(F.when(F.col("model") == name, F.struct("accuracy", "weighted_precision",
                                                                "weighted_recall", "weighted_f1")), True)
        return row

    agg = metrics.agg(block("random_forest").alias("rf"), block("logistic_regression").alias("lr"))

    def lines(c: str, tail: str) -> F.Column:
        s = lambda f: F.col(f"{c}.{f}").cast("string")
        return F.concat(F.lit("    Accuracy - "), s("accuracy"), F.lit("\n"),
                        F.lit("    Precision - "), s("weighted_precision"), F.lit("\n"),
                        F.lit("    Recall - "), s("weighted_recall"), F.lit("\n"),
                        F.lit("    Score - "), s("weighted_f1"), F.lit(tail))

    best = F.when(F.col("rf.accuracy") > F.col("lr.accuracy"), F.col("rf.accuracy")).otherwise(F.col("lr.accuracy"))
    text = F.concat(F.lit(REPORT_TITLES["random_forest"] + "\n"), lines("rf", "\n\n"),
                    F.lit(REPORT_TITLES["logistic_regression"] + "\n"), lines("lr", "\n\n\n"),
                    F.lit("\nThe best accuracy is of  "), best.cast("string"), F.lit("\n"))
    return agg.select(text.alias("value"))


def write_report(report: DataFrame, folder: str) -> None:
    """Write the one-row report as a single text file in a new folder."""
    report.coalesce(1).write.mode("errorifexists").text(folder)


def _written_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics of both tuned classifiers, written once, so that using them again scores no test row again."""
    metrics, _ = _compare(spark, tables_dir)
    folder = work_path(spark, "classifier-metrics")
    metrics.write.parquet(folder)
    return spark.read.parquet(folder)


def train_compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune both classifiers, compare them on the test split and write the report once."""
    metrics = _written_comparison(spark, tables_dir)
    write_report(report_text(metrics), work_path(spark, "classifier-report"))
    return metrics


def classifier_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison report as one text row, also written as one text file."""
    metrics = _written_comparison(spark, tables_dir)
    folder = work_path(spark, "classifier-report")
    write_report(report_text(metrics), folder)
    # The file holds the report and the one line feed the text sink appends.
    written = spark.read.text(folder, wholetext=True)
    return written.select(F.expr("substring(value, 1, length(value) - 1)").alias("value"))


CV_SCORES = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("num_features", T.IntegerType()),
    T.StructField("param", T.DoubleType()), T.StructField("mean_f1", T.DoubleType()),
    T.StructField("chosen", T.BooleanType()),
])


def cross_validation_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-validated weighted F1 of every grid point of both classifiers."""
    _, tuned = _compare(spark, tables_dir)
    rows = []
    for t in tuned:
        second = [c for c in t.grid_columns if c != "num_features"][0]
        for r in models.grid_scores(t):
            rows.append((r["model"], r["num_features"], r[second], r["mean_f1"], r["chosen"]))
    # Twelve summary rows computed by the tuners, one per grid point.
    return spark.createDataFrame(rows, CV_SCORES)


def score_stream_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned logistic regression applied to the English post stream."""
    train, _, num_labels = training_split(spark, tables_dir)
    tuned = models.tune("logistic_regression", train, num_labels)
    train.unpersist()
    stream = stream_table(spark, tables_dir, "posts").where((F.col("lang") == "en") & F.col("text").isNotNull())
    scored = models.predicted_names(tuned, stream.select("post_id", "received_at", "text"))
    base = work_path(spark, "model-scoring")
    out = f"{base}/predictions"
    sinks.run(scored.select("post_id", "received_at", F.col("prediction_name").alias("prediction"))
              .writeStream.format("parquet").option("path", out).outputMode("append"), f"{base}/_checkpoint")
    return spark.read.parquet(out)


def complaint_reason_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative English posts of the stream, each sent to the output of its likely reason for complaint.

    The model learns from the reasons annotated on negative tweets. Every reason
    has a folder of its own (``reason=...``); together they are the result.
    """
    annotated = labelled_posts(spark, tables_dir).where(
        (F.col("airline_sentiment") == "negative") & F.col("text").isNotNull() & F.col("negativereason").isNotNull())
    model = models.tune_on("logistic_regression", annotated, "tweet_id", "negativereason").best
    english = filters.language_filter(stream_table(spark, tables_dir, "posts").select("post_id", "received_at", "lang", "text"))
    complaints = scoring.labelled_as(english, lexicon(spark, tables_dir), NEGATIVE)
    routed = models.name_predictions(model, complaints, "reason").select("post_id", "received_at", "reason")
    base = work_path(spark, "complaints")
    out = f"{base}/by-reason"
    sinks.run(routed.writeStream.format("parquet").partitionBy("reason").option("path", out).outputMode("append"), f"{base}/_checkpoint")
    # A folder name cannot hold an empty reason; it reads back as null.
    return spark.read.schema(routed.schema).parquet(out).na.fill("", ["reason"])


def weekly_model_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier retrained every week on all earlier tweets and tested on the week ahead; every model is kept."""
    written = F.when(F.regexp_like("tweet_created", F.lit(TWEET_CREATED_PATTERN)), F.col("tweet_created"))
    rows = labelled_rows(spark, tables_dir).select("tweet_id", "text", "airline_sentiment", refresh.utc_week(
        F.try_to_timestamp(written, F.lit(TWEET_CREATED_FORMAT))).alias("week")).where("week is not null")
    return refresh.refresh(rows, work_path(spark, "weekly-models")).drop("model")


def class_drift_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's English posts and their predicted classes have moved from the classifier's training tweets."""
    train, test, num_labels = training_split(spark, tables_dir)
    base = work_path(spark, "class-drift")
    drift.training_words(train).write.parquet(f"{base}/training-words")
    model = models.tune("logistic_regression", train, num_labels).best
    train.unpersist()
    english = filters.language_filter(stream_table(spark, tables_dir, "posts")).where(F.col("text").isNotNull())
    classes, words = f"{base}/classes", f"{base}/words"
    drift.follow_classes(english.select("created_at", "text"), model, spark.read.parquet(f"{base}/training-words"), classes, words,
                         f"{base}/_checkpoint")
    return drift.report(spark, classes, words, drift.predicted_shares(model, test))


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled tweets with the label that classifiers which never saw them suggest, to find wrong labels."""
    tweets = labelled_rows(spark, tables_dir).dropDuplicates(["tweet_id"])
    return label_review.suspect_labels(tweets.select("tweet_id", "text", F.col("airline_sentiment").alias("label")))


def learned_sentence_scorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts labelled by a sentence classifier trained on five-level labelled sentences."""
    sentences = read_table(spark, tables_dir, "labelled_sentences")
    model = sentence_model.train(sentence_model.labelled(sentences))
    df = posts(spark, tables_dir).select("post_id", "received_at", "text")
    scored = sentence_model.score_posts(model, df)
    return scored.select("post_id", "received_at", "weighted", "label")


def sentence_classifier_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of the sentence classifier on a keyed fifth of the labelled sentences."""
    rows = sentence_model.labelled(read_table(spark, tables_dir, "labelled_sentences"))
    bucket = keyed_bucket(F.col("sentence_id"))
    model = sentence_model.train(rows.where(bucket < features.TRAIN_BUCKETS))
    test = rows.where(bucket >= features.TRAIN_BUCKETS)
    return sentence_model.evaluate(model, test)


def prediction_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(prediction, label) index pairs of the tuned logistic regression on the test split,
    the input of the held-out metrics."""
    train, test, num_labels = training_split(spark, tables_dir)
    tuned = models.tune("logistic_regression", train, num_labels)
    train.unpersist()
    return tuned.best.transform(test).select("prediction", "label")
