"""Retrain a classifier week by week, keep every version, and test it on the week ahead.

A folder holds the fitted models and one report row per week, which names the
week's model. A report is written once its model is saved; weeks that have one
are not trained again, so the job can run on the same folder every week, or
again after a failure.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators import evaluation, models

REPORT = ("week date, train_rows long, test_rows long, baseline_accuracy double, accuracy double, weighted_f1 double, "
          "model string")


def utc_week(timestamp: Column) -> Column:
    """Monday of the UTC week a timestamp falls in."""
    # Day 0 was a Thursday.
    days = F.floor(F.unix_micros(timestamp) / 86_400_000_000)
    return F.date_from_unix_date((days - F.pmod(days + 3, F.lit(7))).cast("int"))


def reports(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(REPORT).parquet(f"{folder}/reports")


def load_model(spark: SparkSession, folder: str, week) -> PipelineModel:
    """The model that was tested on ``week``; ``models.name_predictions`` applies it."""
    return PipelineModel.load(reports(spark, folder).where(F.col("week") == F.lit(week)).first()["model"])


def refresh(rows: DataFrame, folder: str) -> DataFrame:
    """Train on the rows before each week and test on the week's own; returns all reports.

    ``rows`` has tweet_id, text, airline_sentiment and week. The earliest week has
    nothing to train on and gets no report.
    """
    spark = rows.sparkSession
    spark.createDataFrame([], REPORT).write.mode("append").parquet(f"{folder}/reports")
    done = {r["week"] for r in reports(spark, folder).select("week").collect()}
    weeks = sorted(r["week"] for r in rows.select("week").distinct().collect())
    for week in weeks[1:]:
        if week not in done:
            _report(rows.where(F.col("week") < week), rows.where(F.col("week") == week), week, folder).write.mode("append").parquet(f"{folder}/reports")
    return reports(spark, folder)


def _report(train: DataFrame, test: DataFrame, week, folder: str) -> DataFrame:
    tuned = models.tune_on("logistic_regression", train, "tweet_id")
    saved = f"{folder}/models/{week}-{uuid.uuid4().hex[:12]}"
    tuned.best.write().save(saved)
    labels = train.groupBy("airline_sentiment").count().persist()
    usual = labels.orderBy(F.desc("count"), "airline_sentiment").first()[0]
    train_rows = labels.agg(F.sum("count")).first()[0]
    labels.unpersist()
    # The pipeline would index the labels too, and fail on one that it was not trained on.
    named = models.predicted_names(tuned, test.withColumnRenamed("airline_sentiment", "truth"))
    pairs = evaluation.confusion(named, prediction="prediction_name").persist()
    baseline = pairs.agg(F.sum(F.when(F.col("truth") == usual, F.col("rows")).otherwise(0)) / F.sum("rows")).first()[0]
    out = evaluation.summary(pairs).select(
        F.lit(week).alias("week"), F.lit(train_rows).cast("long").alias("train_rows"), F.col("rows").alias("test_rows"),
        F.lit(baseline).alias("baseline_accuracy"), "accuracy", "weighted_f1", F.lit(saved).alias("model"))
    return out
