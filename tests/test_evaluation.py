"""Metrics from the confusion table agree with hand values and with MLlib."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from moodstream.functions.labels import NEGATIVE_BELOW, NEUTRAL_BELOW
from moodstream.operators import evaluation, features, scoring
from moodstream.plans import labelled
from moodstream.plans.common import labelled_rows, lexicon

PAIRS = [(0.0, 0.0), (0.0, 0.0), (0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 2.0), (1.0, 2.0)]


def test_summary_hand_values(spark):
    df = spark.createDataFrame(PAIRS, "prediction double, truth double")
    row = evaluation.summary(evaluation.confusion(df)).first()
    assert row["rows"] == 8
    assert row["accuracy"] == pytest.approx(0.5)
    assert row["weighted_precision"] == pytest.approx(0.383333, abs=1e-6)
    assert row["weighted_recall"] == pytest.approx(0.5)
    assert row["weighted_f1"] == pytest.approx(0.433333, abs=1e-6)


def test_summary_equals_mllib_evaluator(spark):
    df = spark.createDataFrame(PAIRS, "prediction double, label double")
    ours = evaluation.summary(evaluation.confusion(df.withColumnRenamed("label", "truth"))).first()
    for metric, col in [("accuracy", "accuracy"), ("weightedPrecision", "weighted_precision"),
                        ("weightedRecall", "weighted_recall"), ("f1", "weighted_f1")]:
        ev = MulticlassClassificationEvaluator(metricName=metric, labelCol="label", predictionCol="prediction")
        assert ours[col] == pytest.approx(ev.evaluate(df))


def test_per_class_skips_predicted_only_classes(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "x"), ("b", "x"), ("b", "b")], "truth string, prediction string")
    rows = {r["truth"]: r for r in evaluation.per_class(evaluation.confusion(df)).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"]["tp"] == 1 and rows["a"]["support"] == 2 and rows["a"]["predicted"] == 1
    assert rows["a"]["precision"] == 1.0 and rows["a"]["recall"] == 0.5


def test_limits_are_tuned_on_training_rows(spark, small_dir):
    """Every pair's F1 equals that of labelling each row; the limits in use give the scorer's own labels."""
    found = {(r["low"], r["high"]): r for r in labelled.label_limit_tuning(spark, small_dir).collect()}
    assert len(found) == 120 and sum(r["chosen"] for r in found.values()) == 1
    best = max(found, key=lambda pair: (round(found[pair]["train_f1"], 9), -pair[0], -pair[1]))
    assert found[best]["chosen"]
    scored = scoring.score_posts(labelled_rows(spark, small_dir), lexicon(spark, small_dir)).withColumn("split", features.split_column("tweet_id"))
    pairs = scored.select("split", F.col("airline_sentiment").alias("truth"), F.lower("label").alias("prediction"))
    for r in evaluation.summary(evaluation.confusion(pairs, group=["split"]), ["split"]).collect():
        assert abs(found[NEGATIVE_BELOW, NEUTRAL_BELOW][f"{r['split']}_f1"] - r["weighted_f1"]) < 1e-12
