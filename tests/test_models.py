"""Classifiers: one named prediction per test row, better than the majority
class on separable text, and repeatable under the seed."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from moodstream.operators import models, sentence_model

# Made-up labelled tweets for the test: three classes with distinct words.
WORDS = {"positive": ["great", "love", "thanks", "awesome"], "negative": ["awful", "worst", "delayed", "rude"],
         "neutral": ["flight", "gate", "noon", "seat"]}


def _rows(n=240, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        label = ["negative", "negative", "positive", "neutral"][i % 4]
        text = " ".join(rng.choice(WORDS[label]) for _ in range(4)) + " " + rng.choice(["ok", "the", "a", "!"])
        out.append((f"id{i:05d}", text, label))
    return out


@pytest.fixture(scope="module")
def split(spark):
    df = spark.createDataFrame(_rows(), "tweet_id string, text string, airline_sentiment string")
    df = df.withColumn("fold", models.fold_column("tweet_id"))
    train = df.where(F.col("fold").isNotNull() & (F.crc32("tweet_id") % 5 != 0)).persist()
    test = df.where(F.crc32("tweet_id") % 5 == 0)
    return train, test


@pytest.mark.parametrize("name", ["logistic_regression", "random_forest", "tree_regression"])
def test_tuned_model_predicts_every_test_row(spark, split, name):
    train, test = split
    tuned = models.tune(name, train, 3)
    out = models.predicted_names(tuned, test).select("airline_sentiment", "prediction_name").collect()
    assert len(out) == test.count()
    assert {r["prediction_name"] for r in out} <= {"negative", "positive", "neutral"}
    accuracy = sum(r["prediction_name"] == r["airline_sentiment"] for r in out) / len(out)
    majority = max(sum(r["airline_sentiment"] == c for r in out) for c in WORDS) / len(out)
    assert accuracy > majority
    assert len(tuned.cv_model.avgMetrics) == 6


@pytest.mark.parametrize("name", ["logistic_regression", "random_forest"])
def test_texts_are_split_into_words_once_for_all_fits(split, name, monkeypatch):
    calls, transform = [], Tokenizer._transform
    monkeypatch.setattr(Tokenizer, "_transform", lambda self, df: calls.append(1) or transform(self, df))
    tuned = models.tune(name, split[0], 3)
    assert len(calls) == 1
    assert [type(s).__name__ for s in tuned.best.stages[:3]] == ["Tokenizer", "StopWordsRemover", "HashingTF"]


def test_forest_is_repeatable(spark, split):
    train, test = split
    a = models.predicted_names(models.tune("random_forest", train, 3), test).select("tweet_id", "prediction_name")
    b = models.predicted_names(models.tune("random_forest", train, 3), test).select("tweet_id", "prediction_name")
    assert a.exceptAll(b).count() == 0


def test_training_partitions_stop_growing_with_the_rows(spark):
    rows = spark.range(10)
    partitions = [models.sized(rows, n).rdd.getNumPartitions() for n in (10, 60_000, 10**7, 10**9)]
    assert partitions[:2] == [1, 2]
    assert partitions[2] == partitions[3] <= spark.sparkContext.defaultParallelism


def test_grid_scores_flag_one_choice(spark, split):
    train, _ = split
    rows = models.grid_scores(models.tune("logistic_regression", train, 3))
    assert len(rows) == 6 and sum(r["chosen"] for r in rows) == 1
    assert {(r["num_features"], r["reg_param"]) for r in rows} == {(w, p) for w in (10, 100, 1000) for p in (0.1, 0.01)}


def test_rounded_regressor_stays_in_label_range(spark, split):
    train, test = split
    tuned = models.tune("tree_regression", train, 3)
    preds = [r["prediction"] for r in tuned.best.transform(test).select("prediction").collect()]
    assert all(p in (0.0, 1.0, 2.0) for p in preds)


def test_boosted_trees_predict_label_indexes(spark, split):
    train, test = split
    pipeline, grid, _ = models.build("gbt_regression", 3)
    assert len(grid) == 12
    smallest = min(grid, key=lambda point: sum(point.values()))
    rows = pipeline.fit(train, smallest).transform(test).select("prediction", "label").collect()
    assert {r["prediction"] for r in rows} <= {0.0, 1.0, 2.0}
    assert sum(r["prediction"] == r["label"] for r in rows) / len(rows) > 0.6


def test_sentence_model_scores_posts(spark):
    levels = sentence_model.LEVELS
    # Made-up labelled sentences for the test.
    rows = [(i, f"{['awful worst', 'bad late', 'flight gate', 'good nice', 'great love'][i % 5]} x{i % 3}.",
             levels[i % 5]) for i in range(200)]
    sentences = spark.createDataFrame(rows, "sentence_id long, text string, sentiment string")
    model = sentence_model.train(sentence_model.labelled(sentences))
    posts = spark.createDataFrame([(1, "great love. great love!"), (2, None), (3, "awful worst."), (4, "great love.")],
                                  "post_id long, text string")
    out = {r["post_id"]: r for r in sentence_model.score_posts(model, posts).collect()}
    assert out[2]["weighted"] == -1.0 and out[2]["label"] == "NOT_UNDERSTOOD"
    assert out[1]["weighted"] >= 3.0 and out[3]["weighted"] < 1.5
    assert out[1]["weighted"] == out[4]["weighted"]
