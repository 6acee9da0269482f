"""Weekly retraining and routing by a learned class."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodstream.operators import filters, models, refresh, scoring
from moodstream.plans import models as jobs
from moodstream.plans.common import lexicon
from moodstream.sources.tables import read_table


def test_weeks_start_on_monday_in_utc(spark):
    times = [dt.datetime(2026, 2, 1, 23, 59, 59, 999999), dt.datetime(2026, 2, 2), dt.datetime(1969, 12, 28, 12), dt.datetime(1969, 12, 29)]
    found = spark.createDataFrame([(t,) for t in times], "t timestamp").select(refresh.utc_week(F.col("t"))).collect()
    assert [r[0] for r in found] == [dt.date(2026, 1, 26), dt.date(2026, 2, 2), dt.date(1969, 12, 22), dt.date(1969, 12, 29)]


def test_weekly_refresh_keeps_models_and_resumes(spark, tmp_path, monkeypatch):
    # Made-up labelled texts over three weeks; the last week has a label that was never trained on.
    weeks = [dt.date(2026, 1, 5), dt.date(2026, 1, 12), dt.date(2026, 1, 19)]
    rows = [(f"id{w}-{i}", *(("awful rude", "negative"), ("great thanks", "positive"), ("awful late", "negative"))[i % 3], weeks[w])
            for w in range(3) for i in range(30 + w)]
    rows += [("new", "gate seat", "neutral", weeks[2])]
    tweets = spark.createDataFrame(rows, "tweet_id string, text string, airline_sentiment string, week date")
    trained = []
    tune_on = models.tune_on
    monkeypatch.setattr(models, "tune_on", lambda *args: trained.append(1) or tune_on(*args))
    refresh.refresh(tweets.where(F.col("week") < weeks[2]), str(tmp_path))
    reports = refresh.refresh(tweets, str(tmp_path)).orderBy("week").collect()
    assert len(trained) == 2  # the second run trained the new week's model only
    assert [(r["week"], r["train_rows"], r["test_rows"]) for r in reports] == [(weeks[1], 30, 31), (weeks[2], 61, 33)]
    assert reports[0]["accuracy"] == 1.0 and reports[0]["baseline_accuracy"] == pytest.approx(20 / 31, abs=0.04)
    assert reports[1]["accuracy"] == pytest.approx(32 / 33)
    model = refresh.load_model(spark, str(tmp_path), weeks[2])
    named = models.name_predictions(model, tweets.where(F.col("week") == weeks[2]).withColumnRenamed("airline_sentiment", "truth"))
    assert named.where("truth = prediction_name").count() == 32


def test_complaints_go_to_their_reason(spark, small_dir):
    routed = jobs.complaint_reason_routing(spark, small_dir)
    negative = scoring.label_only(filters.language_filter(read_table(spark, small_dir, "posts")), lexicon(spark, small_dir)).where("label = 'NEGATIVE'")
    got, want = routed.select("post_id", "received_at"), negative.select("post_id", "received_at")
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    reasons = {r["negativereason"] for r in read_table(spark, small_dir, "labelled_posts").select("negativereason").distinct().collect()}
    found = {r["reason"] for r in routed.select("reason").distinct().collect()}
    assert found <= reasons - {None}
    assert {f.split("reason=")[1].split("/")[0].replace("%20", " ") for f in routed.inputFiles()} == found
