"""The command-line runner finds every job and runs one."""

from __future__ import annotations

import os

from moodstream.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"happy_sentiment_breakdown", "publish_sentiment_stream", "train_compare_classifiers",
            "lexicon_metrics", "messages_dedup_counts"} <= names
    assert "training_split" not in names and len(names) >= 70


def test_runs_a_job_into_a_new_folder(spark, small_dir, tmp_path):
    out = os.path.join(tmp_path, "happy")
    assert main(["happy_sentiment_breakdown", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
