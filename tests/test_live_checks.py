"""Message search, drift of the deployed classifier, and the review of human labels."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from moodstream.operators import features, label_review
from moodstream.plans import models
from moodstream.plans.common import labelled_rows
from moodstream.sources.tables import TOPIC_RECORDS, read_table
from moodstream.streaming import search


def test_search_follows_messages_and_counts_resends_once(spark, tmp_path):
    landed, texts, words, progress = (f"{tmp_path}/{name}" for name in ("landed", "texts", "words", "progress"))
    asked = spark.createDataFrame([(1, [" Late ", "late", None, "gate 4"]), (2, ["crew", "late"]), (3, [])], "id long, keywords array<string>")

    def arrive(*keys):
        # Made-up messages.
        rows = spark.createDataFrame([(k,) for k in keys], "text string").withColumn("key", F.col("text").cast("binary"))
        for field in TOPIC_RECORDS:
            if field.name != "key":
                rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
        rows.select(TOPIC_RECORDS.names).write.mode("append").parquet(landed)
        search.index_messages(spark.readStream.schema(TOPIC_RECORDS).parquet(landed), texts, words, progress)
        found = search.search(spark, texts, words, asked, "id").collect()
        return {(r["id"], r["rank"]): (r["text"], r["score"], r["records"]) for r in found}

    first = arrive("late again", "Late crew", "kind crew", None, "!!", "late again")
    rarity = math.log(1 + 1.5 / 2.5)  # two of three texts hold each keyword
    assert first[1, 1] == ("Late crew", round(rarity / 2.2, 6), 1) and first[1, 2] == ("late again", round(rarity / 2.2, 6), 2)
    assert first[2, 1] == ("Late crew", round(2 * rarity / 2.2, 6), 1) and len(first) == 5
    resent = arrive("late again", "Late crew")
    assert {k: v[:2] for k, v in resent.items()} == {k: v[:2] for k, v in first.items()}
    assert resent[1, 1][2] == 2 and resent[1, 2][2] == 3
    assert arrive("late late late")[1, 1][0] == "late late late"


def test_class_drift_counts_every_post_and_unknown_words(spark, small_dir):
    rows = models.class_drift_daily(spark, small_dir).collect()
    train = features.remove_stop_words(labelled_rows(spark, small_dir).where(features.split_column("tweet_id") == "train"))
    known = {w for r in train.select("without_stopwords").collect() for w in r[0]}
    english = read_table(spark, small_dir, "posts").where("lang = 'en' and text is not null")
    by_day = {}
    for r in features.remove_stop_words(english.withColumn("day", F.expr("cast(created_at as date)"))).select("day", "without_stopwords").collect():
        posts, words = by_day.setdefault(r["day"], [[], []])
        posts.append(1)
        words += [w for w in r["without_stopwords"] if w]
    assert {r["day"] for r in rows} == set(by_day) and len(rows) == 3 * len(by_day)
    for r in rows:
        posts, words = by_day[r["day"]]
        assert r["posts"] == len(posts) and r["unseen_share"] == pytest.approx(sum(w not in known for w in words) / len(words))
    for day in by_day:
        own = [r for r in rows if r["day"] == day]
        assert sum(r["predicted"] for r in own) == own[0]["posts"] == pytest.approx(sum(r["expected"] for r in own))
    assert len({(r["class"], round(r["expected"] / r["posts"], 9)) for r in rows}) == 3


def test_wrong_labels_are_suspected(spark):
    # Made-up tweets; every fifteenth has the wrong label, and one label occurs only once.
    texts = {"negative": "awful rude delay", "positive": "great kind thanks"}
    rows = [(str(i), texts[("negative", "positive")[i % 2]] + f" w{i % 7}", ("negative", "positive")[(i + (i % 15 == 0)) % 2]) for i in range(240)]
    rows.append(("once", "gate seat", "neutral"))
    found = {r["tweet_id"]: r for r in label_review.suspect_labels(spark.createDataFrame(rows, "tweet_id string, text string, label string")).collect()}
    assert len(found) == 241 and found["once"]["p_label"] == 0
    wrong = {str(i) for i in range(0, 240, 15)}
    suspects = {k for k, r in found.items() if r["suspect"]}
    assert len(wrong & suspects) >= 14
    # The mean of a label that no model could judge is 0, so it is suggested where nothing else is likely enough.
    assert {found[k]["suggested"] for k in suspects - wrong - {"once"}} <= {"neutral"}
    means = {}
    for r in found.values():
        means.setdefault(r["label"], []).append(r["p_label"])
    for r in found.values():
        if r["suggested"] is None:
            assert r["p_suggested"] is None and not r["suspect"]
        else:
            own = means[r["suggested"]]
            assert r["p_suggested"] >= sum(own) / len(own) - 1e-12
            assert r["suggested"] != r["label"] or r["p_suggested"] == r["p_label"]
