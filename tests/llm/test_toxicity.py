"""Toxicity scores on held-out texts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from moodstream.llm import toxicity


def test_held_out_quality(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, labels).where("held_out").select("row.doc_id", "score", "predicted").join(labels, "doc_id").collect()
    toxic, clean = [r for r in scored if r.toxic == 1], [r for r in scored if r.toxic == 0]
    assert sum(r.predicted for r in toxic) >= 0.9 * len(toxic) and sum(r.predicted for r in clean) <= 0.02 * len(clean)
    assert all(0 <= r.score <= 1 for r in scored)


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, None if i == 9 else i % 3 // 2, "x") for i in range(80)], "doc_id long, toxic int, text string")
    scored = toxicity.score_toxicity(odd_docs, labels)
    assert scored.count() == odd_docs.count() and scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert toxicity.without_toxic(odd_docs, labels.limit(0)).count() == odd_docs.count()
    assert toxicity.without_toxic(no_docs, labels).columns == odd_docs.columns
    assert toxicity.score_toxicity(no_docs, labels).count() == 0


def test_obfuscated_and_addressed_insults_count():
    plain = toxicity.text_features("you are an idiot", toxicity.INSULTS, frozenset(), frozenset({"idio"}))
    hidden = toxicity.text_features("you are an 1d1ot", toxicity.INSULTS, frozenset(), frozenset({"idio"}))
    assert plain[0] > 0 and plain[4] > 0 and hidden[0] == 0 and hidden[8] > 0
    assert toxicity.text_features(None, toxicity.INSULTS, frozenset(), frozenset()) == [0.0] * 10


def test_addressed_insults_count_to_the_end_of_long_texts():
    short, long = (toxicity.text_features("you idiot " * n, toxicity.INSULTS, frozenset(), frozenset({"idio"})) for n in (100, 30_000))
    assert long[4] == short[4] == 0.5
