"""The language model: base score against a plain sum, probabilities that sum to one, held-out quality."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodstream.llm import pitman_yor


def plain_scores(rows):
    tokens = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2
    counts = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    return [(i, held(i), len(tokens(t)), sum(w in counts for w in tokens(t)), total,
             sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(t))) for i, t in rows]


@pytest.mark.parametrize("common", [1 << 17, 50])
def test_base_score_equals_plain_sum(odd_docs, common, monkeypatch):
    monkeypatch.setattr(pitman_yor, "COMMON_PAIRS", common)
    rows = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    got = sorted(pitman_yor.score_texts(odd_docs).collect(), key=lambda r: (str(r.id), r.n_tokens))
    expected = sorted(plain_scores(rows), key=lambda r: (str(r[0]), r[2]))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert tuple(g)[:5] == e[:5] and g.base_score == pytest.approx(e[5], rel=1e-6) and g.score < 0


def test_held_out_texts_score_above_word_frequencies(spark, small_dir):
    rows = pitman_yor.score_texts(spark.read.parquet(f"{small_dir}/documents.parquet")).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_probabilities_sum_to_one(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("text", F.lit(False).alias("held_out"))
    model = pitman_yor.learn(pitman_yor.count_pairs(docs).persist(), 1, 2)
    shared = model.words.agg(F.sum("shared")).first()[0] + model.unseen
    own = model.pairs.groupBy("context").agg(F.sum("own").alias("own"))
    rows = model.contexts.join(own, "context").collect()
    assert len(rows) > 100
    for r in rows:
        assert r["own"] / (pitman_yor.STRENGTH + r["customers"]) + r["new_table"] * shared == pytest.approx(1, abs=1e-6)


def test_fluent_text_scores_above_its_words_shuffled(spark):
    # Made-up words that all end alike, so that only whole words tell what follows.
    words = [f"{a}{b}o" for a in "bdfgk" for b in "aeiu"]
    shuffled = words[::2] + words[1::2][::-1]
    docs = [(i, " ".join(words[i % 20:] + words[:i % 20])) for i in range(200)]
    held = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    docs += [(held[0], " ".join(words)), (held[1], " ".join(shuffled))]
    scores = {r.id: r.score for r in pitman_yor.score_texts(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert scores[held[0]] > scores[held[1]] + 10


def test_seating_follows_the_restaurant_process():
    rng = np.random.default_rng(0)
    got = pitman_yor.seat(np.full(4000, 60), np.full(4000, 0.8), np.full(4000, 0.5), rng)
    plain = []
    for _ in range(4000):
        tables = 1
        for seated in range(1, 60):
            tables += rng.random() < 0.8 / (0.8 + seated - 0.5 * tables)
        plain.append(tables)
    assert got.mean() == pytest.approx(np.mean(plain), rel=0.05)


def test_empty_table(no_docs):
    assert pitman_yor.score_texts(no_docs).count() == 0
