"""Importance resampling against a plain count over all words."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import pytest
from pyspark.sql import functions as F

from moodstream.llm import resampling


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)]


def expected(docs, target, percent=10):
    held, wanted = [0] * 10_000, [0] * 10_000
    for counts, texts in ((held, [t for _, t in docs]), (wanted, target)):
        for bucket in (b for t in texts for b in words(t)):
            counts[bucket] += 1
    s, t = sum(held) + 10_000, sum(wanted) + 10_000
    gains = [math.floor(1000 * math.log((w + 1) * s / ((h + 1) * t))) for h, w in zip(held, wanted)]
    rows = []
    for i, text in docs:
        own = [gains[b] for b in words(text)]
        weight = sum(own) // len(own) if own else 0
        head = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((head + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = order[:len(order) * percent // 100]
    return rows, drawn


@pytest.mark.parametrize("percent", [10, 55, 100])
def test_equals_plain_count(spark, odd_docs, small_dir, percent):
    target = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    for docs in (odd_docs, spark.read.parquet(f"{small_dir}/documents.parquet")):
        got = resampling.importance_draw(docs, target, percent=percent)
        rows, drawn = expected([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()], percent)
        found = [(r.row.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()]
        assert sorted([f[:4] for f in found], key=str) == sorted(rows, key=str)
        ranked = sorted((f for f in found if f[4]), key=lambda f: f[4])
        assert [f[4] for f in ranked] == list(range(1, len(drawn) + 1)) and [f[:4] for f in ranked] == drawn


def test_bracket_widens_until_it_holds_the_cutoff(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SKETCH_ACCURACY", 2)
    monkeypatch.setattr(resampling, "BRACKET_MARGIN", 1e-6)
    scores = spark.range(5000).select((F.col("id") * F.col("id") % 997 - 400).alias("score"))
    ordered = sorted((r.score for r in scores.collect()), reverse=True)
    for drawn in (1, 2, 700, 2500, 4999, 5000):
        assert resampling.lowest_drawn(scores, 5000, drawn) == ordered[drawn - 1]


def test_empty_tables(no_docs, odd_docs):
    assert resampling.importance_draw(no_docs, no_docs).count() == 0
    assert resampling.importance_draw(odd_docs, no_docs).count() == odd_docs.count()
    assert resampling.importance_draw(odd_docs.limit(3), odd_docs, keep=["doc_id"]).where("rank is not null").count() == 0
