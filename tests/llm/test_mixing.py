"""Source mixing: targets, words taken, and order by the curriculum."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodstream.llm import mixing


def expected_targets(sizes, share=1.5):
    """Share out by weight; fix what exceeds twice its size; share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        free -= over
    return target


def check_plan(docs):
    rows = mixing.mixing_plan(docs).select("row.doc_id", "row.text", "row.source", "size", "source_size", "target", "taken").collect()
    assert len(rows) == docs.count()
    sizes = {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.taken <= 2 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    targets = expected_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in rows if r.source == source]
        assert all(r.source_size == size and r.target == pytest.approx(targets[source]) for r in own)
        assert abs(sum(r.taken for r in own) - targets[source]) <= max(r.size for r in own)


def test_targets_and_words_taken(odd_docs, spark, small_dir):
    check_plan(odd_docs)
    check_plan(spark.read.parquet(f"{small_dir}/documents.parquet"))


def test_position_inverts_the_running_integral(spark):
    schedule = ((0.0, 1.0), (0.3, 4.0), (0.6, 0.0), (1.0, 0.0), (1.0, 2.0))
    schedule = schedule[:4]
    area = lambda t: sum((min(t, b) - a) * (u + (u + (v - u) * (min(t, b) - a) / (b - a))) / 2
                         for (a, u), (b, v) in zip(schedule, schedule[1:]) if t > a)
    got = spark.range(100).select((F.col("id") / 100).alias("share")).select(
        "share", mixing.training_position(mixing.schedule_column(schedule), F.col("share")).alias("t")).collect()
    for r in got:
        assert area(r.t) / area(1.0) == pytest.approx(r.share, abs=1e-9)


def test_documents_follow_the_curriculum(odd_docs, spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    mixed = mixing.mixed_documents(docs).collect()
    assert mixing.mixed_documents(docs).columns == docs.columns
    plan = mixing.mixing_plan(docs)
    assert sum(len((r.text or "").encode().split()) for r in mixed) == plan.agg(F.sum("taken")).first()[0]
    # Every document used arrives whole, at most twice.
    given = set(map(tuple, docs.collect()))
    assert all(tuple(r) in given for r in mixed) and max(Counter(map(tuple, mixed)).values()) <= 2
    # The heaviest source fades: more of it in the first half than in the second.
    heavy = [r.source == "src0" for r in mixed]
    assert sum(heavy[:len(heavy) // 2]) > sum(heavy[len(heavy) // 2:])
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mixed_documents(odd_docs).count() > 0


def test_empty_table(no_docs):
    assert mixing.mixing_plan(no_docs).count() == 0 and mixing.mixed_documents(no_docs).count() == 0
