"""Shards: every row once, near equal sizes, slots without gaps, few equal texts apart."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodstream.llm import sharding


def check(docs, shards=16):
    rows = sharding.balanced_shards(docs, shards=shards).collect()
    assert Counter(tuple(r.row) for r in rows) == Counter(map(tuple, docs.collect()))
    sizes, slots, texts = Counter(), defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.size == len((r.row.text or "").encode()) + 1 and 0 <= r.shard < shards
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        texts[r.row.text].append(r)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    fair = sum(sizes.values()) / shards
    allowed = 0.02 * fair + max(r.size for r in rows)
    assert all(abs(sizes[shard] - fair) <= allowed for shard in range(shards))
    for own in texts.values():
        if sum(r.size for r in own) <= 0.02 * fair:
            assert len({r.shard for r in own}) == 1
    return {(r.row.doc_id, r.row.text): (r.shard, r.slot) for r in rows}


def test_shards_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert check(docs) == check(docs.repartition(7))
    check(docs, shards=3)


def test_a_third_of_all_rows_has_one_text(spark):
    # Made-up documents: every third is a copy of one text, others share texts in pairs.
    text = F.when(F.col("id") % 3 == 0, F.lit("the same words " * 9)).otherwise(F.repeat(F.md5((F.col("id") % 3000).cast("string")), (F.col("id") % 7).cast("int")))
    check(spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text")))


@pytest.mark.parametrize("ranges", [1, 500])
def test_odd_rows(odd_docs, no_docs, monkeypatch, ranges):
    monkeypatch.setattr(sharding, "LEAST_RANGES_PER_SHARD", ranges)
    check(odd_docs)
    check(odd_docs.where("text is null or length(text) < 9"), shards=2)
    assert sharding.balanced_shards(no_docs).count() == 0


def test_ranges_by_binary_search(spark):
    bounds = [(-9, 4), (-9, 7), (0, sharding.FIRST_ID), (3, 1), (3, 3)]
    keys = [(t, i) for t in range(-10, 5) for i in range(9)]
    got = spark.createDataFrame(keys, "text_key long, id_key long").select("*", sharding.range_of(bounds).alias("range")).collect()
    assert all(r.range == sum(b <= (r.text_key, r.id_key) for b in bounds) for r in got)
