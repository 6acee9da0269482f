"""Near-duplicate groups against pairwise comparison of all fingerprints."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from moodstream.llm import simhash


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def brute_groups(rows):
    prints = [brute_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group)), key=str)


def test_groups_equal_pairwise_comparison(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    got = [tuple(r) for r in simhash.near_duplicates(odd_docs).collect()]
    assert sorted(got, key=str) == brute_groups(rows)


def test_whole_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = [tuple(r) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == brute_groups([(r.doc_id, r.text) for r in docs.collect()])


@pytest.mark.parametrize("count", [10, 60_000, 3_000_000, 10 ** 9])
def test_every_close_pair_is_found(spark, count, monkeypatch):
    """Whatever segments suit the table's size, the links are those of a pairwise comparison."""
    plan = simhash.segment_plan(count, 4)
    monkeypatch.setattr(simhash, "segment_plan", lambda *_: plan)
    rng = np.random.default_rng(1)
    base = rng.integers(-2 ** 63, 2 ** 63, 30)
    values = {int(b) for b in base}
    for b in base:
        for flips in (1, 2, 3, 4, 5, 6):
            v = np.uint64(b.astype(np.uint64))
            for bit in rng.choice(64, flips, replace=False):
                v ^= np.uint64(1 << int(bit))
            values.add(int(v.astype(np.int64)))
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    near = lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4
    assert {frozenset((r.a, r.b)) for r in links} == {frozenset((a, b)) for a in values for b in values if a < b and near(a, b)}


def test_one_of_each_group_stays(odd_docs):
    kept = simhash.keep_one_of_each(odd_docs)
    groups = simhash.near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.component_id for r in groups.where(F.col("component_id").isNotNull()).collect()}


def test_empty_table(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.keep_one_of_each(no_docs).count() == 0
