"""Repeated passages planted in made-up texts."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from moodstream.llm import repeated_passages


def test_planted_passages_are_found_despite_insertions(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: [word() for _ in range(n)]
    rows, expected = [], set()
    for i in range(0, 400, 2):
        passage = prose(60)
        rows += [(i, " ".join(prose(rng.randrange(200)) + passage + prose(50))), (i + 1, "\n".join(prose(rng.randrange(300)) + passage))]
        expected |= {i, i + 1}
    line = prose(12)
    rows += [(1000 + i, " ".join(prose(100) + line + prose(100))) for i in range(200)]
    found = {r.id for r in repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found <= expected and len(found) >= 0.97 * len(expected)


def test_phrases_that_recur_by_chance_are_no_passages(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(["the", "a", "sea", "runs", "to", "wide", "old"]) for _ in range(400))) for i in range(300)]
    assert repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


def test_passages_side_by_side_are_two(spark):
    """Two short passages that stand in different documents make no long one where they meet."""
    rng = random.Random(9)
    prose = lambda n: ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(n)]
    rows = []
    for i in range(0, 900, 3):
        one, two = prose(24), prose(24)
        parts = [prose(80) + one + two + prose(80), prose(90) + one + prose(70), prose(70) + two + prose(90)]
        rows += [(i + j, " ".join(parts[(i // 3 + j) % 3])) for j in range(3)]
    assert repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("common", [0.0, 1.0])
def test_equals_comparison_of_all_chunks(spark, small_dir, monkeypatch, common):
    """The words covered are those of chunks that another document holds too, however common digests are looked up."""
    monkeypatch.setattr(repeated_passages, "COMMON_SHARE", common)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    places = defaultdict(list)
    for r in docs.collect():
        for digest, first, words in zip(*repeated_passages.chunks_of(r.text)):
            places[digest].append((r.doc_id, int(first), int(words)))
    expected = {(i, w) for own in places.values() if len({i for i, _, _ in own}) > 1 for i, first, words in own for w in range(first, first + words)}
    got = repeated_passages.repeated_passages(docs, least_words=1).collect()
    covered = [(r.id, w) for r in got for w in range(r.first_word, r.first_word + r.words)]
    assert expected and len(covered) == len(set(covered)) and set(covered) == expected


def test_chunks_cover_the_text():
    text = " ".join(str(i * i) for i in range(3000))
    digests, first, words = repeated_passages.chunks_of(text)
    assert len(digests) == len(first) == len(words) and 2 < 3000 / len(words) < 6
    assert {w for f, n in zip(first, words) for w in range(f, f + n)} >= set(range(2950))
    assert first[0] == 0 and min(words) >= repeated_passages.CHUNK_WORDS
    assert repeated_passages.chunks_of(None)[0] == repeated_passages.chunks_of(" \n")[0] == []


def test_odd_rows(odd_docs, no_docs):
    found = {r.id for r in repeated_passages.repeated_passages(odd_docs).collect()}
    assert found == {6, 7, 8, 9}
    assert repeated_passages.repeated_passages(no_docs).count() == 0
