"""Packing: an exact round trip from pieces back to token ids."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from moodstream.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]


def check_round_trip(docs):
    full = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    ids = defaultdict(list)
    for r in docs.select("doc_id", "text").collect():
        ids[r.doc_id].append(np.array([*full.encode(r.text or "", add_special_tokens=False).ids, 1], dtype="<u4"))
    pieces = packing.pack_documents(docs, FOLDER).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == set(ids)
    for doc_id, texts in ids.items():
        assert sum(p.length for p in by_doc[doc_id]) == sum(map(len, texts))
        if len(texts) == 1:
            at = 0
            for p in sorted(by_doc[doc_id], key=lambda p: p.start):
                part = texts[0][p.start:p.start + p.length]
                assert p.start == at and p.ids_crc32 == zlib.crc32(part.tobytes()) and p.doc_tokens == len(texts[0])
                at += p.length
    padding, used = 0, 0
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        assert at <= 2048
        used += at
        padding += 0 if at & (at - 1) == 0 else 2048 - at
    return padding, used


def test_round_trip(odd_docs, spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    padding, used = check_round_trip(docs)
    assert padding <= 2048 and used > 100_000
    padding, _ = check_round_trip(odd_docs)
    assert padding <= 2048 * odd_docs.rdd.getNumPartitions()


def test_special_text_counts_as_its_token(spark):
    docs = spark.createDataFrame([(1, "a<|endoftext|>b"), (2, "'s  \n\n x\u0085y")], "doc_id long, text string")
    check_round_trip(docs)


def test_steps_hold_equally_many_tokens(spark, monkeypatch):
    rng = np.random.default_rng(3)
    packer = packing.Packer(packing.CONTEXT_SIZES, 0)
    monkeypatch.setattr(packing, "ROWS_PER_STEP", 4)
    for n in rng.integers(1, 3000, 400):
        packer.add(1, np.ones(n, dtype="<u4"))
    packer.finish()
    steps = defaultdict(int)
    for piece in packer.out:
        steps[piece[8]] += piece[2]
    assert sum(n != 4 * 2048 for n in steps.values()) <= 5


def test_empty_table(no_docs):
    assert packing.pack_documents(no_docs, FOLDER).count() == 0


def test_very_long_white_space(spark):
    # Made-up texts: two million spaces, line feeds and both, before and after words.
    texts = [" " * 2_000_000 + "a", "b" + "\n" * 2_000_000 + "c d", "e " + " \n" * 1_000_000]
    check_round_trip(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
