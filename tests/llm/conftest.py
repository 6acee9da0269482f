"""Rows that the corpus operators must survive. All texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int, id int, url string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls everywhere, empty and very long texts, repeated rows and ids, and extra columns with clashing names."""
    rng = random.Random(5)
    words = ["amber", "Birch", "cedar", "dune", "Élan", "fjord", "glade", "HEATH", "inlet", "knoll"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    long_text, shared = prose(30_000), prose(200)
    texts = [None, "", " \t\n", "one", "two words", long_text, shared, shared, shared + " tail", shared.upper(), "\u00a0x\u2003y",
             *[prose(rng.randrange(5, 300)) for _ in range(60)]]
    rows = [(i, t, "en", f"s{i % 4}" if i % 5 else None, len(t) if t else None, "r", 1, None, "u") for i, t in enumerate(texts)]
    rows += [rows[7], rows[7], (None, shared, None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
