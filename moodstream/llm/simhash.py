"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A document's fingerprint has a bit for each bit of a 64-bit shingle hash, set
where over half of the document's shingles set it. Fingerprints at most
``max_bits`` apart are linked. Links are found exactly: the 64 bits are cut
into segments; two fingerprints within ``max_bits`` must be within a small
distance in one segment, so the small Hamming ball around each segment value is
looked up in a table of segment values and the full distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.common import stored
from moodstream.llm.components import connected_components

HASH_SEED = 42
BLOCK = 1 << 15  # shingles whose bits are counted at once


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a whole text as a signed 64-bit number; 0 for a text without words."""
    # On bytes, lower() and split() touch only A-Z and the six ASCII white-space characters.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, shingles, BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                           for i in range(start, min(start + BLOCK, shingles))], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > shingles, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """(id, fingerprint) of every row; null text counts as empty."""
    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fingerprint"))


def segment_plan(count: int, max_bits: int) -> list[tuple[int, int, int]]:
    """(first bit, width, radius) of each segment to look up, cheapest for ``count`` fingerprints.

    With m segments and max_bits = m * a + b, fingerprints within ``max_bits``
    are within a in one of the first b + 1 segments or within a - 1 in one of
    the others. Fewer, wider segments mean more look-ups but fewer chance
    matches; every choice finds all links.
    """
    plans = []
    for m in range(2, 9):
        radius, rest = divmod(max_bits, m)
        edges = [64 * i // m for i in range(m + 1)]
        plan = [(lo, hi - lo, r) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
                if (r := radius if i <= rest else radius - 1) >= 0]
        cost = sum(len(ball(w, r)) / 2 * (1 + count / 2 ** w) for _, w, r in plan)
        plans.append((cost, plan))
    return min(plans)[1]


def ball(width: int, radius: int) -> list[int]:
    """Every mask of ``width`` bits with at most ``radius`` bits set."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs (a, b) of the distinct ``fingerprint`` values at most ``max_bits`` apart, some repeated."""
    looked_up, table = [], []
    for number, (first, width, radius) in enumerate(segment_plan(distinct.count(), max_bits)):
        value = F.shiftrightunsigned("fingerprint", first).bitwiseAND((1 << width) - 1)
        masks = F.array(*[F.lit(m).cast("long") for m in ball(width, radius)])
        # Of two differing values only the smaller one looks the other up.
        near = F.filter(F.transform(masks, lambda m: value.bitwiseXOR(m)), lambda v: v >= value)
        table.append(F.struct(F.lit(number).alias("segment"), value.alias("value")))
        looked_up.append(F.transform(near, lambda v: F.struct(F.lit(number).alias("segment"), v.alias("value"),
                                                              (v == value).alias("same"))))
    left = distinct.select(F.col("fingerprint").alias("a"), F.explode(F.concat(*looked_up)).alias("p")).select("a", "p.*")
    right = distinct.select(F.col("fingerprint").alias("b"), F.explode(F.array(*table)).alias("t")).select("b", "t.*")
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) & (~F.col("same") | (F.col("a") < F.col("b")))
    return left.join(right, ["segment", "value"]).where(near).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, fingerprint as 16 hex digits, component_id) of every row of ``docs``.

    component_id is the smallest id reachable over links, the row's own
    included. Repeated rows and ids give repeated result rows; null ids stay in
    the result but never name a component unless the whole component has none.
    Texts without words share fingerprint zero. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    placed = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_fingerprint = placed.join(named, "root").select("fingerprint", "component_id")
    return (marked.join(of_fingerprint, "fingerprint")
            .select("id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` whose id names their near-duplicate group, all columns kept.

    Of rows that repeat that id within a group, one with the smallest text digest stays.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    key = F.xxhash64(F.col(id_col), F.col(text_col)).alias("key")
    keyed = docs.select(key, row.alias("row"))
    # Rows with an id come before rows without.
    name = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), key)
    groups = near_duplicates(docs.select(name.alias("id"), F.col(text_col).alias("text")), "id", "text", shingle_words, max_bits)
    kept = groups.select(F.col("component_id.key").alias("key")).distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
