"""Find passages that repeat across documents by content-defined chunking.

A gear hash rolls over the text and sets a cut after each word at which it falls
below a limit. The hash sees only the last 16 bytes, so the same passage is cut
alike wherever it stands, and insertions shift nothing. From every cut a chunk
reaches to the first cut that gives it enough words to be no chance match, so
chunks overlap. Chunks with equal digests in several documents are repeated;
runs of them make up passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodstream.llm.common import stored

GEAR = np.random.default_rng(97).integers(0, 2 ** 32, 256, dtype=np.uint32)
WORDS_PER_CUT = 4
# Fewer words in a row recur by chance in a large corpus.
CHUNK_WORDS = 16
# Digests that make up at least this share of all chunks, so at most 5,000 of them, are looked up in every task.
COMMON_SHARE = 1 / 5_000
# The words before the first and after the last cut of a passage are lost; this many are left of one with over 50.
LEAST_WORDS = 25


def cuts(text: bytes, spaces: np.ndarray) -> np.ndarray:
    """Those of the text's ``spaces`` (positions) at which it is cut."""
    # Each byte's gear value is shifted by two bits for every later byte; doubling adds 1, 2, 4 and 8 earlier bytes.
    rolled = GEAR[np.frombuffer(text, dtype=np.uint8)]
    for reach in (1, 2, 4, 8):
        earlier = rolled[:-reach] << np.uint32(2 * reach)
        rolled = rolled.copy()
        rolled[reach:] += earlier
    return spaces[rolled[spaces] < 2 ** 32 // WORDS_PER_CUT]


def chunks_of(text: str | None) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Digest, first word and number of words of every chunk of a whole text, in order; white space and case A-Z don't count."""
    plain = b" ".join((text or "").encode().lower().split())
    spaces = np.flatnonzero(np.frombuffer(plain, dtype=np.uint8) == ord(" "))
    if len(spaces) + 1 < CHUNK_WORDS:
        return [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = np.concatenate([[0], cuts(plain, spaces) + 1, [len(plain) + 1]])
    word = np.searchsorted(spaces, edges)
    last = np.searchsorted(word, word + CHUNK_WORDS)
    last = last[last < len(edges)]
    first = np.arange(len(last))
    digests = [xxhash.xxh64_intdigest(plain[a:b]) - 2 ** 63 for a, b in zip(edges[first].tolist(), (edges[last] - 1).tolist())]
    return digests, word[first], word[last] - word[first]


def document_chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, digest, first_word, words) for every chunk of every row with an id."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                digests, first, words = zip(*[chunks_of(t.as_py()) for t in rows.column(1)])
                owner = np.repeat(np.arange(rows.num_rows), [len(d) for d in digests])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(owner)), pa.array(chain.from_iterable(digests), pa.int64()),
                     pa.array(np.concatenate(first), pa.int32()), pa.array(np.concatenate(words), pa.int32())],
                    ["id", "digest", "first_word", "words"])

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col)).where(F.col(id_col).isNotNull())
            .mapInArrow(chunks, "id long, digest long, first_word int, words int"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """(id, first_word, words, first_id): each stretch of a document covered by chunks that stand in other documents too.

    Stretches under ``least_words`` words are left out; a passage of over 50
    words that repeats keeps more than that of itself between its outer cuts.
    Chunks that only touch are one stretch if they also follow each other in
    another document; passages from different documents side by side are two.
    first_id is the smallest id among the documents that hold its chunks. Null
    ids and texts have no passages; a row repeated with its id isn't another
    document.
    """
    chunks = stored(document_chunks(docs, id_col, text_col), "chunks")
    place = F.struct("id", "first_word")
    shared = (chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("uses"))
              .where("first.id < last.id"))
    common = F.col("uses") >= max(chunks.count() * COMMON_SHARE, 1.0)
    shared = stored(shared.withColumn("common", common).drop("uses"), "shared-chunks")
    # Chunks with a common digest find it where they are; the rest are joined by shuffle.
    looked_up = chunks.join(F.broadcast(shared.where("common")), "digest", "left")
    places = ["id", "first_word", "words", "first", "last"]
    found = looked_up.where("common").select(places).unionByName(
        looked_up.where("common is null").select("id", "digest", "first_word", "words").join(shared.where("not common"), "digest").select(places))
    other = F.when(F.col("first.id") == F.col("id"), F.col("last")).otherwise(F.col("first"))
    found = (found.withColumn("other", other).groupBy("id", "first_word", "words")
             .agg(F.min("first.id").alias("first_id"), F.min("other").alias("other")))

    in_order = Window.partitionBy("id").orderBy("first_word", "words")
    end = F.col("first_word") + F.col("words")
    reached = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    shift = F.struct(F.col("other.id"), F.col("first_word") - F.col("other.first_word"))
    follows = (F.col("first_word") < reached) | ((F.col("first_word") == reached) & (shift == F.lag(shift).over(in_order)))
    return (found.withColumn("starts", (~F.coalesce(follows, F.lit(False))).cast("int")).withColumn("run", F.sum("starts").over(in_order))
            .groupBy("id", "run").agg(F.min("first_word").alias("first_word"), (F.max(end) - F.min("first_word")).alias("words"),
                                      F.min("first_id").alias("first_id"))
            .where(F.col("words") >= least_words).select("id", "first_word", "words", "first_id"))
