"""Word search over published messages, kept up to date as they arrive.

Every micro-batch adds its distinct texts to one table and their words to
another, in which the words are sorted, so that a search skips the files and row groups
without its keywords. A text that arrives again adds equal entries: searches
count these once, and only the text's number of records grows. A batch applied
again replaces its own entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.functions import text as tx
from moodstream.operators.ranking import top_k_per_group
from moodstream.sources.records import utf8
from moodstream.streaming import sinks

TEXTS = "text_key binary, text string, length int, records long"
WORDS = "word string, text_key binary, occurrences long, length int"

# How fast more occurrences of a word stop adding to the score, for a short text and by relative length.
SATURATION = 0.3
LENGTH_SATURATION = 0.9

# Up to this many keywords are looked up by a filter that reaches the scan.
MOST_FILTERED_WORDS = 1_000


def searchable_texts(messages: DataFrame) -> DataFrame:
    """Distinct message texts with a word: their key, words, number of words and number of records."""
    counted = messages.select(utf8("key").alias("text")).where("text is not null").groupBy("text").agg(F.count("*").alias("records"))
    return (counted.withColumn("words", tx.words("text")).withColumn("length", F.size("words")).where("length > 0")
            .withColumn("text_key", F.unhex(F.md5("text"))))


def text_words(texts: DataFrame) -> DataFrame:
    """One row per text and distinct word, sorted by word; a word in very many texts spreads over several files."""
    counts = (texts.select("text_key", "length", F.explode("words").alias("word")).groupBy("word", "text_key", "length")
              .agg(F.count("*").alias("occurrences")))
    return counts.select("word", "text_key", "occurrences", "length").repartitionByRange("word", "text_key").sortWithinPartitions("word")


def index_messages(messages: DataFrame, texts_out: str, words_out: str, checkpoint: str, trigger: dict | None = None,
                   keep_running: bool = False) -> None:
    """Add the texts of a stream of published messages to the search tables."""
    add = sinks.fan_out([(lambda t: t.select("text_key", "text", "length", "records"), texts_out), (text_words, words_out)])
    # With an empty first batch the tables can be searched before any message arrives.
    add(searchable_texts(messages.sparkSession.createDataFrame([], messages.schema)), 0)
    sinks.run(messages.writeStream.foreachBatch(lambda batch, batch_id: add(searchable_texts(batch), batch_id)), checkpoint, trigger,
              keep_running=keep_running)


def search(spark: SparkSession, texts_table: str, words_table: str, searches: DataFrame, id_col: str, hits: int = 10) -> DataFrame:
    """The best texts for the ``keywords`` of every row of ``searches``: its id, rank from 1, text, score and records.

    A text scores for each keyword that it holds, more for rare keywords, for
    repeated ones and in short texts (BM25). Equal scores rank by text.
    """
    texts, entries = sinks.read_batches(spark, texts_table, TEXTS), sinks.read_batches(spark, words_table, WORDS)
    asked = searches.select(id_col, F.explode(tx.clean_keywords("keywords")).alias("word"))
    keywords = asked.select("word").distinct()
    few = [r["word"] for r in keywords.limit(MOST_FILTERED_WORDS + 1).collect()]
    if len(few) <= MOST_FILTERED_WORDS:
        entries = entries.where(F.col("word").isin(few))
    entries = entries.join(keywords, "word", "left_semi").dropDuplicates(["word", "text_key"])
    number, mean_length = texts.select("text_key", "length").distinct().agg(F.count("*"), F.avg("length")).first()

    held, times = F.col("texts"), F.col("occurrences")
    rarity = F.log1p((number - held + 0.5) / (held + 0.5))
    weight = times / (times + SATURATION + LENGTH_SATURATION * F.col("length") / F.lit(mean_length))
    holding = entries.groupBy("word").agg(F.count("*").alias("texts"))
    gains = entries.join(holding, "word").select("word", "text_key", (rarity * weight).alias("gain"))
    scores = asked.join(gains, "word").groupBy(id_col, "text_key").agg(F.round(F.sum("gain"), 6).alias("score"))
    # Texts are fetched for the best scores only, ties included.
    place = F.rank().over(Window.partitionBy(id_col).orderBy(F.desc("score")))
    best = scores.withColumn("place", place).where(F.col("place") <= hits).drop("place")
    found = (texts.join(best.select("text_key"), "text_key", "left_semi").groupBy("text_key")
             .agg(F.any_value("text").alias("text"), F.sum("records").alias("records")))
    ranked = top_k_per_group(best.join(found, "text_key"), [id_col], hits, [F.desc("score"), F.asc("text")])
    return ranked.select(id_col, "rank", "text", "score", "records")
