"""Stream jobs: scoring and publishing posts, landing a raw topic, dashboards.

Each function takes a streaming DataFrame (or a session and table folder),
output folders and a checkpoint folder, and runs the query. Publishing jobs
are stateless appends: filter, score and project, one shuffle-free stage per
micro-batch unless the lexicon is too large to inline. Dashboard jobs hold their
aggregates as streaming state and write the full result anew each batch.

With ``keep_running`` a job goes on with whatever arrives until it is stopped.
Started again with the same checkpoint it goes on where it stopped.
"""

from __future__ import annotations

import bz2
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.labels import NEGATIVE
from moodstream.operators import filters, scoring
from moodstream.operators.scoring import Lexicon
from moodstream.operators.tracks import match_tracks
from moodstream.sources.records import decode_messages, decode_post_payload
from moodstream.streaming import sinks, versions


def scored_messages(posts_stream: DataFrame, lexicon: Lexicon, keywords: list[str] | None = None,
                    lang: str = filters.DEFAULT_LANG, keep: list[str] | None = None) -> DataFrame:
    """English posts with a keyword, as messages: key = text, value = label."""
    kept = filters.keyword_filter(filters.language_filter(posts_stream, lang), keywords)
    labelled = scoring.label_only(kept, lexicon)
    return labelled.select(*(keep or []), F.col("text").alias("key"), F.col("label").alias("value"))


def publish_to_folder(messages: DataFrame, output: str, checkpoint: str,
                      trigger: dict | None = None, keep_running: bool = False) -> None:
    """Append messages to a Parquet folder; exactly-once with the checkpoint."""
    sinks.run(messages.writeStream.format("parquet").option("path", output).outputMode("append"),
              checkpoint, trigger, keep_running=keep_running)


def publish_to_topic(messages: DataFrame, topic: str, bootstrap_servers: str, checkpoint: str,
                     trigger: dict | None = None, keep_running: bool = False) -> None:
    """Publish messages to a topic with Spark's Kafka sink (at-least-once)."""
    writer = (messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
              .writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic))
    sinks.run(writer, checkpoint, trigger, keep_running=keep_running)


def _packed_lines(rows: DataFrame) -> DataFrame:
    """The rows as tab-separated lines, in compressed blocks of many lines."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = zip(*(column.to_pylist() for column in batch.columns))
            lines = "".join("\t".join(map(str, row)) + "\n" for row in values)
            yield pa.RecordBatch.from_pydict({"lines": [bz2.compress(lines.encode())]})

    texts = rows.select(*[F.make_valid_utf8(F.col(c).cast("string")).alias(c) for c in rows.columns])
    return texts.mapInArrow(pack, "lines binary")


def print_batches(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Print every row of each micro-batch to the console and keep a copy of what was scored."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            print(f"Batch {batch_id}: {', '.join(batch.columns)}")
            # One partition at a time is held here, and its rows travel compressed.
            for block in _packed_lines(batch).toLocalIterator():
                print(bz2.decompress(block["lines"]).decode(), end="")
            sinks.write_batch(batch, output, batch_id)
        finally:
            batch.unpersist()

    sinks.run(messages.writeStream.foreachBatch(handle), checkpoint, trigger)


def publish_posts(posts_stream: DataFrame, lexicon: Lexicon, publish: sinks.BatchWriter, checkpoint: str,
                  trigger: dict | None = None, keep_running: bool = False, topic: str | None = None) -> None:
    """Score each micro-batch and publish its (key, value) messages, with their ``topic`` if one is given."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = scored_messages(batch, lexicon)
        publish(messages if topic is None else messages.withColumn("topic", F.lit(topic)), batch_id)

    sinks.run(posts_stream.writeStream.foreachBatch(handle), checkpoint, trigger, keep_running=keep_running)


def publish_with_audit(posts_stream: DataFrame, lexicon: Lexicon, messages_out: str, audit_out: str,
                       checkpoint: str, trigger: dict | None = None, keep_running: bool = False) -> None:
    """Score each micro-batch once; write the messages and an audit table."""
    scored = scored_messages(posts_stream, lexicon, keep=["post_id", "received_at"])
    handle = sinks.fan_out([
        (lambda b: b.select("key", "value"), messages_out),
        (lambda b: b.select("post_id", "received_at", "key", "value"), audit_out),
    ])
    sinks.run(scored.writeStream.foreachBatch(handle), checkpoint, trigger, keep_running=keep_running)


def land_post_feed(records: DataFrame, posts_out: str, quarantine_out: str, checkpoint: str,
                   trigger: dict | None = None, keep_running: bool = False) -> None:
    """Validate raw post records; typed posts to one table, invalid records with
    a reason to a quarantine table; each record lands once across restarts."""
    decoded = decode_post_payload(records)
    handle = sinks.fan_out([
        (lambda b: b.where(F.col("reason").isNull()).select(
            "topic", "partition", "offset", "post_id", "created_at",
            F.col("timestamp").alias("received_at"), "user_id", "lang", "text"), posts_out),
        (lambda b: b.where(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "value", "reason"), quarantine_out),
    ])
    sinks.run(decoded.writeStream.foreachBatch(handle), checkpoint, trigger, keep_running=keep_running)


def _malformed(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("is_object")).select("topic", "partition", "offset", "value")


def publish_feed(records: DataFrame, lexicon: Lexicon, messages_out: str, quarantine_out: str,
                 checkpoint: str, trigger: dict | None = None, keywords: list[str] | None = None,
                 keep_running: bool = False) -> None:
    """Decode raw post records, quarantine those that are not JSON objects, and
    publish messages for English posts with a keyword, keeping their position."""
    decoded = decode_post_payload(records)

    def messages_of(batch: DataFrame) -> DataFrame:
        kept = filters.keyword_filter(filters.language_filter(batch.where(F.col("is_object"))), keywords)
        return scoring.label_only(kept, lexicon).select(
            "topic", "partition", "offset", F.col("text").alias("key"), F.col("label").alias("value"))

    # Both outputs come from the decoded batch, which is computed once.
    handle = sinks.fan_out([(messages_of, messages_out), (_malformed, quarantine_out)])
    sinks.run(decoded.writeStream.foreachBatch(handle), checkpoint, trigger, keep_running=keep_running)


# A published message with its track, its topic and the position of the record it came from.
TRACK_MESSAGE = ("track_id long, topic string, source_topic string, source_partition int, source_offset long, "
                 "key string, value string")


def track_messages(decoded: DataFrame, tracks: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One message per (track, matching record): text and label for the track's topic. Each record is scored once."""
    records = decoded.where(F.col("is_object")).select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), "lang", "text")
    return match_tracks(scoring.label_only(records, lexicon), tracks).select(
        "track_id", "topic", "source_topic", "source_partition", "source_offset",
        F.col("text").alias("key"), F.col("label").alias("value"))


def publish_tracks(records: DataFrame, tracks: DataFrame, lexicon: Lexicon, publish: sinks.BatchWriter, audit_out: str,
                   quarantine_out: str, checkpoint: str, trigger: dict | None = None, keep_running: bool = False) -> None:
    """Publish raw post records as sentiment messages on the topic of every track they match.

    Each micro-batch is decoded and scored once and written to the audit table;
    what is published is read back from there, so both hold the same messages.
    Records that are not JSON objects are quarantined with their position.
    """
    decoded = decode_post_payload(records)
    land = sinks.fan_out([(lambda b: track_messages(b, tracks, lexicon), audit_out), (_malformed, quarantine_out)])

    def handle(batch: DataFrame, batch_id: int) -> None:
        land(batch, batch_id)
        landed = sinks.batch_folder(batch, audit_out, batch_id)
        publish(batch.sparkSession.read.schema(TRACK_MESSAGE).parquet(landed), batch_id)

    sinks.run(decoded.writeStream.foreachBatch(handle), checkpoint, trigger, keep_running=keep_running)


def compare_lexicons(posts_stream: DataFrame, old: Lexicon, new: Lexicon, counts_out: str, changed_out: str, checkpoint: str,
                     trigger: dict | None = None, keep_running: bool = False) -> None:
    """Label English posts with two lexicons: each batch's posts per pair of labels, and every post whose label changes."""

    def label_both(batch: DataFrame) -> DataFrame:
        return scoring.label_only(scoring.label_only(batch, old, out="old_label"), new, out="new_label")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_both(label_both(batch), batch_id)

    write_both = sinks.fan_out([
        (lambda b: b.groupBy("old_label", "new_label").agg(F.count("*").alias("posts")), counts_out),
        (lambda b: b.where(F.col("old_label") != F.col("new_label")), changed_out),
    ])
    english = filters.language_filter(posts_stream).select("post_id", "received_at", "text")
    sinks.run(english.writeStream.foreachBatch(handle), checkpoint, trigger, keep_running=keep_running)


def distinct_rows(posts_stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                  watermark: str | None = None) -> None:
    """Drop redelivered records (equal in every column); each distinct row is
    written once.

    The state holds a row's arrival time and a 16-byte digest instead of the row,
    on the executors' disks rather than in their memory. Without a watermark
    every digest stays, which keeps the result exact; with one on
    ``received_at`` old digests are dropped.
    """
    src = posts_stream.withWatermark("received_at", watermark) if watermark else posts_stream
    # As text, all columns keep their full precision, and a null differs from any value.
    values = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in posts_stream.columns]))
    dedup = src.withColumn("_digest", F.unhex(F.md5(values))).dropDuplicates(["received_at", "_digest"]).drop("_digest")
    sinks.run(dedup.writeStream.format("parquet").option("path", output).outputMode("append"),
              checkpoint, trigger, state_on_disk=True)


def complete_counts(aggregated: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                    keep_running: bool = False) -> None:
    """Run a streaming aggregate in complete mode; after every micro-batch the full
    updated result becomes the table's current version (``versions.read_current``)."""
    sinks.run(aggregated.writeStream.outputMode("complete").foreachBatch(versions.replacing(output)),
              checkpoint, trigger, keep_running=keep_running)


def message_label_counts(messages_stream: DataFrame) -> DataFrame:
    """Records per (topic, label); state is one count per pair."""
    return (decode_messages(messages_stream).groupBy("topic", "label")
            .agg(F.count("*").alias("messages")))


def message_hourly_counts(messages_stream: DataFrame) -> DataFrame:
    """Records per (topic, label, UTC hour of the record timestamp); late records update their hour."""
    msgs = decode_messages(messages_stream)
    return (msgs.groupBy("topic", "label", F.window("timestamp", "1 hour").alias("w"))
            .agg(F.count("*").alias("messages"))
            .select("topic", "label", F.col("w.start").alias("window_start"), "messages"))


def english_labelled(posts_stream: DataFrame, lexicon: Lexicon, scores: bool = False) -> DataFrame:
    """Posts tagged ``en`` with their label (and all scores when ``scores``)."""
    en = filters.language_filter(posts_stream)
    return scoring.score_posts(en, lexicon) if scores else scoring.label_only(en, lexicon)


def window_label_counts(posts_stream: DataFrame, lexicon: Lexicon, width: str = "10 minutes",
                        watermark: str | None = None) -> DataFrame:
    """English posts per (tumbling event-time window, label).

    Without a watermark every window stays in the state and late posts update
    it (complete mode); with one, windows are final once it passes their end
    (append mode) and posts behind it are dropped.
    """
    labelled = english_labelled(posts_stream, lexicon)
    if watermark:
        labelled = labelled.withWatermark("created_at", watermark)
    return (labelled.groupBy(F.window("created_at", width).alias("w"), "label")
            .agg(F.count("*").alias("posts"))
            .select(F.col("w.start").alias("window_start"), "label", "posts"))


def sliding_average(posts_stream: DataFrame, lexicon: Lexicon, width: str = "1 hour",
                    slide: str = "15 minutes") -> DataFrame:
    """Posts and mean weighted score of English posts with sentences, per sliding window."""
    scored = english_labelled(posts_stream, lexicon, scores=True)
    has = F.col("main_class") >= 0
    # Posts without sentences are left out inside the aggregate: a filter would repeat the scorer.
    return (scored.groupBy(F.window("created_at", width, slide).alias("w"))
            .agg(F.count_if(has).alias("posts"), F.avg(F.when(has, F.col("weighted"))).alias("avg_weighted"))
            .where(F.col("posts") > 0)
            .select(F.col("w.start").alias("window_start"), "posts", "avg_weighted"))


def track_hourly_counts(posts_stream: DataFrame, tracks: DataFrame) -> DataFrame:
    """Matching posts per (track, UTC hour of creation)."""
    matched = match_tracks(posts_stream.select("created_at", "lang", "text"), tracks)
    return (matched.groupBy("track_id", "topic", F.window("created_at", "1 hour").alias("w"))
            .agg(F.count("*").alias("posts"))
            .select("track_id", F.col("w.start").alias("hour"), "topic", "posts"))


def partition_progress(records: DataFrame) -> DataFrame:
    """Records, offset range and newest timestamp per topic partition."""
    return (records.groupBy("topic", "partition")
            .agg(F.count("*").alias("records"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"), F.max("timestamp").alias("max_timestamp")))


def user_session_counts(posts_stream: DataFrame, lexicon: Lexicon, gap_seconds: int = 30 * 60,
                        watermark: str | None = None) -> DataFrame:
    """Activity sessions per author: posts less than ``gap_seconds`` apart share a session.

    Spark joins two posts' sessions when one's window end reaches the other's
    start, so a gap of exactly ``gap_seconds`` would merge; the windows are
    made one microsecond (the timestamp precision) shorter and the session end
    is the last post plus the full gap. Spark merges sessions inside each input
    partition before the shuffle, so a prolific author's posts reach the final
    merge as a few partial sessions.

    Without a watermark every session stays in the state and the query runs in
    complete mode, which keeps late posts exact. With a watermark on
    created_at, run it in append mode: each session is emitted once, after the
    watermark passes its end, and its state is dropped.
    """
    gap_us = gap_seconds * 1_000_000
    posts_stream.sparkSession.conf.set(
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    labelled = scoring.label_only(posts_stream.select("user_id", "created_at", "text"), lexicon)
    if watermark:
        labelled = labelled.withWatermark("created_at", watermark)
    return (labelled.groupBy("user_id", F.session_window("created_at", f"{gap_us - 1} microseconds").alias("s"))
            .agg(F.count("*").alias("posts"), F.count_if(F.col("label") == NEGATIVE).alias("negative"))
            .select("user_id", F.col("s.start").alias("session_start"),
                    (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
                    "posts", "negative"))
