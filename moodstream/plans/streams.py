"""Named stream jobs over the landed tables, each run to completion.

Every job reads its table as a file stream, runs with a checkpoint in a fresh
folder under the session's shared checkpoint root, and returns a batch
DataFrame over what the sink wrote. Run against a live folder (or topic) with
the same checkpoint, the same code resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators import corrections, latest, scoring
from moodstream.plans.common import lexicon
from moodstream.session import work_path
from moodstream.sources.tables import read_table, stream_table
from moodstream.streaming import dashboard, jobs, search, sinks, versions


def _paths(spark: SparkSession, name: str, *outputs: str) -> tuple[str, ...]:
    base = work_path(spark, name)
    return (f"{base}/_checkpoint",) + tuple(f"{base}/{o}" for o in outputs)


def publish_sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts mentioning happy, scored and published as (text, label) messages."""
    ckpt, out = _paths(spark, "publish-sentiment", "messages")
    msgs = jobs.scored_messages(stream_table(spark, tables_dir, "posts"), lexicon(spark, tables_dir))
    jobs.publish_to_folder(msgs, out, ckpt, sinks.LIVE_TRIGGER)
    return spark.read.parquet(out)


def console_scored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published messages, printed micro-batch by micro-batch."""
    ckpt, out = _paths(spark, "console-scored", "printed")
    msgs = jobs.scored_messages(stream_table(spark, tables_dir, "posts"), lexicon(spark, tables_dir))
    jobs.print_batches(msgs, out, ckpt, sinks.LIVE_TRIGGER)
    return sinks.read_batches(spark, out)


def publish_with_audit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and an audit table from one scoring of each micro-batch; returns the audit table."""
    ckpt, msgs, audit = _paths(spark, "publish-audit", "messages", "audit")
    jobs.publish_with_audit(stream_table(spark, tables_dir, "posts"), lexicon(spark, tables_dir),
                            msgs, audit, ckpt, sinks.LIVE_TRIGGER)
    return sinks.read_batches(spark, audit)


def post_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic records landed as typed posts; invalid ones quarantined with a reason."""
    ckpt, posts_out, quarantine = _paths(spark, "feed-ingest", "posts", "quarantine")
    jobs.land_post_feed(stream_table(spark, tables_dir, "post_feed"), posts_out, quarantine, ckpt)
    return sinks.read_batches(spark, posts_out)


def publish_feed_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment messages for English happy posts decoded from raw topic records."""
    ckpt, msgs, quarantine = _paths(spark, "feed-publish", "messages", "quarantine")
    jobs.publish_feed(stream_table(spark, tables_dir, "post_feed"), lexicon(spark, tables_dir),
                      msgs, quarantine, ckpt, sinks.LIVE_TRIGGER)
    return sinks.read_batches(spark, msgs)


def publish_tracked_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw post records published as sentiment messages on every matching track's topic; returns the audit table."""
    ckpt, msgs, audit, quarantine = _paths(spark, "publish-tracks", "messages", "audit", "quarantine")
    jobs.publish_tracks(stream_table(spark, tables_dir, "post_feed"), read_table(spark, tables_dir, "tracks"), lexicon(spark, tables_dir),
                        sinks.to_folder(msgs, by=["topic"]), audit, quarantine, ckpt)
    return sinks.read_batches(spark, audit)


def sentiment_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits of English posts that change their sentiment label, so that published labels can be corrected."""
    ckpt, out = _paths(spark, "corrections", "corrections")
    corrections.follow(stream_table(spark, tables_dir, "posts"), lexicon(spark, tables_dir), out, ckpt)
    return corrections.read(spark, out)


def live_topic_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment per tracked topic and hour, kept up to date from raw post records."""
    ckpt, table, landed, quarantine = _paths(spark, "topic-dashboard", "counts", "landed", "quarantine")
    dashboard.follow_topics(stream_table(spark, tables_dir, "post_feed"), read_table(spark, tables_dir, "tracks"), lexicon(spark, tables_dir),
                            table, landed, quarantine, ckpt)
    return versions.read_current(spark, table)


def lexicon_switch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the labels of the stream's English posts would change with the large lexicon."""
    ckpt, counts, changed = _paths(spark, "lexicon-switch", "counts", "changed")
    wide = scoring.load_lexicon(read_table(spark, tables_dir, "lexicon_wide"))
    jobs.compare_lexicons(stream_table(spark, tables_dir, "posts"), lexicon(spark, tables_dir), wide, counts, changed, ckpt)
    return sinks.read_batches(spark, counts).groupBy("old_label", "new_label").agg(F.sum("posts").alias("posts"))


def message_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten published texts that match each track's keywords best, found in search tables that follow the messages."""
    ckpt, texts, words = _paths(spark, "message-search", "texts", "words")
    search.index_messages(stream_table(spark, tables_dir, "messages"), texts, words, ckpt)
    return search.search(spark, texts, words, read_table(spark, tables_dir, "tracks"), "track_id")


def posts_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed posts with redelivered copies dropped and edited versions kept."""
    ckpt, out = _paths(spark, "posts-dedup", "posts")
    jobs.distinct_rows(stream_table(spark, tables_dir, "posts"), out, ckpt)
    return spark.read.parquet(out)


def _complete(spark: SparkSession, name: str, aggregated: DataFrame) -> DataFrame:
    ckpt, out = _paths(spark, name, "table")
    jobs.complete_counts(aggregated, out, ckpt)
    return versions.read_current(spark, out)


def sentiment_dashboard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running message counts per (topic, label), the dashboard's table."""
    return _complete(spark, "dashboard-counts", jobs.message_label_counts(stream_table(spark, tables_dir, "messages")))


def sentiment_dashboard_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message counts per (topic, label, UTC hour of the record timestamp)."""
    return _complete(spark, "dashboard-hourly", jobs.message_hourly_counts(stream_table(spark, tables_dir, "messages")))


def windowed_sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts per (10-minute event-time window, label); late posts update their window."""
    agg = jobs.window_label_counts(stream_table(spark, tables_dir, "posts"), lexicon(spark, tables_dir))
    return _complete(spark, "window-counts", agg)


def watermarked_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final 10-minute label counts, emitted once a one-hour event-time watermark passes.

    Posts arriving more than an hour behind the newest event time are dropped;
    windows still open when the input ends are not emitted.
    """
    ckpt, out = _paths(spark, "watermarked-counts", "table")
    agg = jobs.window_label_counts(stream_table(spark, tables_dir, "posts"), lexicon(spark, tables_dir),
                                   watermark="1 hour")
    sinks.run(agg.writeStream.format("parquet").option("path", out).outputMode("append"), ckpt)
    return spark.read.parquet(out)


def sliding_sentiment_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weighted score of English posts in 1-hour windows sliding by 15 minutes."""
    agg = jobs.sliding_average(stream_table(spark, tables_dir, "posts"), lexicon(spark, tables_dir))
    return _complete(spark, "sliding-average", agg)


def keyword_mentions_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching posts per (track, UTC hour of creation)."""
    agg = jobs.track_hourly_counts(stream_table(spark, tables_dir, "posts"), read_table(spark, tables_dir, "tracks"))
    return _complete(spark, "track-hourly", agg)


def feed_partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, offset range and newest timestamp per topic partition."""
    return _complete(spark, "feed-progress", jobs.partition_progress(stream_table(spark, tables_dir, "post_feed")))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author activity sessions split by 30 minutes of silence, with negative posts."""
    agg = jobs.user_session_counts(stream_table(spark, tables_dir, "posts"), lexicon(spark, tables_dir))
    return _complete(spark, "user-sessions", agg)


def posts_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed posts merged into a table holding each post's latest version and version count."""
    ckpt, table = _paths(spark, "posts-latest", "table")
    latest.upsert_stream(stream_table(spark, tables_dir, "posts"), table, ckpt)
    return latest.as_posts(latest.read_state(spark, table))


def post_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts read as a stream with the declared schema and landed unchanged."""
    ckpt, out = _paths(spark, "post-stream", "posts")
    src = stream_table(spark, tables_dir, "posts")
    sinks.run(src.writeStream.format("parquet").option("path", out).outputMode("append"), ckpt)
    return spark.read.parquet(out)


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published messages read back from their topics as text records."""
    ckpt, out = _paths(spark, "topic-source", "messages")
    msgs = jobs.decode_messages(stream_table(spark, tables_dir, "messages")).select(
        "topic", "partition", "offset", "timestamp", F.col("text").alias("key"), F.col("label").alias("value"))
    sinks.run(msgs.writeStream.format("parquet").option("path", out).outputMode("append"), ckpt)
    return spark.read.parquet(out)
