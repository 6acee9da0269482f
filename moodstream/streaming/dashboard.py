"""A live dashboard of sentiment per tracked topic and hour.

Posts are landed by their UTC day of creation. Copies of a post share that day,
so a micro-batch changes the counts of its own posts' days only: these are counted
anew from what has landed, and all other days are taken over from the version
before. A batch applied again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.labels import LABELS
from moodstream.functions.timeutil import utc_day, utc_hour
from moodstream.operators import scoring
from moodstream.operators.scoring import Lexicon
from moodstream.operators.tracks import match_tracks
from moodstream.sources.records import decode_post_payload
from moodstream.streaming import sinks, versions

LANDED = "topic string, hour timestamp, post binary, label string, day date"


def topic_posts(decoded: DataFrame, tracks: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per valid record and matching track: the topic, the hour of creation, a digest of the post, and its label."""
    valid = decoded.where(F.col("reason").isNull()).select("post_id", "created_at", "lang", "text")
    post = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in valid.columns]))
    labelled = scoring.label_only(valid.withColumn("post", F.unhex(F.md5(post))), lexicon)
    return match_tracks(labelled, tracks).select("topic", utc_hour("created_at").alias("hour"), "post", "label", utc_day("created_at").alias("day"))


def hourly_counts(landed: DataFrame) -> DataFrame:
    """Per topic and hour: its posts, copies counted once, and how many have each label."""
    return (landed.dropDuplicates(["topic", "hour", "post"]).groupBy("topic", "hour")
            .agg(F.count("*").alias("posts"), *[F.count_if(F.col("label") == label).alias(label.lower()) for label in LABELS]))


def follow_topics(records: DataFrame, tracks: DataFrame, lexicon: Lexicon, table: str, landed_out: str, quarantine_out: str,
                  checkpoint: str, trigger: dict | None = None, keep_running: bool = False) -> None:
    """Keep ``table`` (see ``versions.read_current``) up to date with raw post records; invalid ones are quarantined with a reason."""
    land = sinks.fan_out([(lambda b: b.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason"), quarantine_out)])
    replace = versions.replacing(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        land(batch, batch_id)
        sinks.write_batch(topic_posts(batch, tracks, lexicon), landed_out, batch_id, by=["day"])
        landed = sinks.read_batches(spark, landed_out, LANDED)
        own = spark.read.schema(LANDED).parquet(sinks.batch_folder(batch, landed_out, batch_id))
        days = [r["day"] for r in own.select("day").distinct().collect()]
        counts = hourly_counts(landed.where(F.col("day").isin(days)))
        if versions.exists(spark, table):
            counts = counts.unionByName(versions.read_current(spark, table).where(~utc_day("hour").isin(days)))
        replace(counts, batch_id)

    sinks.run(decode_post_payload(records).writeStream.foreachBatch(handle), checkpoint, trigger, keep_running=keep_running)
