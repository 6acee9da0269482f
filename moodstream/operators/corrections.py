"""Edits that change a post's sentiment label, followed in the post stream.

The stream's state holds the versions seen of every post. When a post arrives
again, its versions are put in order of arrival time and labelled anew, and its
whole list of corrections replaces the list reported before. So a version that
arrives late also corrects what was reported about the versions around it, and
neither the order of the rows nor their split into batches matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.operators import filters, scoring
from moodstream.operators.scoring import Lexicon
from moodstream.streaming import sinks

CORRECTIONS = "post_id long, corrections array<struct<received_at:timestamp,text:string,old_label:string,new_label:string>>"


def seen_versions(posts: DataFrame) -> DataFrame:
    """Per English post, its distinct rows. Redelivered copies add nothing."""
    row = F.struct("received_at", "text", "created_at", "user_id")
    return filters.language_filter(posts).groupBy("post_id").agg(F.collect_set(row).alias("seen"))


def corrections_of(seen: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The corrections of every post with several rows, as ``CORRECTIONS``; an empty list where no label changed."""
    ordered = F.array_sort("seen")
    # Rows with one arrival time are one version: the last in order, which has the greatest text.
    follows = lambda row, i: ~F.get(ordered, i + 1)["received_at"].eqNullSafe(row["received_at"])
    versions = seen.where(F.size("seen") > 1).select("post_id", F.inline(F.filter(ordered, follows)))
    labelled = scoring.label_only(versions.select("post_id", "received_at", "text"), lexicon)
    before = F.lag("label").over(Window.partitionBy("post_id").orderBy("received_at"))
    correction = F.struct("received_at", "text", F.col("before").alias("old_label"), F.col("label").alias("new_label"))
    return (labelled.withColumn("before", before).groupBy("post_id")
            .agg(F.array_sort(F.collect_list(F.when(F.col("before") != F.col("label"), correction))).alias("corrections")))


def follow(posts_stream: DataFrame, lexicon: Lexicon, output: str, checkpoint: str, trigger: dict | None = None,
           keep_running: bool = False) -> None:
    """Add to ``output`` the corrections of every post that each micro-batch touches."""
    sinks.run(seen_versions(posts_stream).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: sinks.write_batch(corrections_of(batch, lexicon), output, batch_id)),
        checkpoint, trigger, keep_running=keep_running, state_on_disk=True)


def read(spark: SparkSession, output: str) -> DataFrame:
    """The corrections as they stand: (post_id, received_at, text, old_label, new_label)."""
    reported = spark.read.schema(f"{CORRECTIONS}, {sinks.BATCH_COLUMN} long").parquet(output)
    return (reported.groupBy("post_id").agg(F.max_by("corrections", sinks.BATCH_COLUMN).alias("corrections"))
            .select("post_id", F.inline("corrections")))
