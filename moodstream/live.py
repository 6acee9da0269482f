"""Run a named stream job on records as they land, until stopped.

``python -m moodstream.live JOB INPUT TABLES_DIR FOLDER`` reads INPUT, a folder
in which Parquet files land, or with ``--from HOST:PORT`` a topic. The job keeps
its progress and its outputs in ``FOLDER/JOB``; started again with the same
folder, it goes on where it stopped. ``--publish HOST:PORT`` sends messages to
their topics instead of to folders. ``--drain`` stops once everything that has
landed is processed.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from moodstream.operators import corrections
from moodstream.operators.scoring import Lexicon
from moodstream.plans.common import lexicon
from moodstream.session import build_session
from moodstream.sources.records import topic_stream
from moodstream.sources.tables import POSTS, TOPIC_RECORDS, read_table
from moodstream.streaming import dashboard, jobs, search, sinks


@dataclass(frozen=True)
class Run:
    """What a job gets: its input, its tables, where its outputs go, and how long to run."""

    stream: DataFrame
    tables_dir: str
    folder: str
    publish_to: str | None
    settings: dict

    @property
    def lexicon(self) -> Lexicon:
        return lexicon(self.stream.sparkSession, self.tables_dir)

    @property
    def messages(self) -> sinks.BatchWriter:
        return sinks.to_topics(self.publish_to) if self.publish_to else sinks.to_folder(self.out("messages"), by=["topic"])

    def out(self, name: str) -> str:
        return f"{self.folder}/{name}"


# The topic of jobs that publish to one only.
DEFAULT_TOPIC = "sentiment-happy"


def publish_posts(run: Run) -> None:
    """Publish English happy posts as (text, label) messages."""
    jobs.publish_posts(run.stream, run.lexicon, run.messages, run.out("_checkpoint"), topic=DEFAULT_TOPIC, **run.settings)


def publish_tracks(run: Run) -> None:
    """Publish raw post records on the topic of every track they match, with an audit table."""
    tracks = read_table(run.stream.sparkSession, run.tables_dir, "tracks")
    jobs.publish_tracks(run.stream, tracks, run.lexicon, run.messages, run.out("audit"), run.out("quarantine"), run.out("_checkpoint"),
                        **run.settings)


def land_feed(run: Run) -> None:
    """Land raw post records as typed posts."""
    jobs.land_post_feed(run.stream, run.out("posts"), run.out("quarantine"), run.out("_checkpoint"), **run.settings)


def follow_corrections(run: Run) -> None:
    """Report edits that change a post's label."""
    corrections.follow(run.stream, run.lexicon, run.out("corrections"), run.out("_checkpoint"), **run.settings)


def count_messages(run: Run) -> None:
    """Keep the dashboard's counts per topic and label."""
    jobs.complete_counts(jobs.message_label_counts(run.stream), run.out("counts"), run.out("_checkpoint"), **run.settings)


def count_messages_hourly(run: Run) -> None:
    """Keep the dashboard's counts per topic, label and hour."""
    jobs.complete_counts(jobs.message_hourly_counts(run.stream), run.out("counts"), run.out("_checkpoint"), **run.settings)


def follow_topics(run: Run) -> None:
    """Keep a dashboard of sentiment per tracked topic and hour."""
    tracks = read_table(run.stream.sparkSession, run.tables_dir, "tracks")
    dashboard.follow_topics(run.stream, tracks, run.lexicon, run.out("counts"), run.out("landed"), run.out("quarantine"), run.out("_checkpoint"),
                            **run.settings)


def index_messages(run: Run) -> None:
    """Keep published messages searchable by word."""
    search.index_messages(run.stream, run.out("texts"), run.out("words"), run.out("_checkpoint"), **run.settings)


# Each job with the schema of its input.
JOBS: dict[str, tuple[StructType, Callable[[Run], None]]] = {
    "publish_posts": (POSTS, publish_posts),
    "publish_tracks": (TOPIC_RECORDS, publish_tracks),
    "land_feed": (TOPIC_RECORDS, land_feed),
    "follow_corrections": (POSTS, follow_corrections),
    "follow_topics": (TOPIC_RECORDS, follow_topics),
    "count_messages": (TOPIC_RECORDS, count_messages),
    "count_messages_hourly": (TOPIC_RECORDS, count_messages_hourly),
    "index_messages": (TOPIC_RECORDS, index_messages),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="moodstream.live", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder in which records land as Parquet files, or a topic")
    parser.add_argument("tables_dir", help="folder holding the lexicon and tracks tables")
    parser.add_argument("folder", help="keeps the progress and the outputs of all jobs started with it")
    parser.add_argument("--from", dest="read_from", metavar="HOST:PORT", help="read the input from a topic of these servers")
    parser.add_argument("--publish", metavar="HOST:PORT", help="send messages to topics of these servers")
    parser.add_argument("--drain", action="store_true", help="stop once all landed records are processed")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    schema, job = JOBS[args.job]
    if args.read_from and schema is not TOPIC_RECORDS:
        parser.error(f"{args.job} reads landed posts, not a topic")
    spark = build_session(args.master, app_name=f"moodstream-live-{args.job}")
    stream = topic_stream(spark, args.read_from, args.input) if args.read_from else spark.readStream.schema(schema).parquet(args.input)
    settings = {"trigger": sinks.DRAIN_TRIGGER if args.drain else sinks.LIVE_TRIGGER, "keep_running": not args.drain}
    job(Run(stream, args.tables_dir, f"{args.folder}/{args.job}", args.publish, settings))


if __name__ == "__main__":
    main()
