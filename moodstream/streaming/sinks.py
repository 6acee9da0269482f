"""Stream runners and exactly-once folder sinks.

File sinks with a checkpoint are exactly-once on their own. ``foreachBatch``
is at-least-once: after a failure Spark replays the last micro-batch with the
same batch id. The helpers here make such replays harmless by writing each
batch into a folder named after its stream and batch id with overwrite, so a
replay replaces what the failed attempt wrote instead of adding to it. A stream
with a new checkpoint has a new id and leaves the batches of others alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Micro-batch interval of the live scoring jobs.
LIVE_TRIGGER = {"processingTime": "2 seconds"}
# Process everything available now, in as many batches as the source limits
# allow, then stop.
DRAIN_TRIGGER = {"availableNow": True}

# Keeps a stream's state in local files, backed up to the checkpoint, instead of in executor memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

STREAM_COLUMN = "stream_id"
BATCH_COLUMN = "batch_id"

# Writes one micro-batch: (rows, batch id).
BatchWriter = Callable[[DataFrame, int], None]


def batch_folder(df: DataFrame, table: str, batch_id: int) -> str:
    """Where ``table`` keeps this micro-batch of the stream that is running."""
    stream = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    return f"{table}/{STREAM_COLUMN}={stream}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int, by: list[str] | None = None) -> None:
    """Write one micro-batch to its folder, replacing a partial replay; ``by`` names columns to split it into folders by."""
    df.write.mode("overwrite").partitionBy(*(by or [])).parquet(batch_folder(df, table, batch_id))


def read_batches(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """Read a table written by ``write_batch`` without its stream and batch columns.

    Columns that split the table into folders need a ``schema`` to keep their type.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table).drop(STREAM_COLUMN, BATCH_COLUMN)


def to_folder(table: str, by: list[str] | None = None) -> BatchWriter:
    """A writer that adds each micro-batch to a folder table."""
    return lambda df, batch_id: write_batch(df, table, batch_id, by)


def to_topics(bootstrap_servers: str) -> BatchWriter:
    """A writer that sends (topic, key, value) rows, each to its own topic, with Spark's Kafka sink (at-least-once)."""

    def write(df: DataFrame, batch_id: int) -> None:
        (df.selectExpr("topic", "CAST(key AS STRING)", "CAST(value AS STRING)").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).save())

    return write


def fan_out(outputs: list[tuple[Callable[[DataFrame], DataFrame], str]]) -> BatchWriter:
    """A ``foreachBatch`` function that computes a batch once and writes it to
    several tables; each entry is (projection of the batch, table folder)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for project, table in outputs:
                write_batch(project(batch), table, batch_id)
        finally:
            batch.unpersist()

    return handle


def through_table(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Apply a batch-only ``transform`` to all that has arrived on ``stream``, and stream the results.

    Each micro-batch is transformed by itself and stored in ``folder``. The
    stored rows are complete when the returned stream starts, so it reads each
    of them once; calling this again with the same folder adds what has arrived since.
    """
    spark = stream.sparkSession
    nothing = transform(spark.createDataFrame([], stream.schema))
    rows = f"{folder}/rows"
    # With an empty first batch the folder exists even if nothing ever arrives.
    write_batch(nothing, rows, 0)
    run(stream.writeStream.foreachBatch(lambda batch, batch_id: write_batch(transform(batch), rows, batch_id)), f"{folder}/_checkpoint")
    return spark.readStream.schema(nothing.schema).option("recursiveFileLookup", "true").parquet(rows)


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
        query_name: str | None = None, keep_running: bool = False, state_on_disk: bool = False) -> StreamingQuery:
    """Start a checkpointed stream and wait until it has drained its input.

    With the drain trigger the query stops by itself; with a processing-time
    trigger it runs micro-batches at that interval until all input available
    at start has been processed, then stops. With ``keep_running`` it goes on
    with whatever arrives until it is stopped. ``state_on_disk`` suits state that
    grows with the input.
    """
    trig = trigger or DRAIN_TRIGGER
    w = writer.option("checkpointLocation", checkpoint).trigger(**trig)
    if query_name:
        w = w.queryName(query_name)
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE)
    if state_on_disk:
        conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        q = w.start()  # the stream takes its own copy of the settings
    finally:
        conf.set(STATE_STORE, before)
    if keep_running or trig.get("availableNow"):
        q.awaitTermination()
    else:
        q.processAllAvailable()
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q
