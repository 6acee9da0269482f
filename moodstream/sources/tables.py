"""Schemas and readers for the project's tables.

Every source declares its schema, so scans never infer types and streams can
start before any file exists. Tables live as ``<tables_dir>/<name>.parquet``,
either a single file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

# Raw topic records, as a topic consumer (or Spark's Kafka source) returns them.
TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

LABELLED_POSTS_COLUMNS = [
    "tweet_id", "airline_sentiment", "airline_sentiment_confidence",
    "negativereason", "airline", "name", "retweet_count", "text",
    "tweet_created", "user_timezone",
]
LABELLED_POSTS = T.StructType([T.StructField(c, T.StringType()) for c in LABELLED_POSTS_COLUMNS])

LABELLED_SENTENCES = T.StructType([
    T.StructField("sentence_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

TRACKS = T.StructType([
    T.StructField("track_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("langs", T.ArrayType(T.StringType())),
])

TRIP_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "posts": POSTS,
    "post_feed": TOPIC_RECORDS,
    "messages": TOPIC_RECORDS,
    "labelled_posts": LABELLED_POSTS,
    "labelled_sentences": LABELLED_SENTENCES,
    "lexicon": LEXICON,
    "tracks": TRACKS,
    "trip_reports": TRIP_REPORTS,
    "lexicon_wide": LEXICON,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster's task
    slots, so text work on a table stored as one large row group still runs
    on every core. Scans of many files are left as they are.

    Round-robin partitioning sorts rows before assigning them, so a retried
    task sends every row where the first attempt did. Filters and column
    pruning are still pushed below it into the scan.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local context (remote clients) keep the scan as is.
        return df
    return df.repartition(slots) if partitions < slots else df


# Small configuration tables, read whole into the plan; never spread.
CONFIG_TABLES = {"lexicon", "lexicon_wide", "tracks"}


def read_table(spark: SparkSession, tables_dir: str, name: str, balance: bool | None = None) -> DataFrame:
    """Batch scan of one table with its declared schema.

    Data tables are spread over the task slots (see ``spread``); configuration
    tables are not, unless ``balance`` says otherwise.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    if balance is None:
        balance = name not in CONFIG_TABLES
    return spread(df) if balance else df


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one table: new part files become new micro-batches.

    A folder table is watched as it is; a single-file table is read by watching
    its parent folder with a file-name filter, as file streams need a folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    # A single-file table arrives as one micro-batch of one file, read by one
    # task; spread it over the task slots like a batch scan.
    stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return stream.repartition(spark.sparkContext.defaultParallelism)


def stream_json_posts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of posts landed as JSON lines (one object per line).

    Timestamps are ISO-8601 strings. A malformed line becomes a row of nulls,
    which the language filter then drops.
    """
    reader = spark.readStream.schema(POSTS).option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(folder)
