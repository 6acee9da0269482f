"""Tables that are replaced as a whole and can be read at any moment.

Every version is written to a new folder and counts only once it is complete,
so a reader finds the last complete version while the next one is written.
One stream at a time may write such a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.streaming.sinks import BatchWriter

PREFIX = "version="
# Readers that opened a version can finish with it while this many newer ones appear.
KEPT_VERSIONS = 3


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _numbers(spark: SparkSession, table: str, complete: bool) -> list[int]:
    files, folder = _file_system(spark, table)
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    done = lambda name: files.exists(_file_system(spark, f"{table}/{name}/_SUCCESS")[1])
    return sorted(int(name[len(PREFIX):]) for name in names if name.startswith(PREFIX) and (not complete or done(name)))


def write_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next version of ``table`` and return its folder."""
    number = max(_numbers(df.sparkSession, table, complete=False), default=-1) + 1
    folder = f"{table}/{PREFIX}{number}"
    df.write.parquet(folder)
    return folder


def exists(spark: SparkSession, table: str) -> bool:
    """Whether ``table`` has a complete version."""
    return bool(_numbers(spark, table, complete=True))


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The last complete version of ``table``."""
    numbers = _numbers(spark, table, complete=True)
    if not numbers:
        raise FileNotFoundError(f"{table} has no complete version yet")
    return spark.read.parquet(f"{table}/{PREFIX}{numbers[-1]}")


def replacing(table: str) -> BatchWriter:
    """A ``foreachBatch`` function for complete-mode aggregates: each batch
    carries the full updated result, which becomes the next version."""
    written: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        written.append(write_version(batch, table))
        while len(written) > KEPT_VERSIONS:
            files, folder = _file_system(batch.sparkSession, written.pop(0))
            files.delete(folder, True)

    return handle
