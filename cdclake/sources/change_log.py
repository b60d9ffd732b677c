"""Change-log sources.

A change log has the columns a Kafka source yields: ``key`` and ``value`` as
bytes, ``topic``, ``partition``, ``offset``, broker ``timestamp`` and
``timestampType``. The same operators work on a batch read of a retained
log, on a Kafka source and on a folder of log files read as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CHANGE_LOG_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("timestampType", IntegerType()),
])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_change_log(spark: SparkSession, data_dir: str, name: str = "change_log") -> DataFrame:
    """Bounded read of a retained change log stored as Parquet."""
    return read_table(spark, data_dir, name)


def stream_change_log(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream change-log files as they land in ``folder``, oldest first.

    Each micro-batch picks up new files; ``max_files_per_trigger`` bounds a
    batch. A Kafka source (``spark.readStream.format("kafka")``) yields the
    same columns apart from ``timestamp`` being zone-aware, and can be used in
    its place.
    """
    reader = spark.readStream.schema(CHANGE_LOG_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def retained_log_files(spark: SparkSession, data_dir: str, name: str = "change_log") -> tuple[str, str]:
    """(folder, file glob) to stream a retained log stored as ``<name>.parquet``,
    whether that is one file or a folder of part files."""
    from cdclake.sources.lake import is_folder

    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return path, "*.parquet"
    return data_dir, f"{name}.parquet"


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Stream change topics from Kafka with the same columns as the file form.

    Needs the Spark Kafka connector on the classpath. Kafka's timestamp is
    zone-aware; it is turned into the zone-less broker time of the file form
    in the session zone (UTC with ``session.configure``).
    """
    return _kafka_columns(spark.readStream, bootstrap_servers, topics, {"startingOffsets": starting_offsets, **(options or {})})


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str], options: dict[str, str] | None = None) -> DataFrame:
    """Everything that change topics hold at the moment, from the first offset to the last."""
    return _kafka_columns(spark.read, bootstrap_servers, topics, {"startingOffsets": "earliest", "endingOffsets": "latest", **(options or {})})


def _kafka_columns(reader: DataFrameReader | DataStreamReader, servers: str, topics: list[str], options: dict[str, str]) -> DataFrame:
    raw = reader.format("kafka").options(**{"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics), **options}).load()
    return raw.select(
        "key", "value", "topic", "partition", "offset",
        raw["timestamp"].cast("timestamp_ntz").alias("timestamp"), "timestampType",
    )
