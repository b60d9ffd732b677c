"""Hourly change counts per table and operation, by commit time.

A Structured Streaming aggregation: redelivered copies are dropped with the
built-in streaming de-duplication on a digest of (topic, key, value), events are
decoded, and counts per (table, op, commit hour) are kept in the state
store (RocksDB). No watermark is set, so an event however late still
updates its hour; the full, small result table (tables x ops x hours) is
rewritten on every micro-batch, which makes a retried batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdclake.functions.labels import topic_table
from cdclake.functions.wire import millis_to_timestamp
from cdclake.operators.envelope import CHANGE_OPS, decode_envelope
from cdclake.sources.lake import read_if_exists
from cdclake.spec import clinical_topics
from cdclake.streaming.sightings import event_digest
from cdclake.streaming.state_store import on_rocksdb

RESULT_SCHEMA = "table_name string, op string, hour_start timestamp_ntz, events bigint"
HOUR_MS = 3_600_000


def hourly_counts(messages: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Counts per (table_name, op, hour_start) of distinct change events."""
    topics = topics or clinical_topics()
    msgs = messages.filter(F.col("topic").isin(*topics) & F.col("value").isNotNull())
    unique = msgs.withColumn("event", event_digest("topic", "key", "value")).dropDuplicates(["event"])
    decoded = decode_envelope(unique.select("topic", "value"))
    ev = decoded.filter(F.col("is_object") & F.col("op").isin(*CHANGE_OPS) & F.col("source_ts_ms").isNotNull())
    return ev.groupBy(
        topic_table("topic").alias("table_name"), "op",
        millis_to_timestamp(F.floor(F.col("source_ts_ms") / HOUR_MS) * HOUR_MS).alias("hour_start"),
    ).agg(F.count(F.lit(1)).alias("events"))


class HourlyChanges:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.path = f"{self.root}/changes_per_hour"
        self.checkpoint = f"{self.root}/_checkpoints/changes_per_hour"

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.path)

    def start(self, messages: DataFrame, trigger: dict | None = None, name: str = "changes_per_hour") -> StreamingQuery:
        """Start the query with its state in RocksDB, since the digests of seen events grow with the log."""
        with on_rocksdb(self.spark):
            return (
                hourly_counts(messages).writeStream.queryName(name)
                .outputMode("complete")
                .option("checkpointLocation", self.checkpoint)
                .foreachBatch(self._write)
                .trigger(**(trigger or {"availableNow": True}))
                .start()
            )

    def read(self) -> DataFrame:
        df = read_if_exists(self.spark, self.path)
        return df if df is not None else self.spark.createDataFrame([], RESULT_SCHEMA)
