"""De-duplicating a change stream across micro-batches and restarts.

An event is identified by (topic, key, value) for messages with a value and
by (topic, partition, offset) for tombstones. A streaming aggregation keeps a
digest of every event with its smallest position in the RocksDB state store,
so a micro-batch costs what its own messages cost, however long the log. Its
new events are appended to the output. A copy that arrives later can have a
smaller position than the first; known events that arrive again are therefore
noted beside the output, and readers get the smallest position of all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdclake.streaming.sightings import Sightings, event_digest
from cdclake.streaming.state_store import on_rocksdb
from cdclake.streaming.writers import refuse_new_checkpoint

EVENT_SCHEMA = "event binary, topic string, partition int, offset bigint"


def event_id() -> Column:
    """Digest that copies of one change event share."""
    position = event_digest("topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    return F.when(F.col("value").isNull(), position).otherwise(event_digest("topic", "key", "value"))


class DedupedStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.output = Sightings(spark, f"{self.root}/events", EVENT_SCHEMA)
        self.again = Sightings(spark, f"{self.root}/_seen_again", EVENT_SCHEMA)
        self.checkpoint = f"{self.root}/_checkpoints/dedupe"

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        """Store a batch's events: those first seen in it, and the others apart."""
        events = events.select("event", "topic", "at.partition", "at.offset", "new").persist()
        self.output.write(events.where("new").drop("new"), batch_id)
        self.again.write(events.where("not new").drop("new"), batch_id)
        events.unpersist()

    def start(self, messages: DataFrame, trigger: dict | None = None, name: str = "dedupe_messages") -> StreamingQuery:
        refuse_new_checkpoint(self.spark, self.output.path, self.checkpoint)
        # The time of a micro-batch, which is the same for all its rows and when it is retried.
        timed = messages.select(event_id().alias("event"), "topic", "partition", "offset", F.current_timestamp().alias("seen"))
        events = timed.groupBy("event", "topic").agg(
            F.min(F.struct("partition", "offset")).alias("at"), (F.min("seen") == F.max("seen")).alias("new"))
        with on_rocksdb(self.spark):
            return (
                events.writeStream.queryName(name)
                .outputMode("update")
                .option("checkpointLocation", self.checkpoint)
                .foreachBatch(self.write_batch)
                .trigger(**(trigger or {"availableNow": True}))
                .start()
            )

    def read(self) -> DataFrame:
        """``topic, partition, offset`` of every event, at the smallest position of its copies."""
        smaller = self.again.read().groupBy("event").agg(F.min(F.struct("partition", "offset")).alias("at"))
        first = F.struct("partition", "offset")
        return self.output.read().select("event", "topic", first.alias("first")).join(smaller, "event", "left").select(
            "topic", F.least("first", "at").alias("at")).select("topic", "at.partition", "at.offset")
