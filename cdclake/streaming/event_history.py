"""All change events of a table, kept by key for streams that correct themselves.

Events arrive late, again and in any order. A micro-batch that touches a
record therefore works it out anew from all its events. They are filed by a
hash of their key, so a small batch reads few files. A retried batch replaces
its own folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.operators.events import table_events
from cdclake.sources.lake import path_exists
from cdclake.spec import TableSpec
from cdclake.streaming.sightings import event_digest
from cdclake.streaming.writers import BATCH_COLUMN

BUCKETS = 64


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


class EventHistory:
    """The events of one table with some ``fields`` of their row images.

    Events without a commit time are left out, unless ``untimed``.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, root: str, fields: Sequence[str], untimed: bool = False):
        self.spark, self.spec, self.path, self.fields, self.untimed = spark, spec, f"{root}/_events/{spec.name}", fields, untimed
        image = ", ".join(f"{name}: {spec.wire_schema[name].dataType.simpleString()}" for name in fields)
        self.schema = f"key_id bigint, event binary, ts bigint, offset bigint, value struct<op: string, {image}>, bucket int, {BATCH_COLUMN} bigint"

    def write(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's events; returns their keys."""
        events = table_events(batch, self.spec)
        if not self.untimed:
            events = events.where("source_ts_ms is not null")
        value = F.struct("op", *[F.col("after")[name].alias(name) for name in self.fields])
        (events.select("key_id", event_digest("key", "value").alias("event"), F.col("source_ts_ms").alias("ts"), "offset",
                       value.alias("value"), _bucket("key_id").alias("bucket"), F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN))
         .repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", BATCH_COLUMN).parquet(self.path))
        return self._read().where(F.col(BATCH_COLUMN) == batch_id).select("key_id").distinct()

    def _read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def of(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """The events of ``keys`` (column ``key_id``) up to a batch, copies folded.

        ``key, ts, place, earlier, value``: ``place`` is an event's smallest
        offset, ``earlier`` the one known before this batch, null for a new event.
        """
        buckets = [row[0] for row in keys.select(_bucket("key_id")).distinct().collect()]
        rows = self._read().where(F.col("bucket").isin(buckets) & (F.col(BATCH_COLUMN) <= batch_id)).join(keys, "key_id", "left_semi")
        before = F.when(F.col(BATCH_COLUMN) < batch_id, F.col("offset"))
        return rows.groupBy(F.col("key_id").alias("key"), "event", "ts", "value").agg(
            F.min("offset").alias("place"), F.min(before).alias("earlier")).drop("event")
