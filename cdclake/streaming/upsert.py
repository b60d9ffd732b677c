"""A current-state table kept up to date from a change stream.

The stored table is a merged version, the latest event of every key, and the
changes of the micro-batches since. Reading combines the two, so its cost
follows the size of the table and not its history. Every ``merge_every``
batches a new version is written beside the old one, and readers switch to it
when its record appears.

Versions take turns in two folders and changes in a ring of folders, each
overwritten when its turn comes. Rows that were deleted or changed thus leave
the disk after two merges, while a batch that is retried always finds the
version and the changes it started from. Of a deleted row only its key and the
place of its delete stay, which keep late events from bringing it back.

Brokers redeliver: a copy of an old event can arrive at a new place long after
the event was merged. Merges therefore also note a digest of every event,
filed under the day of its commit. Copies have the same bytes and so the same
day, and a batch looks up only the days it brings. Within a partition of a
topic events arrive in order, so the first copy has the smallest place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdclake.operators.events import table_events
from cdclake.operators.state import current_state
from cdclake.sources.lake import any_path, path_exists
from cdclake.spec import TableSpec
from cdclake.streaming.sightings import event_digest
from cdclake.streaming.writers import BATCH_COLUMN, refuse_new_checkpoint

DAY_MS = 86_400_000


class CurrentTable:
    """A stream-maintained current table under ``root``; ``merge_every`` is fixed for the table's life."""

    def __init__(self, spark: SparkSession, spec: TableSpec, root: str, merge_every: int = 10):
        self.spark, self.spec, self.merge_every = spark, spec, merge_every
        self.path = f"{root.rstrip('/')}/current/{spec.name}"
        self.checkpoint = f"{root.rstrip('/')}/_checkpoints/current/{spec.name}"
        self.row_schema = f"key_id bigint, partition int, offset bigint, op string, after {spec.wire_schema.simpleString()}"
        self.change_schema = f"event binary, day bigint, {self.row_schema}, {BATCH_COLUMN} bigint"

    def _table(self, name: str, schema: str) -> DataFrame:
        path = f"{self.path}/{name}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _version(self, before: int | None = None) -> tuple[int, int]:
        """The newest merged version (of those before a batch): the last batch in it, and its folder's number."""
        versions = self._table("versions", "upto bigint, slot int")
        if before is not None:
            versions = versions.where(F.col("upto") < before)
        return max((tuple(row) for row in versions.collect()), default=(-1, 1))

    def _rows(self, slot: int, upto: int) -> DataFrame:
        return self._table(f"rows/slot={slot}" if upto >= 0 else "none", self.row_schema)

    def _events_since(self, upto: int, last: int | None = None) -> DataFrame:
        """Changes of later batches, each event once at its smallest place."""
        changes = self._table("changes", self.change_schema).where(F.col(BATCH_COLUMN) > upto)
        if last is not None:
            changes = changes.where(F.col(BATCH_COLUMN) <= last)
        return changes.groupBy("key_id", "event", "day").agg(F.min(F.struct("partition", "offset", "op", "after")).alias("first")).select(
            "event", "day", "key_id", "first.*")

    def _not_merged(self, events: DataFrame, upto: int) -> DataFrame:
        """``events`` without copies of merged ones, which are looked up in the days that ``events`` have."""
        seen = f"{self.path}/events"
        days = ",".join(str(day) for (day,) in events.select("day").distinct().collect())
        if not days or not any_path(self.spark, f"{seen}/day={{{days}}}"):
            return events
        merged = self.spark.read.schema("event binary, day bigint, upto bigint").option("basePath", seen).parquet(f"{seen}/day={{{days}}}")
        return events.join(merged.where(F.col("upto") <= upto).select("event"), "event", "left_anti")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        upto, slot = self._version(before=batch_id)
        day = F.coalesce(F.floor(F.col("source_ts_ms") / DAY_MS), F.lit(0)).cast("bigint")
        events = table_events(batch, self.spec).select(
            event_digest("key", "value").alias("event"), day.alias("day"), "key_id", "partition", "offset", "op", "after")
        new = self._not_merged(events.persist(), upto) if upto >= 0 else events
        new.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{self.path}/changes/slot={batch_id % (2 * self.merge_every)}")
        events.unpersist()
        if batch_id - upto >= self.merge_every:
            self._merge(upto, slot, batch_id)

    def _merge(self, upto: int, slot: int, batch_id: int) -> None:
        """Write the version that includes ``batch_id`` in the folder that ``slot`` leaves free."""
        events, free = self._events_since(upto, batch_id), 1 - slot
        (events.select("event", "day", F.lit(batch_id).alias("upto")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "upto").parquet(f"{self.path}/events"))
        latest = F.max_by(F.struct("partition", "offset", "op", "after"), F.struct("offset", "partition"))
        rows = self._rows(slot, upto).unionByName(events.drop("event", "day")).groupBy("key_id").agg(latest.alias("last")).select("key_id", "last.*")
        rows.withColumn("after", F.when(F.col("op") != "d", F.col("after"))).write.mode("overwrite").parquet(f"{self.path}/rows/slot={free}")
        self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("upto")).write.mode("overwrite").parquet(f"{self.path}/versions/slot={free}")

    def start(self, messages: DataFrame, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
        refuse_new_checkpoint(self.spark, f"{self.path}/changes", self.checkpoint, "slot=[0-9]*")
        return (
            messages.filter(F.col("topic") == self.spec.topic()).writeStream
            .queryName(name or f"current_{self.spec.name}")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.apply_batch)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def read(self) -> DataFrame:
        """The current rows (deleted keys left out), in logical types."""
        upto, slot = self._version()
        return current_state(self._rows(slot, upto).unionByName(self._events_since(upto).drop("event", "day")), self.spec)
