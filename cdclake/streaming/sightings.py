"""What earlier micro-batches saw of each change event.

Brokers redeliver, so a stream has to remember events. Every micro-batch adds
one folder, ``batch_id=<n>``, with the events it saw and never touches older
ones. A retried batch replaces its own folder and compares itself with
earlier batches only, so it may stop at any point and run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.sources.lake import path_exists
from cdclake.streaming.writers import BATCH_COLUMN


def event_digest(*columns: Column | str) -> Column:
    """32 bytes that stand for the values of ``columns``, nulls told apart."""
    parts = [F.coalesce(F.sha2((F.col(c) if isinstance(c, str) else c).cast("binary"), 256), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))


class Sightings:
    """A table of one row per event and micro-batch that saw it."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's events; returns them as stored."""
        folder = f"{self.path}/{BATCH_COLUMN}={batch_id}"
        rows.write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def read(self) -> DataFrame:
        """All sightings with their ``batch_id``; none before the first batch."""
        schema = f"{self.schema}, {BATCH_COLUMN} bigint"
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)
