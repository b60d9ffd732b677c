"""Change events of one table, with redelivered copies folded.

Brokers redeliver: exact repeated rows, and runs of messages re-sent after a
restart at new offsets. Messages with equal topic, key and value bytes are
one event, placed at the smallest (partition, offset) of its copies.

Folding shuffles once by the hash of (key, value) - so a hot record, one
key with many distinct changes, spreads over all tasks - and then runs two
hash aggregations in place: the smallest offset per partition, then the
offset of the smallest partition. Both keep fixed-width buffers, so no sort
of the raw bytes is needed. The hash tables hold the messages themselves, so
the number of tasks follows the bytes to fold and a task's memory stays the
same however long the log is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdclake.operators.envelope import decode_envelope, is_change_event, key_id
from cdclake.spec import TableSpec


TASK_BYTES = 32 << 20
LEAST_TASK_BYTES = 1 << 20


def fold_tasks(messages: DataFrame) -> int:
    """Tasks among which to spread messages: all cores, unless they are few, and more once a task's share is full."""
    size = messages.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, size // LEAST_TASK_BYTES), -(-size // TASK_BYTES))


def fold_by(messages: DataFrame, identity: list[str]) -> DataFrame:
    """One row per distinct ``identity`` at its smallest (partition, offset),
    with ``copies``: the number of rows folded into it."""
    per_partition = (
        messages.repartition(fold_tasks(messages), *identity)
        .groupBy(*identity, "partition")
        .agg(F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies"))
    )
    return per_partition.groupBy(*identity).agg(
        F.min("partition").alias("partition"),
        F.min_by("offset", "partition").alias("offset"),
        F.sum("copies").alias("copies"),
    )


def fold_copies(messages: DataFrame) -> DataFrame:
    """One row per event: ``topic, key, value, partition, offset, copies``.

    Non-null values are grouped by (topic, key, value), null keys being equal;
    tombstones (null values) are grouped by (topic, partition, offset) only.
    """
    live = fold_by(messages.filter(F.col("value").isNotNull()), ["topic", "key", "value"]).select(
        "topic", "key", "value", "partition", "offset", "copies"
    )
    tombstones = (
        messages.filter(F.col("value").isNull())
        .groupBy("topic", "partition", "offset")
        .agg(F.first("key").alias("key"), F.count(F.lit(1)).alias("copies"))
        .select("topic", "key", F.lit(None).cast("binary").alias("value"), "partition", "offset", "copies")
    )
    return live.unionByName(tombstones)


def table_events(change_log: DataFrame, spec: TableSpec, topic: str | None = None) -> DataFrame:
    """Folded, decoded change events of one table.

    Keeps messages whose key holds the table's integer key (``key_id``) and
    whose value is a JSON object with op ``r``, ``c``, ``u`` or ``d`` and an
    object ``after`` unless a delete. Columns: ``key_id, partition, offset,
    op, ts_ms, source_ts_ms, snapshot, before, after, copies`` and the raw
    ``key`` / ``value``; ``before`` is left unparsed (null), as state and
    history read only ``after``.
    """
    topic = topic or spec.topic()
    messages = change_log.filter((F.col("topic") == topic) & F.col("value").isNotNull())
    folded = fold_by(messages, ["key", "value"])
    decoded = decode_envelope(folded, spec, with_before=False).withColumn("key_id", key_id(spec))
    return decoded.filter(is_change_event(F.col("key_id"))).select(
        "key_id", "partition", "offset", "op", "ts_ms", "source_ts_ms", "snapshot",
        "before", "after", "copies", "key", "value",
    )
