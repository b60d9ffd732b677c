"""Current state of a keyed table, rebuilt from its change events.

The latest event per key wins (largest offset); a winning delete means no
row. The pick is ``max_by`` in one aggregation, which combines map-side:
a record changed millions of times sends one partial row per input partition
to the shuffle, not millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdclake.functions.wire import wire_to_logical
from cdclake.spec import TableSpec


def logical_columns(spec: TableSpec, image: str = "after", key: Column | None = None) -> list[Column]:
    """The spec's columns decoded from a wire image, the key optionally replaced."""
    cols = []
    for name, kind in spec.columns:
        if name == spec.key and key is not None:
            cols.append(key.alias(name))
        else:
            cols.append(wire_to_logical(F.col(image)[name], kind).alias(name))
    return cols


def latest_events(events: DataFrame, key: str = "key_id") -> DataFrame:
    """The last event per key by (offset, partition): ``key_id, op, after``."""
    return (
        events.groupBy(key)
        .agg(F.max_by(F.struct("op", "after"), F.struct("offset", "partition")).alias("_w"))
        .select(key, F.col("_w.op").alias("op"), F.col("_w.after").alias("after"))
    )


def current_state(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Current rows of a table in logical types, the key taken from the message key."""
    latest = latest_events(events)
    return latest.filter(F.col("op") != "d").select(*logical_columns(spec, key=F.col("key_id")))


def state_as_of(events: DataFrame, spec: TableSpec, as_of_millis: int) -> DataFrame:
    """Rows as they stood at a commit time (epoch ms); events without one are ignored."""
    visible = events.filter(F.col("source_ts_ms").isNotNull() & (F.col("source_ts_ms") <= as_of_millis))
    return current_state(visible, spec)
