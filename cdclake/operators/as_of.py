"""Looking up a record as it stood at a given time.

Lookups and events are laid out together by key and time, so no step produces
more rows than it reads, however often a record changes. Time is cut into
slices: within a slice the latest event before a lookup streams by, and one row
per key and slice carries the last event over to later slices. A record that
holds a large share of all events thus spreads over its slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_MS = 7 * 86_400_000


def latest_before(lookups: DataFrame, events: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """The ``lookups`` rows (``id, key, ts``) with ``value`` of the key's latest event at or before ``ts``.

    ``events`` has ``key, ts, place, value``: of equal times the largest
    ``place`` is latest. ``value`` is a struct, null where there is no such
    event; null keys and times find nothing.
    """
    kind = dict(events.dtypes)["value"]
    asked = lookups.select("id", "key", "ts", F.lit(1).alias("asks"), F.lit(None).cast(dict(events.dtypes)["place"]).alias("place"), F.lit(None).cast(kind).alias("value"))
    told = events.select(F.lit(None).cast(dict(lookups.dtypes)["id"]).alias("id"), "key", "ts", F.lit(0).alias("asks"), "place", "value")
    rows = told.union(asked).where("key is not null and ts is not null").withColumn("slice", F.floor(F.col("ts") / slice_ms))
    upto = Window.partitionBy("key", "slice").orderBy("ts", "asks", "place").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("value", F.last("value", ignorenulls=True).over(upto)).where("asks = 1")
    ends = rows.groupBy("key", "slice").agg(F.max_by("value", F.when(F.col("asks") == 0, F.struct("ts", "place"))).alias("last"))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("key", "slice", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    answers = found.join(carried, ["key", "slice"]).select("id", F.coalesce("value", "carried").alias("value"))
    return lookups.join(answers, "id", "left")
