"""Previous row, next row and running sums per key, without hot-key skew.

``Window.partitionBy(key)`` sends every row of a key to one task, and one
record (a monitoring patient) can hold a large share of all changes. Here
the rows are range-partitioned on (key, order) instead, so a hot key's rows
spread over several consecutive tasks. Neighbours and running sums are
computed per (task, key) and then stitched across task boundaries using a
small table of the keys that open or close a task - at most two per task,
so its size is bounded by the partition count, and adaptive execution
broadcasts it when its bytes allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence(df: DataFrame, key: str, order_cols: list[str], carry: list[str],
             weight: Column | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``_prev`` / ``_next`` (structs of ``order_cols + carry`` of the
    neighbouring rows of the same key, null at the ends) and ``_running``
    (inclusive running sum of ``weight`` per key; 1 per row by default).

    ``order_cols`` must order rows of a key totally. The laid-out rows are
    checkpointed so every use sees the same task of each row. Without
    ``partitions`` the session's shuffle partitions apply, merged by adaptive
    execution where the rows are few.
    """
    payload = F.struct(*[F.col(c) for c in [*order_cols, *carry]])
    laid = (
        df.withColumn("_w", (weight if weight is not None else F.lit(1)).cast("bigint"))
        .withColumn("_payload", payload)
        .repartitionByRange(*([partitions] if partitions else []), key, *order_cols)
        .sortWithinPartitions(key, *order_cols)
        .withColumn("_task", F.spark_partition_id())
        .checkpoint()
    )
    local = Window.partitionBy("_task", key).orderBy(*order_cols)
    running = local.rowsBetween(Window.unboundedPreceding, 0)
    stepped = laid.select(
        "*",
        F.lag("_payload").over(local).alias("_lprev"),
        F.lead("_payload").over(local).alias("_lnext"),
        F.sum("_w").over(running).alias("_lrun"),
    )
    runs = laid.groupBy("_task", key).agg(
        F.min("_payload").alias("_first"), F.max("_payload").alias("_last"), F.sum("_w").alias("_wsum")
    )
    ends = laid.groupBy("_task").agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    on_edge = (runs["_task"] == ends["_task"]) & ((runs[key] == ends["_lo"]) | (runs[key] == ends["_hi"]))
    edge_runs = runs.join(ends, on_edge).select(runs["_task"], runs[key], "_first", "_last", "_wsum")
    across = Window.partitionBy(key).orderBy("_task")
    stitched = edge_runs.select(
        "_task", key,
        F.lag("_last").over(across).alias("_bprev"),
        F.lead("_first").over(across).alias("_bnext"),
        F.coalesce(F.sum("_wsum").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"),
    )
    joined = stepped.join(stitched.checkpoint(), ["_task", key], "left")
    return joined.select(
        *df.columns,
        F.coalesce("_lprev", "_bprev").alias("_prev"),
        F.coalesce("_lnext", "_bnext").alias("_next"),
        (F.col("_lrun") + F.coalesce("_base", F.lit(0))).alias("_running"),
    )
