"""Skew-safe numbering and top-k.

A window partitioned by a handful of groups (three topics, one batch) runs
each group on one task. The helpers below keep every step spread over the
cluster and touch only small, bounded side tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_ROW_BITS = 33


def dense_number(df: DataFrame, group_cols: list[str], order_cols: list[str], name: str,
                 start: Column | int = 0, partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... (plus ``start``) within each group in ``order_cols`` order.

    The rows are range-partitioned and sorted by (group, order), so each
    task holds a contiguous run. A small table of per-task counts (one row
    per task and group present in it) gives each run its base number; it is
    broadcast when its size check passes (it is bounded by tasks x groups, so
    use this for a few groups: topics, tables, one batch). The order columns must make the
    order total within a group.
    """
    keys = [*group_cols, *order_cols]
    laid = df.repartitionByRange(*([partitions] if partitions else []), *keys).sortWithinPartitions(*keys)
    tagged = laid.withColumn("_mono", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_task", F.shiftright("_mono", _ROW_BITS)).withColumn(
        "_idx", F.col("_mono").bitwiseAND((1 << _ROW_BITS) - 1)
    ).checkpoint()
    runs = tagged.groupBy("_task", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    bases = runs.select("_task", *group_cols, "_base", "_first").checkpoint()
    joined = tagged.join(bases, ["_task", *group_cols])
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = joined.withColumn(name, (F.col("_base") + F.col("_idx") - F.col("_first") + start_col).cast("bigint"))
    return numbered.drop("_mono", "_task", "_idx", "_base", "_first")


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int, name: str = "rank",
          fanout: int | None = None, bucket_key: Column | None = None) -> DataFrame:
    """The first ``k`` rows per group in ``order``, ranked 1..k.

    Candidates are cut to ``k`` per (group, hash bucket) first, so the final
    per-group ranking sees at most ``k * fanout`` rows whatever the group
    size; ``fanout`` defaults to the cluster's parallelism (at least 64).
    """
    fanout = fanout or max(64, df.sparkSession.sparkContext.defaultParallelism)
    bucket = F.pmod(F.xxhash64(bucket_key if bucket_key is not None else F.struct(*df.columns)), F.lit(fanout))
    staged = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    cut = staged.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return cut.withColumn(name, F.row_number().over(final)).filter(F.col(name) <= k)
