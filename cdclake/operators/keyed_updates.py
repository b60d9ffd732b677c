"""Keyed updates on tables that have no UPDATE statement.

Parquet tables cannot be updated in place; an update is a new version of
the table: rows whose key is in a key set get a new value, the others keep
theirs. Comparing the two versions (``operators.diff``) turns the update
into change events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_by_keys(table: DataFrame, keys: DataFrame, key: str, column: str, value: Column) -> DataFrame:
    """Set ``column`` to ``value`` (a constant or an expression over the row,
    such as ``~col("is_active")``) for rows whose key is in ``keys``.

    Adds ``_updated``: whether the row was hit. The key set is de-duplicated
    and left-joined, so repeated keys hit a row once.
    """
    hits = keys.select(key).distinct().withColumn("_updated", F.lit(True))
    joined = table.join(hits, key, "left").withColumn("_updated", F.coalesce("_updated", F.lit(False)))
    return joined.select(
        *[F.when(F.col("_updated"), value).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
          for c in table.columns],
        "_updated",
    )


def rows_updated(updated: DataFrame) -> DataFrame:
    """How many rows an update hit."""
    return updated.agg(F.count_if("_updated").alias("rows_updated"))
