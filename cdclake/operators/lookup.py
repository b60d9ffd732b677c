"""Left joins of child rows to their parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of the parent that has the same ``key``, null where there is none.

    A null key matches nothing, but a plain join sends all such rows to one
    task. Here rows are also joined by a hash, of the key or, where it is null,
    of the whole row, which spreads them. Parents with very many children are
    left to adaptive execution, which splits them.
    """
    spread = F.when(F.col(key).isNull(), F.xxhash64("*")).otherwise(F.xxhash64(key))
    return rows.withColumn("_spread", spread).join(parents.withColumn("_spread", F.xxhash64(key)), [key, "_spread"], "left").drop("_spread")
