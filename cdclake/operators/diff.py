"""Differences between two versions of a keyed table, as change events.

A full outer join on the key pairs each old row with its new row; rows are
compared on all columns with null equal to null. Keys are unique on both
sides, so the join shuffles evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_keyed(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key that differs: ``key, op, changed_columns`` and the new row's columns.

    ``op`` is ``c`` (only in new), ``d`` (only in old) or ``u`` (both, some
    column unequal). ``changed_columns`` lists unequal columns in table order,
    comma-separated, for ``u`` only. Unchanged keys give no row.
    """
    others = [c for c in columns if c != key]
    o = old.select(key, F.struct(*others).alias("_old"))
    n = new.select(key, F.struct(*others).alias("_new"))
    joined = o.join(n, key, "full_outer")
    op = (
        F.when(F.col("_old").isNull(), F.lit("c"))
        .when(F.col("_new").isNull(), F.lit("d"))
        .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("u"))
    )
    changed = F.concat_ws(",", *[
        F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in others
    ])
    out = joined.withColumn("op", op).filter(F.col("op").isNotNull())
    return out.select(
        key, "op",
        F.when(F.col("op") == "u", changed).alias("changed_columns"),
        *[F.col("_new")[c].alias(c) for c in others],
    )
