"""Data-quality check rows.

Every check yields rows of ``group, check, subject, observed, expected,
passed``; a report is a union of such rows plus an overall verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ("group", "check", "subject", "observed", "expected", "passed")


def check_rows(df: DataFrame, group: str, check: str, subject: Column, observed: Column,
               expected, rule: str) -> DataFrame:
    """Turn one observation per row into a check row; ``rule`` is ``==`` or ``>=``."""
    exp = F.lit(expected).cast("bigint") if not isinstance(expected, Column) else expected.cast("bigint")
    obs = observed.cast("bigint")
    passed = (obs == exp) if rule == "==" else (obs >= exp)
    return df.select(
        F.lit(group).alias("group"), F.lit(check).alias("check"), subject.cast("string").alias("subject"),
        obs.alias("observed"), exp.alias("expected"), F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def failed_check(spark, group: str, check: str, subject: str, expected) -> DataFrame:
    """The row of a check that could not run: observed null, not passed."""
    return spark.createDataFrame(
        [(group, check, subject, None, expected, False)],
        "group string, check string, subject string, observed bigint, expected bigint, passed boolean",
    )


def overall(rows: DataFrame) -> DataFrame:
    """Append the verdict row: passed rows over all rows, true when all passed."""
    verdict = rows.agg(
        F.count_if("passed").alias("observed"), F.count(F.lit(1)).alias("expected"),
    ).select(
        F.lit("summary").alias("group"), F.lit("overall").alias("check"), F.lit("all").alias("subject"),
        "observed", "expected", (F.col("observed") == F.col("expected")).alias("passed"),
    )
    return rows.unionByName(verdict)
