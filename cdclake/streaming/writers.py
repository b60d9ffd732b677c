"""Micro-batch writers.

``replay_safe_append`` makes a plain append exactly-once: each micro-batch
lands in its own ``batch_id=<n>`` partition folder, written in overwrite
mode, so a batch retried after its write (the checkpoint commit was lost)
replaces its own rows instead of adding them again. Each batch folder gets
the committer's ``_SUCCESS`` record when its write commits. This holds only
while a table keeps its checkpoint: a new checkpoint restarts batch ids and
would overwrite old partitions, so that combination is refused.

Upkeep jobs may move the rows of committed batches to other folders. They
first record up to which batch the table is settled; if one of these comes
again, its rows are there and it is left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.sources.lake import any_path, path_exists

BATCH_COLUMN = "batch_id"
SETTLED = "_settled"


def settle(spark: SparkSession, path: str, upto: int) -> None:
    """Record that the table holds all batches up to one for good."""
    if upto > settled_upto(spark, path):
        spark.range(1).select(F.lit(upto).cast("bigint").alias("upto")).write.mode("append").parquet(f"{path.rstrip('/')}/{SETTLED}")


def settled_upto(spark: SparkSession, path: str) -> int:
    """The last settled batch; -1 for none."""
    records = f"{path.rstrip('/')}/{SETTLED}"
    if not path_exists(spark, records):
        return -1
    return spark.read.schema("upto bigint").parquet(records).agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]


def replay_safe_append(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each non-empty batch exactly once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id > settled_upto(batch.sparkSession, path) and not batch.isEmpty():
            batch.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def refuse_new_checkpoint(spark: SparkSession, table: str, checkpoint: str, folders: str = f"{BATCH_COLUMN}=[0-9]*") -> None:
    """Raise when a table already holds streamed batches but its checkpoint is new."""
    streamed = any_path(spark, f"{table.rstrip('/')}/{folders}")
    if streamed and not path_exists(spark, f"{checkpoint.rstrip('/')}/commits"):
        raise RuntimeError(
            f"{table} already holds micro-batches but checkpoint {checkpoint} is new; "
            "restarting batch ids would overwrite them. Reuse the table's checkpoint."
        )
