"""Session settings and the shared work folder.

Jobs that write lake tables, checkpoints or quarantines put them under the
folder the cluster names in ``spark.checkpoint.dir`` (shared storage visible
to every executor), in a fresh sub-folder per run. The library never picks a
machine-local folder by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job relies on.

    Zone-less timestamps are converted to and from epoch numbers; a UTC
    session keeps those conversions exact. Adaptive execution re-plans joins
    and splits skewed partitions at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{checkpoint_root(spark)}/cdclake-{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, for results that later steps use again and again."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
