"""Jobs that run the bronze/silver streams and check the lake they write.

The streams read the retained change log (``change_log.parquet`` in the
data folder) as a file stream; a Kafka source of the same topics works the
same way. Each run writes under a fresh folder of the shared work area
unless a lake root is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.operators.checks import check_rows
from cdclake.plans.common import APPOINTMENTS, change_log, current
from cdclake.session import configure, fresh_dir
from cdclake.sources.change_log import retained_log_files, stream_change_log
from cdclake.sources.lake import has_commit_record
from cdclake.streaming.medallion import (
    LAKE_TABLES, await_all, backfill, lake_table, read_lake, row_counts, run_streams, start,
)
from cdclake.streaming.writers import replay_safe_append


def _run(spark: SparkSession, data_dir: str, root: str, tables):
    folder, glob = retained_log_files(spark, data_dir)
    return run_streams(spark, folder, root, tables, glob)


def _root(spark: SparkSession, root: str | None) -> str:
    configure(spark)
    return root or fresh_dir(spark, "lake")


def _one(spark: SparkSession, data_dir: str, layer: str, table: str, root: str | None) -> DataFrame:
    root = _root(spark, root)
    t = lake_table(layer, table)
    _run(spark, data_dir, root, [t])
    return read_lake(spark, t, root)


def stream_bronze_patients(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the patients topic into bronze/patients; return the table."""
    return _one(spark, data_dir, "bronze", "patients", root)


def stream_bronze_appointments(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the appointments topic into bronze/appointments; return the table."""
    return _one(spark, data_dir, "bronze", "appointments", root)


def stream_bronze_lab_results(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the lab_results topic into bronze/lab_results; return the table."""
    return _one(spark, data_dir, "bronze", "lab_results", root)


def stream_silver_adult_patients(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream adult patient images into silver/patients; return the table."""
    return _one(spark, data_dir, "silver", "patients", root)


def stream_silver_completed_appointments(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream completed appointment images into silver/appointments; return the table."""
    return _one(spark, data_dir, "silver", "appointments", root)


def stream_silver_abnormal_lab_results(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream flagged lab images into silver/lab_results; return the table."""
    return _one(spark, data_dir, "silver", "lab_results", root)


def bronze_silver_streams(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the six streams from one entry point; report rows per lake table."""
    root = _root(spark, root)
    _run(spark, data_dir, root, LAKE_TABLES)
    return row_counts(spark, root)


def backfill_lake_from_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the six tables in one batch run from the retained log."""
    root = _root(spark, root)
    backfill(spark, change_log(spark, data_dir), root)
    return row_counts(spark, root)


def silver_row_checks(spark: SparkSession, root: str) -> DataFrame:
    """Each silver table holds committed rows (0 when missing or uncommitted)."""
    parts = []
    for t in LAKE_TABLES:
        if t.layer != "silver":
            continue
        committed = has_commit_record(spark, t.path(root))
        rows = read_lake(spark, t, root).agg(F.count(F.lit(1)).alias("n")) if committed else \
            spark.createDataFrame([(0,)], "n bigint")
        parts.append(check_rows(rows.withColumn("subject", F.lit(t.spec.name)), "lake", "silver_rows",
                                F.col("subject"), F.col("n"), 1, ">="))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_lake_layer(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """After the six streams ran, each silver table holds committed data."""
    root = _root(spark, root)
    _run(spark, data_dir, root, LAKE_TABLES)
    return silver_row_checks(spark, root)


def replay_safe_bronze_append(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream bronze lab results with every micro-batch written twice, as after
    a failure between write and commit; return the table: the retries must not add rows."""
    root, t = _root(spark, root), lake_table("bronze", "lab_results")
    write = replay_safe_append(t.path(root))

    def twice(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        write(batch, batch_id)

    await_all([start(spark, t, stream_change_log(spark, *retained_log_files(spark, data_dir)), root, write=twice)])
    return read_lake(spark, t, root)


def stale_silver_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments silver shows as completed that are not currently completed."""
    silver = lake_table("silver", "appointments").rows(change_log(spark, data_dir))
    counts = silver.filter(F.col("appointment_id").isNotNull()).groupBy("appointment_id").agg(
        F.count(F.lit(1)).alias("silver_rows")
    )
    now = current(spark, data_dir, APPOINTMENTS).select("appointment_id", F.col("status").alias("current_status"))
    joined = counts.join(now, "appointment_id", "left")
    return joined.filter(~F.coalesce(F.col("current_status") == "completed", F.lit(False))).select(
        "appointment_id", "current_status", "silver_rows"
    )
