"""Keeping the lake right after its streams have written it.

Bronze and silver only grow, and judge every change when it arrives. The jobs
here erase deleted patients and add patients who have come of age since.
Both can run beside the streams, and a second run changes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.functions.wire import date_to_days
from cdclake.operators.envelope import decode_envelope
from cdclake.operators.state import latest_events
from cdclake.plans.common import PATIENTS, change_log, current, events
from cdclake.session import configure, fresh_dir, written
from cdclake.spec import ADULT_AGE, AS_OF_DATE, DAYS_PER_YEAR, adults_as_of, age_years
from cdclake.streaming.medallion import LAKE_TABLES, backfill, lake_table, read_lake
from cdclake.streaming.rewrite import finish_rewrite, read_batches, rewrite_batches
from cdclake.streaming.writers import BATCH_COLUMN, replay_safe_append


def purge_rows(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Remove the rows of ``keys`` from a lake table; returns ``batch_id``, the key and ``removed_rows``.

    Only micro-batches that hold a key are rewritten. Rows with a null key stay.
    """
    (key,) = keys.columns
    finish_rewrite(spark, path)
    rows = read_batches(spark, path)
    if rows is None:
        return spark.createDataFrame([], f"{BATCH_COLUMN} bigint, {key} bigint, removed_rows bigint")
    found = written(rows.join(keys, key, "left_semi").groupBy(F.col(BATCH_COLUMN).cast("bigint").alias(BATCH_COLUMN), key).agg(
        F.count(F.lit(1)).alias("removed_rows")), "purged")
    batches = [row[0] for row in found.select(BATCH_COLUMN).distinct().collect()]
    if batches:
        rewrite_batches(spark, path, rows.where(F.col(BATCH_COLUMN).isin(batches)).join(keys, key, "left_anti"), batches)
    return found


def purge_deleted_patients(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Erase deleted patients from the six lake tables; report the rows removed per table and patient.

    Patients created again after a delete keep all their rows. Without a
    ``root`` the lake is first filled from the retained log.
    """
    configure(spark)
    if root is None:
        root = fresh_dir(spark, "lake")
        backfill(spark, change_log(spark, data_dir), root)
    deleted = written(latest_events(events(spark, data_dir, PATIENTS)).where("op = 'd'").select(F.col("key_id").alias("patient_id")), "deleted")
    report = spark.createDataFrame([], "layer string, table_name string, patient_id bigint, removed_rows bigint")
    for table in LAKE_TABLES:
        found = purge_rows(spark, table.path(root), deleted).groupBy("patient_id").agg(F.sum("removed_rows").alias("removed_rows"))
        report = report.unionByName(found.select(F.lit(table.layer).alias("layer"), F.lit(table.spec.name).alias("table_name"), "patient_id", "removed_rows"))
    return report


def silver_as_streamed(log: DataFrame) -> DataFrame:
    """Silver patients as a running stream writes them: adults on the day their change arrived."""
    messages = log.where(F.col("topic") == PATIENTS.topic()).select("timestamp", "value")
    decoded = decode_envelope(messages, PATIENTS, with_before=False, with_source=False).where("is_object and after is not null")
    return adults_as_of(F.col("timestamp").cast("date"))(decoded.select("timestamp", "after.*"))


def silver_adults_top_up(spark: SparkSession, data_dir: str, root: str | None = None, as_of: str = AS_OF_DATE) -> DataFrame:
    """Append to silver the current patients who are adults on ``as_of`` and not in it yet; return them.

    The rows form a batch of their own, numbered by the date with a minus sign,
    which no stream uses. A second run leaves it out when it looks for missing
    patients and writes the same batch again. Without a ``root`` silver is first
    filled from the retained log.
    """
    configure(spark)
    path = lake_table("silver", "patients").path(root or fresh_dir(spark, "lake"))
    if root is None:
        replay_safe_append(path)(silver_as_streamed(change_log(spark, data_dir)), 0)
    batch_id, silver = -int(date.fromisoformat(as_of).strftime("%Y%m%d")), read_batches(spark, path)
    patients = current(spark, data_dir, PATIENTS).withColumn("age", age_years(date_to_days("date_of_birth"), as_of)).where(F.col("age") >= ADULT_AGE)
    if silver is not None:
        there = silver.where((F.col(BATCH_COLUMN) != batch_id) & F.col("patient_id").isNotNull()).select("patient_id").distinct()
        patients = patients.join(there, "patient_id", "left_anti")
    missing = written(patients.select(
        "patient_id", "first_name", "last_name", "age", "gender", "is_active",
        F.date_add("date_of_birth", ADULT_AGE * DAYS_PER_YEAR).alias("adult_since")), "adults")
    missing.drop("adult_since").write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
    return missing
