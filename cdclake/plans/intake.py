"""Lab results received from outside: catalogue lookup, validation, id
assignment and insertion with a create event per inserted row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.operators.encode import encode_rows
from cdclake.operators.lookup import left_lookup
from cdclake.operators.ranking import dense_number
from cdclake.plans.common import APPOINTMENTS, LAB_RESULTS, PATIENTS, current, read_table
from cdclake.session import configure, fresh_dir, written

DEFAULT_CATALOGUE = "standard"
INTAKE_COLUMNS = ["intake_ref", "appointment_id", "patient_id", "test_name", "result_value",
                  "unit", "recorded_at", "received_at"]


def normalized_test(col: Column) -> Column:
    """Test names match after trimming blanks and lower-casing."""
    return F.lower(F.trim(col))


def catalogue(spark: SparkSession, data_dir: str, name: str = DEFAULT_CATALOGUE) -> DataFrame:
    """Unit and normal range per test of one catalogue (a small reference table)."""
    tests = read_table(spark, data_dir, "lab_tests").filter(F.col("catalogue") == name)
    return tests.select(
        normalized_test(F.col("test_name")).alias("test_name"), "unit", "reference_min", "reference_max"
    ).dropDuplicates(["test_name"])


def _intake(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "lab_intake")


def lab_reference_ranges(spark: SparkSession, data_dir: str, catalogue_name: str = DEFAULT_CATALOGUE) -> DataFrame:
    """Each intake row with unit and range from the chosen catalogue."""
    rows = _intake(spark, data_dir).select("intake_ref", normalized_test(F.col("test_name")).alias("test_name"))
    return rows.join(catalogue(spark, data_dir, catalogue_name), "test_name", "left").select(
        "intake_ref", "test_name", "unit", "reference_min", "reference_max"
    )


def validated_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct intake ref with its first refusal reason (null if valid).

    A ref whose rows differ is a ``conflict``; otherwise its single row is
    checked against current appointments, current patients and the
    catalogue. The per-ref grouping combines map-side.
    """
    intake = _intake(spark, data_dir).filter(F.col("intake_ref").isNotNull())
    row = F.struct(*[F.col(c) for c in INTAKE_COLUMNS])
    per_ref = intake.groupBy("intake_ref").agg(
        F.min(row).alias("_row"), (~F.min(row).eqNullSafe(F.max(row))).alias("_conflict")
    ).select("intake_ref", "_conflict", *[F.col("_row")[c].alias(c) for c in INTAKE_COLUMNS if c != "intake_ref"])
    appts = current(spark, data_dir, APPOINTMENTS).select(
        "appointment_id", F.col("patient_id").alias("_appt_patient"), F.lit(True).alias("_has_appt")
    )
    patients = current(spark, data_dir, PATIENTS).select("patient_id", F.lit(True).alias("_has_patient"))
    tests = catalogue(spark, data_dir).select(
        F.col("test_name").alias("_test"), "reference_min", "reference_max",
        F.col("unit").alias("_cat_unit"), F.lit(True).alias("_has_test"),
    )
    joined = (
        left_lookup(left_lookup(per_ref, appts, "appointment_id"), patients, "patient_id")
        .join(tests, normalized_test(F.col("test_name")) == F.col("_test"), "left")
    )
    reason = (
        F.when(F.col("_conflict"), F.lit("conflict"))
        .when(F.col("appointment_id").isNull() | F.col("_has_appt").isNull(), F.lit("no_appointment"))
        .when(F.col("patient_id").isNotNull() & F.col("_has_patient").isNull(), F.lit("unknown_patient"))
        .when(F.col("_has_test").isNull(), F.lit("unknown_test"))
        .when(F.col("result_value").isNull(), F.lit("no_value"))
    )
    return joined.withColumn("reason", reason)


def intake_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validity and first refusal reason per intake.

    Every received row of an invalid intake is quarantined with the reason,
    all rows of a conflict included.
    """
    checked = written(validated_intake(spark, data_dir).select("intake_ref", "reason"), "intake-reasons")
    path = out_dir or f"{fresh_dir(spark, 'intake')}/quarantine"
    refused = _intake(spark, data_dir).join(checked.filter(F.col("reason").isNotNull()), "intake_ref")
    refused.select(*INTAKE_COLUMNS, "reason").write.mode("overwrite").parquet(path)
    return checked.select("intake_ref", F.col("reason").isNull().alias("valid"), "reason")


def assigned_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh result ids for every distinct intake ref, continuing after the largest id."""
    largest = current(spark, data_dir, LAB_RESULTS).agg(F.max("result_id")).first()[0] or 0
    refs = _intake(spark, data_dir).filter(F.col("intake_ref").isNotNull()).select("intake_ref").distinct()
    return dense_number(refs, [], ["intake_ref"], "result_id", start=largest + 1)


def assign_lab_result_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dense new result id per distinct intake ref, in code-point order."""
    return assigned_ids(spark, data_dir).select("intake_ref", "result_id")


def insert_lab_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert valid intakes into the lab results table and emit a create event each.

    The table (current state) is written, the inserted rows appended, and
    their change events written beside it.
    """
    root = out_dir or fresh_dir(spark, "insert")
    valid = validated_intake(spark, data_dir).filter(F.col("reason").isNull())
    ids = assigned_ids(spark, data_dir)
    rows = valid.join(ids, "intake_ref").select(
        "result_id",
        F.coalesce("patient_id", "_appt_patient").alias("patient_id"),
        "appointment_id",
        normalized_test(F.col("test_name")).alias("test_name"),
        "result_value",
        F.col("_cat_unit").alias("unit"),
        "reference_min", "reference_max",
        ((F.col("result_value") < F.col("reference_min")) | (F.col("result_value") > F.col("reference_max"))).alias("is_abnormal"),
        "recorded_at",
    )
    rows.write.mode("overwrite").parquet(f"{root}/inserted")
    inserted = spark.read.parquet(f"{root}/inserted")
    current(spark, data_dir, LAB_RESULTS).write.mode("overwrite").parquet(f"{root}/lab_results")
    inserted.write.mode("append").parquet(f"{root}/lab_results")
    encode_rows(inserted, LAB_RESULTS, "c").write.mode("overwrite").parquet(f"{root}/events")
    return inserted
