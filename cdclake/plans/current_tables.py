"""Current clinical tables rebuilt from the change log, and the rules and
reports that read them.

Every job here starts from the same two steps: fold redelivered copies and
pick the latest event per key (``operators.events`` / ``operators.state``).
Rules are applied to state, never to the log, so a changed or deleted
record's older versions never show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.plans.common import APPOINTMENTS, LAB_RESULTS, PATIENTS, current
from cdclake.session import fresh_dir
from cdclake.sources.lake import overwrite
from cdclake.spec import ADULT_AGE, AS_OF_DATE, DAYS_PER_YEAR, age_years
from cdclake.functions.wire import date_to_days
from cdclake.operators.checks import check_rows


def _written(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    path = out_dir or f"{fresh_dir(spark, 'current')}/{name}"
    return overwrite(df, path)


def current_patients(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the current patients table."""
    return _written(spark, current(spark, data_dir, PATIENTS), "patients", out_dir)


def current_appointments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the current appointments table."""
    return _written(spark, current(spark, data_dir, APPOINTMENTS), "appointments", out_dir)


def current_lab_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the current lab results table."""
    return _written(spark, current(spark, data_dir, LAB_RESULTS), "lab_results", out_dir)


def current_adult_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver patient rule applied to current state."""
    patients = current(spark, data_dir, PATIENTS)
    aged = patients.withColumn("age", age_years(date_to_days("date_of_birth")))
    return aged.filter(F.col("age") >= ADULT_AGE).select(
        "patient_id", "first_name", "last_name", "age", "gender", "is_active"
    )


def current_completed_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments whose current status is exactly ``completed``."""
    return current(spark, data_dir, APPOINTMENTS).filter(F.col("status") == "completed").select(
        "appointment_id", "patient_id", "department", "doctor_name", "status"
    )


def current_abnormal_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab results whose current stored flag is abnormal."""
    return current(spark, data_dir, LAB_RESULTS).filter(F.col("is_abnormal")).select(
        "result_id", "patient_id", "test_name", "result_value", "unit", "reference_min", "reference_max"
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row count per current table (0 for an empty one)."""
    parts = [
        current(spark, data_dir, spec).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(spec.name).alias("table_name"), "row_count")
        for spec in (PATIENTS, APPOINTMENTS, LAB_RESULTS)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of the three state columns, sorted by column then value."""
    def counts(df: DataFrame, column: str) -> DataFrame:
        return (
            df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(column).alias("column_name"), "value", "row_count")
        )

    merged = (
        counts(current(spark, data_dir, APPOINTMENTS), "status")
        .unionByName(counts(current(spark, data_dir, PATIENTS), "is_active"))
        .unionByName(counts(current(spark, data_dir, LAB_RESULTS), "is_abnormal"))
    )
    return merged.orderBy(F.col("column_name"), F.col("value").asc_nulls_first())


def adult_minor_split(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """Total, adult and minor counts of current patients on ``as_of``."""
    born = date_to_days("date_of_birth")
    cutoff = F.unix_date(F.lit(as_of).cast("date")) - ADULT_AGE * DAYS_PER_YEAR
    return current(spark, data_dir, PATIENTS).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(born <= cutoff).alias("adults"),
        F.count_if(born > cutoff).alias("minors"),
    )


def computed_abnormal(value="result_value", low="reference_min", high="reference_max"):
    """Outside ``[low, high]``; both bounds are normal; null if any input is null."""
    v, lo, hi = F.col(value), F.col(low), F.col(high)
    return F.when(v.isNotNull() & lo.isNotNull() & hi.isNotNull(), (v < lo) | (v > hi))


def abnormal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total current lab results, flagged count and percentage."""
    agg = current(spark, data_dir, LAB_RESULTS).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_abnormal")).alias("abnormal")
    )
    return agg.select(
        "total", "abnormal",
        F.try_divide(F.col("abnormal") * 100.0, F.col("total")).alias("abnormal_pct"),
    )


def range_flag_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each current lab value's flag against its stored range."""
    return current(spark, data_dir, LAB_RESULTS).select(
        "result_id", "result_value", "reference_min", "reference_max",
        computed_abnormal().alias("computed_abnormal"),
    )


def abnormal_rate_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal share per test on stored and recomputed flags."""
    labs = current(spark, data_dir, LAB_RESULTS)
    agg = labs.groupBy("test_name").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(F.col("is_abnormal")).alias("stored_abnormal"),
        F.count_if(computed_abnormal()).alias("computed_abnormal"),
    )
    return agg.withColumn("stored_pct", F.try_divide(F.col("stored_abnormal") * 100.0, F.col("results")))


def lab_flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lab results whose stored flag disagrees with value and range."""
    labs = current(spark, data_dir, LAB_RESULTS).withColumn("computed_flag", computed_abnormal())
    return labs.filter(
        F.col("is_abnormal").isNotNull() & F.col("computed_flag").isNotNull()
        & (F.col("is_abnormal") != F.col("computed_flag"))
    ).select(
        "result_id", "test_name", "result_value", "reference_min", "reference_max",
        F.col("is_abnormal").alias("stored_flag"), "computed_flag",
    )


def _labs_with_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    labs = current(spark, data_dir, LAB_RESULTS)
    appts = current(spark, data_dir, APPOINTMENTS).select(
        "appointment_id",
        F.col("patient_id").alias("appointment_patient_id"),
        "department", "scheduled_at", F.col("status").alias("appointment_status"),
    )
    return labs.join(appts, "appointment_id", "inner")


def abnormal_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal lab results per department of their current appointment."""
    return _labs_with_appointments(spark, data_dir).groupBy("department").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(F.col("is_abnormal")).alias("abnormal"),
        F.count_distinct("patient_id").alias("patients"),
    )


def lab_parent_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current lab result with its current appointment's details."""
    joined = _labs_with_appointments(spark, data_dir)
    return joined.select(
        "result_id", "appointment_id",
        F.col("patient_id").alias("lab_patient_id"),
        "appointment_patient_id", "scheduled_at", "appointment_status",
        F.coalesce(F.col("patient_id") == F.col("appointment_patient_id"), F.lit(False)).alias("patient_matches"),
    )


def labs_on_uncompleted_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current labs whose current appointment is not exactly ``completed``."""
    joined = _labs_with_appointments(spark, data_dir)
    return joined.filter(~F.coalesce(F.col("appointment_status") == "completed", F.lit(False))).select(
        "result_id", "appointment_id", "appointment_status"
    )


def department_completion_rates(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """Outcome counts of current past appointments per department."""
    appts = current(spark, data_dir, APPOINTMENTS).filter(
        F.col("scheduled_at") < F.lit(as_of).cast("timestamp_ntz")
    )
    s = F.lower(F.trim(F.col("status")))
    s = F.when(s == "no-show", F.lit("no_show")).otherwise(s)
    agg = appts.groupBy("department").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(s == "completed").alias("completed"),
        F.count_if(s == "cancelled").alias("cancelled"),
        F.count_if(s == "no_show").alias("no_show"),
        F.count_if(s == "scheduled").alias("still_scheduled"),
    )
    return agg.withColumn("completion_rate", F.col("completed") / F.col("appointments"))


def doctor_monthly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments and completed visits per doctor and schedule month."""
    appts = current(spark, data_dir, APPOINTMENTS).filter(
        F.col("doctor_name").isNotNull() & F.col("scheduled_at").isNotNull()
    )
    return appts.groupBy(
        "doctor_name", F.trunc(F.col("scheduled_at").cast("date"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.col("status") == "completed").alias("completed"),
    )


def patient_lab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current patient: visits, completed visits, last visit, labs, abnormal labs.

    Appointments and labs are aggregated per patient first (map-side
    combined), so the joins see one row per patient on each side.
    """
    patients = current(spark, data_dir, PATIENTS).select("patient_id")
    completed = F.col("status") == "completed"
    visits = current(spark, data_dir, APPOINTMENTS).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(completed).alias("completed"),
        F.max(F.when(completed, F.col("scheduled_at"))).alias("last_completed_at"),
    )
    labs = current(spark, data_dir, LAB_RESULTS).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("lab_results"),
        F.count_if(F.col("is_abnormal")).alias("abnormal"),
    )
    out = patients.join(visits, "patient_id", "left").join(labs, "patient_id", "left")
    return out.select(
        "patient_id",
        F.coalesce("appointments", F.lit(0)).alias("appointments"),
        F.coalesce("completed", F.lit(0)).alias("completed"),
        "last_completed_at",
        F.coalesce("lab_results", F.lit(0)).alias("lab_results"),
        F.coalesce("abnormal", F.lit(0)).alias("abnormal"),
    )


def fk_orphan_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows of the current tables whose non-null reference has no current parent."""
    tables = {
        "patients": current(spark, data_dir, PATIENTS),
        "appointments": current(spark, data_dir, APPOINTMENTS),
        "lab_results": current(spark, data_dir, LAB_RESULTS),
    }
    parts = []
    for spec in (APPOINTMENTS, LAB_RESULTS):
        for fk in spec.foreign_keys:
            parents = tables[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
            orphans = tables[spec.name].filter(F.col(fk.column).isNotNull()).join(parents, fk.column, "left_anti")
            counted = orphans.agg(F.count(F.lit(1)).alias("n")).withColumn("subject", F.lit(f"{spec.name}.{fk.column}"))
            parts.append(check_rows(counted, "keys", "fk_orphans", F.col("subject"), F.col("n"), 0, "=="))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_fk_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the current tables for children whose parent is gone."""
    return fk_orphan_checks(spark, data_dir)
