"""Patient-level analytics: probable duplicate registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.operators.linkage import connected_groups
from cdclake.plans.common import APPOINTMENTS, LAB_RESULTS, PATIENTS, current


def identity_tokens(patients: DataFrame) -> DataFrame:
    """One row per (patient, identifier): email trimmed and lower-cased, phone
    as its digits; empty values link nothing."""
    email = F.lower(F.trim(F.col("email")))
    phone = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    by_email = patients.filter(email.isNotNull() & (email != "")).select(
        "patient_id", F.concat(F.lit("email:"), email).alias("token")
    )
    by_phone = patients.filter(phone.isNotNull() & (phone != "")).select(
        "patient_id", F.concat(F.lit("phone:"), phone).alias("token")
    )
    return by_email.unionByName(by_phone)


def patient_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patients probably registered twice, grouped transitively."""
    tokens = identity_tokens(current(spark, data_dir, PATIENTS))
    groups = connected_groups(tokens, "patient_id", "token")
    return groups.filter(F.col("group_size") >= 2).select(
        F.col("node").alias("patient_id"), "group_id", "group_size"
    )


def patient_merge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging each duplicate group into its smallest id would move:
    one row per current appointment or lab result of a non-surviving member,
    ``child_table, child_id, from_patient_id, to_patient_id``."""
    groups = patient_duplicate_groups(spark, data_dir)
    moving = groups.filter(F.col("patient_id") != F.col("group_id")).select(
        "patient_id", F.col("group_id").alias("to_patient_id")
    )
    appts = current(spark, data_dir, APPOINTMENTS).select(
        F.lit("appointments").alias("child_table"), F.col("appointment_id").alias("child_id"), "patient_id"
    )
    labs = current(spark, data_dir, LAB_RESULTS).select(
        F.lit("lab_results").alias("child_table"), F.col("result_id").alias("child_id"), "patient_id"
    )
    children = appts.unionByName(labs)
    return children.join(moving, "patient_id").select(
        "child_table", "child_id", F.col("patient_id").alias("from_patient_id"), "to_patient_id"
    )


def patient_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested record per current patient, with all appointments and lab results.

    Each child table is gathered into one sorted list per patient before it
    meets the patients, so the two lists never multiply each other.
    """
    patients = current(spark, data_dir, PATIENTS).select("patient_id", "first_name", "last_name", "date_of_birth")
    for spec in (APPOINTMENTS, LAB_RESULTS):
        rows = current(spark, data_dir, spec).where("patient_id is not null")
        record = F.struct(spec.key, *[name for name in spec.column_names if name not in (spec.key, "patient_id")])
        lists = rows.groupBy("patient_id").agg(F.sort_array(F.collect_list(record)).alias(spec.name))
        empty = F.array().cast(lists.schema[spec.name].dataType)
        patients = patients.join(lists, "patient_id", "left").withColumn(spec.name, F.coalesce(spec.name, empty))
    return patients


def abnormal_without_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal lab results after which the patient has no further visit, held or planned.

    A visit later than the result exists exactly if the patient's latest visit
    is later, so each patient's latest time is compared instead of all pairs.
    """
    visits = current(spark, data_dir, APPOINTMENTS).where(F.lower(F.trim("status")).isin("completed", "scheduled"))
    latest = visits.where("patient_id is not null").groupBy("patient_id").agg(F.max("scheduled_at").alias("last_visit"))
    patients = current(spark, data_dir, PATIENTS).select("patient_id", "phone").join(latest, "patient_id", "left")
    labs = current(spark, data_dir, LAB_RESULTS).where("is_abnormal and recorded_at is not null and patient_id is not null")
    return labs.join(patients, "patient_id").where("last_visit is null or last_visit <= recorded_at").select(
        "result_id", "patient_id", "test_name", "recorded_at", "phone")
