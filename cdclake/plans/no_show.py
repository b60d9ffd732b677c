"""No-show risk: learn from past appointments, score future ones.

Past appointments (before the reference date) of the current appointments
table are labelled 1 when they ended as a no-show and 0 when completed or
cancelled. Features are the department, the hour and weekday of the slot,
the patient's age band, whether notes were left, the booking lead time (days
from the appointment's create event to its slot; unknown for rows that only
appear in the initial snapshot), and the patient's own no-show history among
their other past appointments (smoothed towards the overall rate, leaving
the appointment itself out). A logistic regression
from Spark ML is trained on the past and scores every appointment still
scheduled on or after the reference date.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.functions.text import normalize_status
from cdclake.functions.wire import date_to_days, timestamp_to_millis
from cdclake.plans.common import APPOINTMENTS, PATIENTS, current, events
from cdclake.spec import AS_OF_DATE, DAYS_PER_YEAR

OUTCOMES = ("completed", "cancelled", "no_show")
PRIOR_WEIGHT = 5.0
DAY_MS = 86_400_000


def appointment_features(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """Current appointments with outcome label (past ones) and model features."""
    appts = current(spark, data_dir, APPOINTMENTS).withColumn("_status", normalize_status(F.col("status")))
    booked = events(spark, data_dir, APPOINTMENTS).filter(F.col("op") == "c").groupBy(
        F.col("key_id").alias("appointment_id")
    ).agg(F.min("source_ts_ms").alias("_booked_ms"))
    appts = appts.join(booked, "appointment_id", "left")
    patients = current(spark, data_dir, PATIENTS).select(
        "patient_id",
        F.floor((F.unix_date(F.lit(as_of).cast("date")) - date_to_days("date_of_birth")) / DAYS_PER_YEAR).alias("_age"),
    )
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    past = F.col("scheduled_at") < cutoff
    labelled = appts.withColumn(
        "label", F.when(past & F.col("_status").isin(*OUTCOMES), (F.col("_status") == "no_show").cast("double"))
    )
    history = labelled.filter(F.col("label").isNotNull() & F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.sum("label").alias("_ns"), F.count(F.lit(1)).alias("_n")
    )
    base_rate = labelled.filter(F.col("label").isNotNull()).agg(F.avg("label")).first()[0]
    rows = labelled.join(history, "patient_id", "left").join(patients, "patient_id", "left")
    own = F.coalesce(F.col("label"), F.lit(0.0))
    others_ns = F.coalesce(F.col("_ns"), F.lit(0.0)) - own
    others_n = F.coalesce(F.col("_n"), F.lit(0)) - F.col("label").isNotNull().cast("int")
    rate = F.lit(float(base_rate or 0.0))
    return rows.select(
        "appointment_id", "patient_id", "department", "scheduled_at", "_status", "label",
        F.coalesce("department", F.lit("unknown")).alias("department_key"),
        F.hour("scheduled_at").cast("double").alias("hour"),
        F.dayofweek("scheduled_at").cast("double").alias("weekday"),
        F.coalesce(F.least(F.greatest(F.floor(F.col("_age") / 10), F.lit(0)), F.lit(10)), F.lit(-1)).cast("double").alias("age_band"),
        F.col("notes").isNotNull().cast("double").alias("has_notes"),
        F.coalesce(F.greatest(
            (timestamp_to_millis("scheduled_at") - F.col("_booked_ms")) / DAY_MS, F.lit(0.0)
        ), F.lit(-1.0)).alias("lead_days"),
        F.col("_booked_ms").isNotNull().cast("double").alias("has_lead"),
        ((others_ns + PRIOR_WEIGHT * rate) / (others_n + PRIOR_WEIGHT)).alias("patient_rate"),
    ).filter(F.col("scheduled_at").isNotNull())


def no_show_estimator() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="department_key", outputCol="dept_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["dept_idx", "weekday", "age_band"], outputCols=["dept_vec", "weekday_vec", "age_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["dept_vec", "weekday_vec", "age_vec", "hour", "has_notes", "lead_days", "has_lead",
                                   "patient_rate"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def fit(train: DataFrame) -> PipelineModel:
    return no_show_estimator().fit(train.withColumn("age_band", F.col("age_band") + 1))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.withColumn("age_band", F.col("age_band") + 1))
    return scored.withColumn("no_show_probability", vector_to_array("probability")[1])


def no_show_model(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """No-show probability for every appointment still scheduled on or after ``as_of``."""
    features = appointment_features(spark, data_dir, as_of).persist()
    model = fit(features.filter(F.col("label").isNotNull()))
    upcoming = features.filter(
        (F.col("_status") == "scheduled") & (F.col("scheduled_at") >= F.lit(as_of).cast("timestamp_ntz"))
    )
    return score(model, upcoming).select(
        "appointment_id", "patient_id", "department", "scheduled_at", "no_show_probability"
    )
