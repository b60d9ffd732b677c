"""Alerts on newly abnormal lab results, kept right however events arrive.

A result alerts at its earliest abnormal event, with the doctor of its
appointment and the patient's phone number as they stood then. Events may
arrive late and in any order, so an alert can only be right for what has
arrived. Every micro-batch stores its events and works out anew the results
that they touch: those with lab events in the batch and those whose
appointment or patient has any. Only alerts that differ from the stored ones
are written, one folder per batch, and the last one of a result counts.

Stored events are filed by a hash of their key, so a small batch reads few
files. A retried batch replaces its own folders and compares itself with
earlier batches only, so no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdclake.functions.wire import millis_to_timestamp
from cdclake.operators.as_of import latest_before
from cdclake.session import written
from cdclake.spec import APPOINTMENTS, LAB_RESULTS, PATIENTS, clinical_topics
from cdclake.streaming.event_history import EventHistory
from cdclake.streaming.sightings import Sightings
from cdclake.streaming.writers import BATCH_COLUMN, refuse_new_checkpoint

FIELDS = {
    LAB_RESULTS: ("patient_id", "appointment_id", "test_name", "result_value", "is_abnormal"),
    APPOINTMENTS: ("doctor_name", "department"),
    PATIENTS: ("phone",),
}
DETAILS = "patient_id bigint, test_name string, result_value double, doctor_name string, department string, phone string"
ALERT_SCHEMA = f"result_id bigint, ts bigint, appointment_id bigint, {DETAILS}"


def alerts_of(labs: DataFrame, appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """Alerts of lab events, with their parents as of that time; all three as ``EventHistory.of`` gives them."""
    first = labs.where("value.is_abnormal").groupBy("key").agg(F.min_by(F.struct("ts", "value"), F.struct("ts", "place")).alias("at"))
    alerts = first.where("at.value.op <> 'r'").select(F.col("key").alias("result_id"), "at.ts", "at.value.*").drop("op", "is_abnormal")
    for parents, key in ((appointments, "appointment_id"), (patients, "patient_id")):
        found = latest_before(alerts.select(F.col("result_id").alias("id"), F.col(key).alias("key"), "ts"), parents)
        fields = [name for name in parents.schema["value"].dataType.names if name != "op"]
        standing = F.when(F.col("value.op") != "d", F.col("value"))
        alerts = alerts.join(found.select(F.col("id").alias("result_id"), *[standing[name].alias(name) for name in fields]), "result_id")
    return alerts


class LabAlerts:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.labs, self.appointments, self.patients = (EventHistory(spark, spec, self.root, fields) for spec, fields in FIELDS.items())
        self.alerts = Sightings(spark, f"{self.root}/alerts", ALERT_SCHEMA)
        self.checkpoint = f"{self.root}/_checkpoints/alerts"

    def _latest(self, before: int | None = None) -> DataFrame:
        """The last stored row per result; one without a time withdraws the alert."""
        stored = self.alerts.read()
        if before is not None:
            stored = stored.where(F.col(BATCH_COLUMN) < before)
        columns = [name for name in stored.columns if name != BATCH_COLUMN]
        return stored.groupBy("result_id").agg(F.max_by(F.struct(*columns), BATCH_COLUMN).alias("row")).select("row.*")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        labs, appointments, patients = (history.write(batch, batch_id) for history in (self.labs, self.appointments, self.patients))
        stored = self._latest(before=batch_id)
        touched = labs
        for parents, key in ((appointments, "appointment_id"), (patients, "patient_id")):
            touched = touched.union(stored.join(parents.withColumnRenamed("key_id", key), key, "left_semi").select("result_id"))
        touched = written(touched.distinct(), "touched")
        events = written(self.labs.of(touched, batch_id), "touched")
        abnormal = events.where("value.is_abnormal")
        parents = [history.of(abnormal.select(F.col(f"value.{key}").alias("key_id")).where("key_id is not null").distinct(), batch_id)
                   for history, key in ((self.appointments, "appointment_id"), (self.patients, "patient_id"))]
        columns = self.alerts.read().drop(BATCH_COLUMN).columns
        now = touched.select(F.col("key_id").alias("result_id")).join(alerts_of(events, *parents), "result_id", "left").select(*columns)
        before = stored.select(F.col("result_id").alias("known"), F.struct(*columns).alias("before"))
        nothing = F.col("before").isNull() & F.col("ts").isNull()
        changed = now.join(before, F.col("result_id") == F.col("known"), "left").where(~F.struct(*columns).eqNullSafe(F.col("before")) & ~nothing)
        self.alerts.write(changed.select(*columns), batch_id)

    def start(self, messages: DataFrame, trigger: dict | None = None, name: str = "lab_alerts") -> StreamingQuery:
        refuse_new_checkpoint(self.spark, self.alerts.path, self.checkpoint)
        return (
            messages.where(F.col("topic").isin(clinical_topics())).writeStream.queryName(name)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.apply_batch)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def read(self) -> DataFrame:
        """One row per alerting result."""
        return self._latest().where("ts is not null").select(
            "result_id", millis_to_timestamp("ts").alias("alerted_at"), "patient_id", "test_name", "result_value", "doctor_name", "department", "phone")
