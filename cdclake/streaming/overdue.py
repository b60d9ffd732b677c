"""Alerts on visits that nobody has closed.

A visit that is still marked scheduled falls due some hours after its time,
whether or not another event arrives. So the table stores each alert ahead,
with the moment at which it takes effect, and a reader gets those whose moment
has passed: time alone raises an alert. An event of the appointment before
that moment withdraws it.

A micro-batch works out anew the appointments that it touches and writes their
alerts to a folder of its own. The last list of an appointment counts, so late
events correct alerts and a retried batch neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdclake.functions.wire import micros_to_timestamp
from cdclake.operators.sequence import sequence
from cdclake.session import written
from cdclake.spec import APPOINTMENTS, AS_OF_DATE
from cdclake.streaming.event_history import EventHistory
from cdclake.streaming.sightings import Sightings
from cdclake.streaming.writers import BATCH_COLUMN, refuse_new_checkpoint

PATIENCE_HOURS = 24
HOUR_MICROS = 3_600_000_000
DETAILS = ("patient_id", "doctor_name", "department")
ALERTS = "appointment_id bigint, visits array<struct<scheduled_at: bigint, due: bigint, patient_id: bigint, doctor_name: string, department: string>>"


def _micros(millis: Column) -> Column:
    return F.try_multiply(millis, F.lit(1000).cast("bigint"))


def unclosed_visits(events: DataFrame, hours: int = PATIENCE_HOURS) -> DataFrame:
    """``appointment_id, visits``: what falls due of each appointment, from all its events.

    ``events`` are as ``EventHistory.of`` gives them. An event that marks a
    visit as scheduled falls due ``hours`` after the visit's time, or when it
    comes if that is later, unless another event follows by then. The first
    such event of a visit time counts.
    """
    ordered = sequence(events, "key", ["ts", "place"], [])
    visit, told = F.try_add("value.scheduled_at", F.lit(hours * HOUR_MICROS)), _micros(F.col("ts"))
    due = ordered.where("value.op <> 'd' and value.status = 'scheduled'").where(visit.isNotNull() & told.isNotNull()).withColumn("due", F.greatest(visit, told))
    unclosed = due.where(F.coalesce(_micros(F.col("_next.ts")) > F.col("due"), F.lit(True)))
    alert = F.struct("value.scheduled_at", "due", *[f"value.{name}" for name in DETAILS])
    first = unclosed.groupBy("key", "value.scheduled_at").agg(F.min_by(alert, F.struct("ts", "place")).alias("visit"))
    return first.groupBy(F.col("key").alias("appointment_id")).agg(F.collect_list("visit").alias("visits"))


class OverdueVisits:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, root = spark, root.rstrip("/")
        self.events = EventHistory(spark, APPOINTMENTS, root, (*DETAILS, "scheduled_at", "status"))
        self.alerts = Sightings(spark, f"{root}/overdue", ALERTS)
        self.checkpoint = f"{root}/_checkpoints/overdue"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        touched = self.events.write(batch, batch_id)
        found = unclosed_visits(written(self.events.of(touched, batch_id), "touched"))
        lists = touched.select(F.col("key_id").alias("appointment_id")).join(found, "appointment_id", "left")
        self.alerts.write(lists, batch_id)

    def start(self, messages: DataFrame, trigger: dict | None = None, name: str = "overdue_visits") -> StreamingQuery:
        refuse_new_checkpoint(self.spark, self.alerts.path, self.checkpoint)
        return (
            messages.where(F.col("topic") == APPOINTMENTS.topic()).writeStream.queryName(name)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.apply_batch)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def read(self, clock: str = AS_OF_DATE) -> DataFrame:
        """One row per visit that is overdue by ``clock`` (UTC)."""
        last = F.max_by(F.struct("visits"), BATCH_COLUMN).alias("last")  # in a struct, as an empty list must win, too
        visits = self.alerts.read().groupBy("appointment_id").agg(last).select("appointment_id", F.inline("last.visits"))
        overdue = micros_to_timestamp(F.col("due"))
        return visits.where(overdue <= F.lit(clock).cast("timestamp_ntz")).select(
            "appointment_id", micros_to_timestamp(F.col("scheduled_at")).alias("scheduled_at"), overdue.alias("overdue_at"), *DETAILS)
