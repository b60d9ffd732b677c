"""Jobs over the nightly appointment extracts and requested edits.

Extracts are full copies of the appointments table; comparing two of them
yields change events, and comparing one with the state rebuilt from the
change log reconciles the two sources.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdclake.functions.text import sample_order_key
from cdclake.operators.diff import diff_keyed
from cdclake.operators.encode import encode_rows
from cdclake.operators.keyed_updates import update_by_keys
from cdclake.operators.ranking import dense_number
from cdclake.operators.state import state_as_of
from cdclake.plans.common import APPOINTMENTS, events, read_table
from cdclake.session import configure, fresh_dir

OLD_EXTRACT = "2026-04-30"
NEW_EXTRACT = "2026-05-31"
RECONCILE_AS_OF = "2026-05-31 23:59:00"
APPOINTMENT_STATUSES = ("scheduled", "completed", "cancelled", "no_show")
SAMPLE_SALT = "42"
SAMPLE_COMPLETE = 20
SAMPLE_CANCEL = 5


def extract(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """One nightly extract with the appointments table's columns."""
    configure(spark)
    rows = read_table(spark, data_dir, "appointment_extracts")
    return rows.filter(F.col("extract_date") == F.lit(day).cast("date")).select(*APPOINTMENTS.column_names)


def _epoch_millis(ts_text: str) -> int:
    dt = datetime.strptime(ts_text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(dt.timestamp() * 1000)


def diff_appointment_extracts(spark: SparkSession, data_dir: str,
                              old: str = OLD_EXTRACT, new: str = NEW_EXTRACT) -> DataFrame:
    """One create, update or delete per appointment that differs between extracts."""
    diff = diff_keyed(extract(spark, data_dir, old), extract(spark, data_dir, new),
                      "appointment_id", APPOINTMENTS.column_names)
    return diff.drop("changed_columns")


def snapshot_then_changes(spark: SparkSession, data_dir: str,
                          old: str = OLD_EXTRACT, new: str = NEW_EXTRACT) -> DataFrame:
    """The old extract as snapshot events, then the changes to the new one, numbered."""
    snapshot = extract(spark, data_dir, old).select(
        F.lit(0).alias("_phase"), F.lit("r").alias("op"), "appointment_id", "status"
    )
    changes = diff_appointment_extracts(spark, data_dir, old, new).select(
        F.lit(1).alias("_phase"), "op", "appointment_id", "status"
    )
    log = snapshot.unionByName(changes)
    numbered = dense_number(log, [], ["_phase", "appointment_id"], "seq", start=1)
    return numbered.select("seq", "op", "appointment_id", "status")


def appointments_as_of(spark: SparkSession, data_dir: str, as_of: str = RECONCILE_AS_OF) -> DataFrame:
    """The appointments table as it stood at ``as_of`` (UTC commit time)."""
    return state_as_of(events(spark, data_dir, APPOINTMENTS), APPOINTMENTS, _epoch_millis(as_of))


def reconcile_extract_with_log(spark: SparkSession, data_dir: str, day: str = NEW_EXTRACT,
                               as_of: str = RECONCILE_AS_OF) -> DataFrame:
    """Disagreements between a nightly extract and the log's state at the same moment."""
    diff = diff_keyed(appointments_as_of(spark, data_dir, as_of), extract(spark, data_dir, day),
                      "appointment_id", APPOINTMENTS.column_names)
    issue = (
        F.when(F.col("op") == "c", F.lit("only_in_extract"))
        .when(F.col("op") == "d", F.lit("only_in_log"))
        .otherwise(F.lit("differs"))
    )
    return diff.select("appointment_id", issue.alias("issue"), F.col("changed_columns").alias("differing_columns"))


def status_edit_winners(edits: DataFrame) -> DataFrame:
    """Per appointment, the accepted edit with the latest time (ties: larger edit id).

    Edit status is trimmed and lower-cased; anything but a known status is
    ignored. One aggregation, combined map-side.
    """
    status = F.lower(F.trim(F.col("status")))
    accepted = edits.withColumn("_status", status).filter(F.col("_status").isin(*APPOINTMENT_STATUSES))
    return accepted.groupBy("appointment_id").agg(
        F.max_by("_status", F.struct("edited_at", "edit_id")).alias("_new_status")
    )


def apply_status_edits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply requested status edits to the newest extract; write the updated table."""
    base = extract(spark, data_dir, NEW_EXTRACT)
    winners = status_edit_winners(read_table(spark, data_dir, "status_edits"))
    updated = base.join(winners, "appointment_id", "left").select(
        *[F.coalesce("_new_status", "status").alias("status") if c == "status" else F.col(c)
          for c in APPOINTMENTS.column_names],
        F.col("_new_status").isNotNull().alias("edited"),
    )
    path = out_dir or f"{fresh_dir(spark, 'edits')}/appointments"
    updated.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("appointment_id", "status", "edited")


def edited_count(updated: DataFrame) -> DataFrame:
    """How many rows an edit run changed."""
    return updated.agg(F.count_if("edited").alias("rows_edited"))


def sampled_status_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete 20 sampled scheduled appointments, then cancel 5 more.

    The sample orders candidates by ``md5("42:" || id)``; taking the first
    25 plans as a distributed top-k. The updated table and one update event
    per changed row are written.
    """
    base = extract(spark, data_dir, NEW_EXTRACT)
    candidates = base.filter(F.col("status") == "scheduled").select(
        "appointment_id", sample_order_key(SAMPLE_SALT, F.col("appointment_id")).alias("_h")
    )
    picked = candidates.orderBy("_h", "appointment_id").limit(SAMPLE_COMPLETE + SAMPLE_CANCEL)
    ranked = picked.withColumn("rank", F.row_number().over(Window.orderBy("_h", "appointment_id")))
    changes = ranked.select(
        "appointment_id", F.lit("scheduled").alias("old_status"),
        F.when(F.col("rank") <= SAMPLE_COMPLETE, F.lit("completed")).otherwise(F.lit("cancelled")).alias("new_status"),
        F.col("rank").cast("int").alias("rank"),
    )
    root = out_dir or fresh_dir(spark, "sampled")
    changes.write.mode("overwrite").parquet(f"{root}/changes")
    changed = spark.read.parquet(f"{root}/changes")
    completed = update_by_keys(base, changed.filter(F.col("new_status") == "completed"), "appointment_id",
                               "status", F.lit("completed")).drop("_updated")
    updated = update_by_keys(completed, changed.filter(F.col("new_status") == "cancelled"), "appointment_id",
                             "status", F.lit("cancelled")).drop("_updated")
    updated.write.mode("overwrite").parquet(f"{root}/appointments")
    written = spark.read.parquet(f"{root}/appointments")
    encode_rows(written.join(changed.select("appointment_id"), "appointment_id", "left_semi"), APPOINTMENTS, "u") \
        .write.mode("overwrite").parquet(f"{root}/events")
    return changed
