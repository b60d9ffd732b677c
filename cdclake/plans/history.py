"""History and activity of records: versions, status intervals, churn,
deletes followed by re-creation, and change-volume estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cdclake.functions.labels import topic_table
from cdclake.functions.text import sample_order_key
from cdclake.functions.wire import millis_to_timestamp
from cdclake.operators.envelope import CHANGE_OPS, decode_envelope
from cdclake.operators.ranking import top_k
from cdclake.operators.sequence import sequence
from cdclake.plans.common import APPOINTMENTS, LAB_RESULTS, PATIENTS, change_log, current, events
from cdclake.spec import CLINICAL_TABLES

SAMPLE_SIZE = 100
SAMPLE_SALT = "42"
TOP_CHANGED = 10
# Relative standard deviation of the distinct-count sketch; 5% error is then
# five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: 1 / 10000 of the group size.
QUANTILE_ACCURACY = 10_000


def lab_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results that lie on another side of the normal range than the patient's previous one of the same test.

    Positions come from each result's own range, bounds included in it; the
    stored flag is ignored, as are results with a missing part.
    """
    needed = ["patient_id", "test_name", "recorded_at", "result_value", "reference_min", "reference_max"]
    results = current(spark, data_dir, LAB_RESULTS).dropna(subset=needed)
    placed = results.select(
        F.struct("patient_id", "test_name").alias("series"), "recorded_at", "result_id", "result_value",
        F.when(F.col("result_value") < F.col("reference_min"), "below")
        .when(F.col("result_value") > F.col("reference_max"), "above").otherwise("within").alias("position"))
    steps = sequence(placed, "series", ["recorded_at", "result_id"], ["result_value", "position"])
    return steps.where(F.col("position") != F.col("_prev.position")).select(
        "result_id", "series.patient_id", "series.test_name", "recorded_at", "result_value", "position",
        F.col("_prev.result_id").alias("previous_result_id"), F.col("_prev.result_value").alias("previous_value"),
        F.col("_prev.position").alias("previous_position"))


def most_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten most changed records per table by folded event count."""
    parts = []
    for spec in CLINICAL_TABLES:
        counts = events(spark, data_dir, spec).groupBy("key_id").agg(F.count(F.lit(1)).alias("events"))
        parts.append(counts.select(F.lit(spec.name).alias("table_name"), F.col("key_id").alias("record_id"), "events"))
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    ranked = top_k(counts, ["table_name"], [F.desc("events"), F.asc("record_id")], TOP_CHANGED,
                   bucket_key=F.col("record_id"))
    return ranked.select("table_name", "record_id", "events", F.col("rank").cast("int").alias("rank"))


def deleted_then_recreated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients deleted and later created again under the same id.

    One aggregation per patient (first delete, last create, latest event),
    combined map-side, so a hot record costs one partial row per task.
    """
    ev = events(spark, data_dir, PATIENTS)
    pos = F.struct("offset", "partition")
    per_key = ev.groupBy("key_id").agg(
        F.count_if(F.col("op") == "d").alias("deletes"),
        F.count_if(F.col("op") == "c").alias("creates"),
        F.min(F.when(F.col("op") == "d", pos)).alias("_first_d"),
        F.max(F.when(F.col("op") == "c", pos)).alias("_last_c"),
        F.max_by("op", pos).alias("_latest"),
    )
    return per_key.filter(F.col("_first_d") < F.col("_last_c")).select(
        F.col("key_id").alias("patient_id"), "deletes", "creates", (F.col("_latest") != "d").alias("exists_now")
    )


def _timed_events(spark: SparkSession, data_dir: str, spec) -> DataFrame:
    ev = events(spark, data_dir, spec).filter(F.col("source_ts_ms").isNotNull())
    return ev.select("key_id", "source_ts_ms", "offset", "partition", "op", "after")


def patient_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each patient with its validity interval (type-2 history)."""
    ev = _timed_events(spark, data_dir, PATIENTS).select(
        "key_id", "source_ts_ms", "offset", "partition", "op",
        F.col("after.phone").alias("phone"), F.col("after.email").alias("email"),
        F.col("after.is_active").alias("is_active"),
    )
    seq = sequence(ev, "key_id", ["source_ts_ms", "offset", "partition"], ["op"],
                   weight=F.col("op").isin("r", "c", "u").cast("int"))
    versions = seq.filter(F.col("op").isin("r", "c", "u"))
    return versions.select(
        F.col("key_id").alias("patient_id"),
        F.col("_running").alias("version"),
        millis_to_timestamp("source_ts_ms").alias("valid_from"),
        millis_to_timestamp(F.col("_next.source_ts_ms")).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        "phone", "email", "is_active",
    )


def _status_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment events that start a status or delete the row, each with
    the next such event (``_next``)."""
    order = ["source_ts_ms", "offset", "partition"]
    ev = _timed_events(spark, data_dir, APPOINTMENTS).select(
        "key_id", *order, "op", F.col("after.status").alias("status")
    )
    seq = sequence(ev, "key_id", order, ["op", "status"])
    prev = F.col("_prev")
    starts = (
        prev.isNull() | (prev["op"] == "d")
        | (F.col("op").isin("r", "c", "u") & ~F.col("status").eqNullSafe(prev["status"]))
    )
    marked = seq.select("key_id", *order, "op", "status", starts.alias("_starts"))
    boundaries = marked.filter(F.col("_starts") | (F.col("op") == "d"))
    return sequence(boundaries, "key_id", order, ["op", "status", "_starts"])


def appointment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status an appointment held and the interval it held it."""
    chained = _status_boundaries(spark, data_dir)
    return chained.filter("_starts").select(
        F.col("key_id").alias("appointment_id"), "status",
        millis_to_timestamp("source_ts_ms").alias("valid_from"),
        millis_to_timestamp(F.col("_next.source_ts_ms")).alias("valid_to"),
    )


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How appointments move between statuses: one row per (department,
    from_status, to_status) with the number of such changes.

    A transition is a status interval ended by the start of another status
    (not by a delete); the department is the appointment's current one, null
    when it no longer exists.
    """
    chained = _status_boundaries(spark, data_dir)
    moves = chained.filter(F.col("_starts") & F.col("_next._starts")).select(
        F.col("key_id").alias("appointment_id"), F.col("status").alias("from_status"),
        F.col("_next.status").alias("to_status"),
    )
    departments = current(spark, data_dir, APPOINTMENTS).select("appointment_id", "department")
    return moves.join(departments, "appointment_id", "left").groupBy("department", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def _all_table_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the three tables, repeats included, with numeric commit time and key id."""
    log = change_log(spark, data_dir)
    topics = {s.topic(): s for s in CLINICAL_TABLES}
    msgs = log.filter(F.col("topic").isin(*topics) & F.col("value").isNotNull())
    decoded = decode_envelope(msgs.select("topic", "key", "value"))
    keys = sorted({s.key for s in CLINICAL_TABLES})
    parsed_key = F.from_json(F.col("key").cast("string"), StructType([StructField(k, LongType()) for k in keys]))
    key_id = None
    for topic, spec in topics.items():
        key_id = (F.when(F.col("topic") == topic, parsed_key[spec.key]) if key_id is None
                  else key_id.when(F.col("topic") == topic, parsed_key[spec.key]))
    return decoded.filter(
        F.col("is_object") & F.col("op").isin(*CHANGE_OPS) & F.col("source_ts_ms").isNotNull()
    ).select(topic_table("topic").alias("table_name"), "op", "source_ts_ms", key_id.alias("key_id"))


def approx_changed_keys_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct records changed per table and UTC day (HyperLogLog++)."""
    ev = _all_table_events(spark, data_dir).filter(F.col("op").isin("c", "u", "d") & F.col("key_id").isNotNull())
    day = millis_to_timestamp("source_ts_ms").cast("date")
    return ev.groupBy("table_name", day.alias("day")).agg(
        F.approx_count_distinct("key_id", DISTINCT_RSD).cast("double").alias("changed_keys_est")
    )


def approx_lab_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of current lab values per test."""
    labs = current(spark, data_dir, LAB_RESULTS).filter(F.col("result_value").isNotNull())
    q = labs.groupBy("test_name").agg(
        F.count(F.lit(1)).alias("results"),
        F.percentile_approx("result_value", [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("test_name", "results", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def sample_patients(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, salt: str = SAMPLE_SALT) -> DataFrame:
    """A repeatable sample of n current patients (distributed top-k on an MD5 order)."""
    patients = current(spark, data_dir, PATIENTS).select(
        "patient_id", sample_order_key(salt, F.col("patient_id")).alias("_h")
    )
    picked = patients.orderBy("_h", "patient_id").limit(n)
    return picked.select(
        "patient_id", F.row_number().over(Window.orderBy("_h", "patient_id")).cast("int").alias("rank")
    )


def monthly_abnormal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current lab results flagged abnormal per test and month recorded."""
    labs = current(spark, data_dir, LAB_RESULTS).filter(F.col("recorded_at").isNotNull())
    per_month = labs.groupBy("test_name", F.trunc(F.col("recorded_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("results"), F.count_if(F.col("is_abnormal")).alias("abnormal"),
    )
    return per_month.withColumn("abnormal_pct", F.col("abnormal") * 100.0 / F.col("results"))
