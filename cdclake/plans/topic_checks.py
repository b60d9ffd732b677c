"""Jobs over raw change messages: routing, decoding, summaries, topic
checks, capture lag and quarantine of unusable messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.functions.wire import millis_to_timestamp
from cdclake.operators import messages as M
from cdclake.operators.checks import check_rows
from cdclake.operators.envelope import decode_envelope, key_id
from cdclake.operators.events import fold_copies
from cdclake.plans.common import APPOINTMENTS, change_log
from cdclake.session import fresh_dir
from cdclake.spec import CLINICAL_TABLES, TOPIC_PREFIX, TOPIC_SCHEMA, clinical_topics

# Topics the missing-topic report expects; prescriptions has no capture yet.
EXPECTED_WITH_PRESCRIPTIONS = [*clinical_topics(), f"{TOPIC_PREFIX}.{TOPIC_SCHEMA}.prescriptions"]

LATE_MS = 60_000
VERY_LATE_MS = 3_600_000


def _topics_frame(spark: SparkSession, topics: list[str]) -> DataFrame:
    return spark.createDataFrame([(t,) for t in topics], "topic string")


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the subscribed clinical tables, named by table."""
    routed = M.route(change_log(spark, data_dir), clinical_topics())
    return routed.select("table_name", "topic", "partition", "offset")


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every appointments message decoded into its full envelope."""
    msgs = change_log(spark, data_dir).filter(F.col("topic") == APPOINTMENTS.topic())
    decoded = decode_envelope(msgs.select("key", "value", "partition", "offset"), APPOINTMENTS)
    return decoded.filter("is_object").select(
        "partition", "offset", key_id(APPOINTMENTS).alias("key_id"), "op", "ts_ms",
        "source_ts_ms", "snapshot", "before", "after",
    )


def row_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clinical message's visible row image and record id."""
    images = M.decoded_images(change_log(spark, data_dir).filter(F.col("topic").isin(*clinical_topics())))
    return images.select(
        "table_name", "partition", "offset", "op", "image",
        M.image_record_id(F.col("image"), F.col("table_name")).alias("record_id"),
    )


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable line per clinical change message."""
    images = M.decoded_images(change_log(spark, data_dir).filter(F.col("topic").isin(*clinical_topics())))
    return M.summarise(images)


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event once, at its first copy's position, with its copy count."""
    return fold_copies(change_log(spark, data_dir)).select("topic", "partition", "offset", "copies")


def first_message_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's earliest message and whether it is JSON with an op field."""
    first = change_log(spark, data_dir).groupBy("topic").agg(
        F.min_by("value", F.struct("partition", "offset")).alias("value"),
        F.min(F.struct("partition", "offset")).alias("_pos"),
    )
    return first.select("topic", "_pos.partition", "_pos.offset", M.has_top_level_key("op").alias("has_op"))


def _counts_by_topic(spark: SparkSession, data_dir: str, topics: list[str]) -> DataFrame:
    counts = (
        change_log(spark, data_dir).filter(F.col("topic").isin(*topics))
        .groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    )
    return _topics_frame(spark, topics).join(counts, "topic", "left").select(
        "topic", F.coalesce("messages", F.lit(0)).alias("messages")
    )


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per subscribed topic, zero for a silent one."""
    return _counts_by_topic(spark, data_dir, clinical_topics())


def missing_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected change topics with no messages."""
    counts = _counts_by_topic(spark, data_dir, EXPECTED_WITH_PRESCRIPTIONS)
    return counts.filter(F.col("messages") == 0).select("topic")


def check_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each expected topic exists and carries messages."""
    counts = _counts_by_topic(spark, data_dir, clinical_topics())
    return check_rows(counts, "topics", "has_messages", F.col("topic"), F.col("messages"), 1, ">=")


def check_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null message of each topic is a JSON object with an op field."""
    topics = clinical_topics()
    bad = (
        change_log(spark, data_dir)
        .filter(F.col("topic").isin(*topics) & F.col("value").isNotNull())
        .groupBy("topic").agg(F.count_if(~M.has_top_level_key("op")).alias("bad"))
    )
    observed = _topics_frame(spark, topics).join(bad, "topic", "left").select(
        "topic", F.coalesce("bad", F.lit(0)).alias("bad")
    )
    return check_rows(observed, "topics", "envelopes", F.col("topic"), F.col("bad"), 0, "==")


def capture_lag_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit-to-broker lag per clinical topic: median, p99, max, late count."""
    lag = M.broker_lag(change_log(spark, data_dir).filter(F.col("topic").isin(*clinical_topics())))
    ranks = M.nearest_rank(lag, ["topic"], "lag_ms", {"p50_ms": 0.5, "p99_ms": 0.99}, extra={
        "max_ms": (F.max("_v"), F.max),
        "late": (F.sum(F.when(F.col("_v") > LATE_MS, F.col("_n")).otherwise(0)), F.sum),
    })
    return ranks.select(
        "topic", F.col("_count").alias("messages"), "p50_ms", "p99_ms", "max_ms", F.col("late").cast("bigint").alias("late")
    )


def late_change_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that reached the broker over an hour after their commit."""
    lag = M.broker_lag(change_log(spark, data_dir).filter(F.col("topic").isin(*clinical_topics())), over_ms=VERY_LATE_MS)
    return lag.select(
        "topic", "partition", "offset",
        millis_to_timestamp("source_ts_ms").alias("commit_time"),
        F.col("timestamp").alias("broker_time"), "lag_ms",
    )


def quarantined_messages(change: DataFrame) -> DataFrame:
    """Clinical messages with no usable row, with the first reason and raw value.

    Tombstones and deletes are fine and never quarantined.
    """
    parts = []
    for spec in CLINICAL_TABLES:
        msgs = change.filter((F.col("topic") == spec.topic()) & F.col("value").isNotNull())
        decoded = decode_envelope(msgs.select("topic", "partition", "offset", "key", "value"), spec, with_before=False)
        usable_delete = F.col("is_object") & F.coalesce(F.col("op") == "d", F.lit(False))
        reason = M.bad_message_reason(F.col("after")[spec.key])
        parts.append(
            decoded.filter(~usable_delete).select("topic", "partition", "offset", reason.alias("reason"), "key", "value")
            .filter(F.col("reason").isNotNull())
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_bad_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write unusable messages with their raw bytes to a quarantine table."""
    path = out_dir or f"{fresh_dir(spark, 'quarantine')}/messages"
    quarantined_messages(change_log(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("topic", "partition", "offset", "reason")
