"""What the bronze tables silently lose when a source table changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.operators.envelope import decode_envelope
from cdclake.plans.common import change_log
from cdclake.spec import CLINICAL_TABLES, TableSpec


def row_findings(image: Column, row: Column, spec: TableSpec) -> Column:
    """``struct<field, finding>`` per difference between a row image's JSON text and its typed row.

    ``unknown`` fields are no column of the table, ``missing`` columns are not
    in the image, and ``unreadable`` values are there but do not fit the
    column's type. A JSON null is neither missing nor unreadable.
    """
    sent = F.from_json(image, "map<string, string>")

    def found(fields: Column, finding: str) -> Column:
        return F.transform(fields, lambda field: F.struct(field.alias("field"), F.lit(finding).alias("finding")))

    columns = F.array(*map(F.lit, spec.column_names))
    unread = F.array_compact(F.array(*[F.when(sent[name].isNotNull() & row[name].isNull(), F.lit(name)) for name in spec.column_names]))
    return F.concat(
        found(F.array_except(F.map_keys(sent), columns), "unknown"),
        found(F.array_except(columns, F.map_keys(sent)), "missing"), found(unread, "unreadable"))


def table_drift(log: DataFrame, spec: TableSpec) -> DataFrame:
    """``table_name, field, finding, messages, first_seen, last_seen`` of one table, from one pass over its topic.

    Only messages with a finding are shuffled, to count each position once.
    """
    messages = log.where(F.col("topic") == spec.topic()).select("partition", "offset", "timestamp", "value")
    decoded = decode_envelope(messages, spec, with_before=False, with_source=False).where("is_object and after is not null")
    drifted = decoded.select("partition", "offset", "timestamp", row_findings(F.col("after_json"), F.col("after"), spec).alias("found"))
    once = drifted.where(F.size("found") > 0).dropDuplicates(["partition", "offset"])
    return once.select("timestamp", F.inline("found")).groupBy(F.lit(spec.name).alias("table_name"), "field", "finding").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """New fields, vanished fields and values that no longer fit, per clinical table, and since when."""
    log = change_log(spark, data_dir)
    first, *others = (table_drift(log, spec) for spec in CLINICAL_TABLES)
    for other in others:
        first = first.unionByName(other)
    return first
