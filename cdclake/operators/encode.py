"""Encoding rows as change-event messages in wire form.

Dates become signed epoch days, zone-less times epoch microseconds,
booleans JSON booleans, and nulls are written out rather than omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdclake.functions.wire import logical_to_wire
from cdclake.spec import TableSpec

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def wire_image(spec: TableSpec) -> Column:
    """A logical row as its wire-form struct."""
    return F.struct(*[logical_to_wire(F.col(c), k).alias(c) for c, k in spec.columns])


def message_key(spec: TableSpec) -> Column:
    return F.to_json(F.struct(F.col(spec.key).alias(spec.key)), _JSON_OPTIONS)


def message_value(spec: TableSpec, op: str | Column = "r", with_source: bool = True) -> Column:
    """``{"op", "before": null, "after": row, "source": null}`` as JSON text;
    ``with_source=False`` leaves the source block out."""
    op_col = F.lit(op) if isinstance(op, str) else op
    fields = [op_col.alias("op"), F.lit(None).cast("string").alias("before"), wire_image(spec).alias("after")]
    if with_source:
        fields.append(F.lit(None).cast("string").alias("source"))
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def encode_rows(rows: DataFrame, spec: TableSpec, op: str = "r") -> DataFrame:
    """``key, value`` JSON texts for each row, keyed by the spec's key."""
    return rows.select(F.col(spec.key), message_key(spec).alias("key"), message_value(spec, op).alias("value"))
