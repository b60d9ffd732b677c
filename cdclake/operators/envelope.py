"""Decoding change-event envelopes.

A message value is UTF-8 JSON ``{"before", "after", "source", "op", "ts_ms",
"transaction"}``. Decoding is permissive: a missing, mistyped or
out-of-range field becomes null, unknown fields are ignored, and a value that
is not one JSON object (damaged text, invalid UTF-8, a top-level array, text
after the object) is marked rather than dropped, so callers decide what to
keep.

Each message is parsed once at top level, with every field read as raw JSON
text; the row images and the source block are then parsed once more from
their own (smaller) text. Both parses sit inside ``inline(array(...))`` so
the optimizer cannot copy a parse into pushed-down filters and run it twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructField, StructType, VariantType

from cdclake.spec import TableSpec

CHANGE_OPS = ("r", "c", "u", "d")

_TOP_FIELDS = ("op", "before", "after", "source", "ts_ms")
_TOP_LEVEL = StructType([StructField(n, StringType()) for n in _TOP_FIELDS])
# What Spark reads beyond JSON unless told not to: bare NaN and infinities, and text in single quotes.
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_SOURCE = StructType([StructField("ts_ms", LongType()), StructField("snapshot", StringType())])

# Columns decode_envelope adds.
DECODED_COLUMNS = (
    "is_object", "op", "ts_ms", "source_ts_ms", "snapshot",
    "before_json", "after_json", "before", "after",
)


def value_text(col: str = "value") -> Column:
    return F.col(col).cast("string")


def parse_items(text: Column, fields: DataType) -> Column:
    """JSON objects of ``text``, parsed as ``fields``, and an empty one after them.

    A parser stops at the end of an object and ignores what follows. Read as
    the first of two array items, an object with trailing text is damaged.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), ArrayType(fields), _STRICT)


def only_object(items: Column) -> Column:
    """The object of ``parse_items``; null unless the text was one object and nothing else."""
    return F.when(F.size(items) == 2, items[0])


def has_quoted_object(text: Column) -> Column:
    """Whether a JSON string in ``text`` may begin like an object."""
    return text.contains('"{') | text.contains('"\\u007')


def image_text(name: str, parsed: Column, text: Column, quoted: Column) -> Column:
    """JSON text of a row image; a JSON string keeps its quotes, so it never looks like an object.

    ``quoted`` is ``has_quoted_object`` of the whole text, found out once for all images.
    """
    is_object = F.from_json(text, f"{name} map<string, string>", _STRICT)[name].isNotNull()
    return F.when(quoted & parsed.startswith("{") & ~is_object, F.concat(F.lit('"'), parsed, F.lit('"'))).otherwise(parsed)


def is_json_object(json_text: Column) -> Column:
    """True for text that a top-level parse re-serialized as a JSON object."""
    return json_text.startswith("{")


def row_image(json_text: Column, spec: TableSpec | None) -> Column:
    """Typed row image of a JSON object, null when absent or not an object."""
    if spec is None:
        return F.lit(None).cast("string")
    image = F.from_json(json_text, spec.wire_schema, _STRICT)
    texts = [c for c, kind in spec.columns if kind == "text"]
    # Reading a number as text succeeds; only images that have one pay for the stricter parse.
    mistyped = json_text.rlike(f'"({"|".join(texts)})":[^"n]')
    return F.when(is_json_object(json_text), F.when(mistyped, _strict_image(json_text, spec, texts)).otherwise(image))


def _strict_image(json_text: Column, spec: TableSpec, texts: list[str]) -> Column:
    """Row image whose text fields are null unless they are JSON strings."""
    fields = StructType([StructField(f.name, VariantType() if f.name in texts else f.dataType) for f in spec.wire_schema])

    def field(row: Column, name: str) -> Column:
        if name not in texts:
            return row[name]
        return F.when(F.schema_of_variant(row[name]) == "STRING", row[name].cast("string"))

    parsed = F.array(F.from_json(json_text, fields, _STRICT))
    return F.transform(parsed, lambda row: F.struct(*[field(row, f.name).alias(f.name) for f in fields]))[0]


def key_id(spec: TableSpec, key_col: str = "key") -> Column:
    """The integer key field of a message key such as ``{"patient_id": 7}``."""
    schema = StructType([StructField(spec.key, LongType())])
    return F.from_json(F.col(key_col).cast("string"), schema)[spec.key]


def decode_envelope(messages: DataFrame, spec: TableSpec | None = None, with_before: bool = True, with_source: bool = True) -> DataFrame:
    """Append the decoded envelope to each message row.

    Added columns: ``is_object`` (the value is UTF-8 JSON with an object at
    top level), ``op``, ``ts_ms``, ``source_ts_ms``, ``snapshot``, the raw
    image texts ``before_json`` / ``after_json``, and - when a spec is given -
    the typed images ``before`` / ``after`` (else null strings). Callers that
    never read ``before`` or the source block pass ``with_before=False`` or
    ``with_source=False`` to skip their parse; their columns are then null.
    """
    base = messages.columns
    text = value_text()
    parsed = messages.select(
        *base,
        F.inline(F.array(F.struct(
            parse_items(text, _TOP_LEVEL).alias("_items"),
            F.is_valid_utf8(text).alias("_utf8"),
            has_quoted_object(text).alias("_quoted"),
        ))),
    )
    env = only_object(F.col("_items"))
    is_object = F.coalesce(F.col("_utf8") & env.isNotNull(), F.lit(False))

    def field(name: str) -> Column:
        return F.when(is_object, env[name])

    before_json, after_json, source_json = (image_text(c, field(c), text, F.col("_quoted")) for c in ("before", "after", "source"))
    decoded = parsed.select(
        *base,
        is_object.alias("is_object"),
        field("op").alias("op"),
        field("ts_ms").try_cast("bigint").alias("ts_ms"),
        before_json.alias("before_json"),
        after_json.alias("after_json"),
        F.inline(F.array(F.struct(
            (F.when(is_json_object(source_json), F.from_json(source_json, _SOURCE)) if with_source
             else F.lit(None).cast(_SOURCE)).alias("_source"),
            (row_image(before_json, spec) if with_before else row_image(before_json, None)).alias("before"),
            row_image(after_json, spec).alias("after"),
        ))),
    )
    return decoded.select(
        *base, "is_object", "op", "ts_ms",
        F.col("_source.ts_ms").alias("source_ts_ms"),
        F.col("_source.snapshot").alias("snapshot"),
        "before_json", "after_json", "before", "after",
    )


def is_change_event(spec_key_id: Column | None = None) -> Column:
    """A usable change event: JSON object, known op, object ``after`` unless a delete."""
    cond = (
        F.col("is_object")
        & F.col("op").isin(*CHANGE_OPS)
        & ((F.col("op") == "d") | F.col("after_json").startswith("{"))
    )
    if spec_key_id is not None:
        cond = cond & spec_key_id.isNotNull()
    return F.coalesce(cond, F.lit(False))


def bronze(messages: DataFrame, spec: TableSpec, topic: str | None = None) -> DataFrame:
    """Bronze rows of one table: ``op`` and the typed ``after`` columns.

    A message yields a row only when its value is a JSON object with an
    object ``after``; deletes, tombstones, damaged and wrapped values yield
    none. The log is kept as it is, repeats included. Stateless: no shuffle.
    """
    topic = topic or spec.topic()
    decoded = decode_envelope(messages.filter(F.col("topic") == topic).select("value"), spec, with_before=False, with_source=False)
    return decoded.filter(F.col("is_object") & F.col("after").isNotNull()).select(
        "op", *[F.col("after")[c].alias(c) for c in spec.column_names]
    )


def silver(messages: DataFrame, spec: TableSpec, topic: str | None = None) -> DataFrame:
    """Silver rows of one table: its business rule over the bronze log."""
    return spec.silver_rule(bronze(messages, spec, topic))
