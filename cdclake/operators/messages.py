"""Message-level operators: routing, visible row images, summaries, lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from cdclake.functions.labels import op_label, topic_table
from cdclake.functions.wire import timestamp_to_millis
from cdclake.operators.envelope import CHANGE_OPS, decode_envelope, only_object, parse_items, value_text
from cdclake.spec import CLINICAL_TABLES, TableSpec


def route(messages: DataFrame, topics: list[str]) -> DataFrame:
    """Messages of the listed topics (exact names) with their table name."""
    return messages.filter(F.col("topic").isin(*topics)).withColumn("table_name", topic_table("topic"))


def has_top_level_key(name: str, col: str = "value") -> Column:
    """The value is UTF-8 JSON whose top-level object has key ``name`` (even if null)."""
    text = value_text(col)
    fields = only_object(parse_items(text, MapType(StringType(), StringType())))
    return F.coalesce(F.is_valid_utf8(text) & F.map_contains_key(fields, name), F.lit(False))


def _non_empty_object(json_text: Column) -> Column:
    return json_text.startswith("{") & (json_text != "{}")


def visible_image(after_json: str = "after_json", before_json: str = "before_json") -> Column:
    """``after`` when it is an object with fields, else ``before`` under the same test."""
    a, b = F.col(after_json), F.col(before_json)
    return F.when(_non_empty_object(a), a).when(_non_empty_object(b), b)


def _per_table(table_col: Column, values: dict[str, Column]) -> Column:
    expr = None
    for name, value in values.items():
        expr = F.when(table_col == name, value) if expr is None else expr.when(table_col == name, value)
    return expr


def image_record_id(image: Column, table_col: Column, specs: tuple[TableSpec, ...] = CLINICAL_TABLES) -> Column:
    """The table's key field of an image as bigint (null when missing or mistyped)."""
    keys = sorted({s.key for s in specs})
    parsed = F.from_json(image, StructType([StructField(k, LongType()) for k in keys]))
    return _per_table(table_col, {s.name: parsed[s.key] for s in specs})


def summary_fields(image: Column, table_col: Column, specs: tuple[TableSpec, ...] = CLINICAL_TABLES) -> list[Column]:
    """The four display fields of each table, as JSON text (strings unquoted)."""
    out = []
    for i in range(4):
        out.append(_per_table(
            table_col, {s.name: F.get_json_object(image, f"$.{s.summary_fields[i]}") for s in specs}
        ).alias(f"field_{i + 1}"))
    return out


def decoded_images(messages: DataFrame) -> DataFrame:
    """JSON-object messages with ``table_name``, ``op`` and their visible image."""
    decoded = decode_envelope(messages.select("topic", "partition", "offset", "value"))
    return decoded.filter(F.col("is_object")).select(
        topic_table("topic").alias("table_name"), "topic", "partition", "offset", "op",
        visible_image().alias("image"),
    )


def summarise(images: DataFrame) -> DataFrame:
    """One readable line per event: table, operation label, four fields."""
    table = F.col("table_name")
    return images.select(
        "table_name", "partition", "offset", op_label("op").alias("operation"),
        *summary_fields(F.col("image"), table),
    )


def broker_lag(messages: DataFrame, over_ms: int | None = None) -> DataFrame:
    """Messages with a numeric commit time and their capture lag in ms.

    Each (topic, partition, offset) counts once. Adds ``source_ts_ms`` and
    ``lag_ms`` = broker time in epoch ms (truncated) minus commit time.
    Messages are decoded where they are read and only the slim timing
    columns are shuffled to drop repeated positions (repeats are identical
    rows, so decoding before or after gives the same result). With ``over_ms``
    only larger lags are kept, and only those are shuffled.
    """
    decoded = decode_envelope(messages.select("topic", "partition", "offset", "timestamp", "value"))
    timed = decoded.filter(F.col("source_ts_ms").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "source_ts_ms",
        (timestamp_to_millis("timestamp") - F.col("source_ts_ms")).alias("lag_ms"),
    )
    if over_ms is not None:
        timed = timed.filter(F.col("lag_ms") > over_ms)
    return timed.dropDuplicates(["topic", "partition", "offset"])


def nearest_rank(values: DataFrame, group_cols: list[str], value_col: str, quantiles: dict[str, float],
                 coarse: int = 1000, extra: dict[str, tuple[Column, Column]] | None = None) -> DataFrame:
    """Exact nearest-rank quantiles of an integer column: the smallest value
    with at least q of the group's values at or below it.

    The rows are read once, to count each exact value, which combines
    map-side. Two steps over the counts keep every ordered one small: counts
    per coarse bucket (``value div coarse``) find the bucket that holds a
    target rank, then only the target buckets are searched.

    ``extra`` maps an output name to (per-bucket aggregate over values ``_v``
    and their counts ``_n``, aggregate of that over buckets), for group
    statistics such as a maximum or a thresholded count.
    """
    v = F.col(value_col)
    names = list(quantiles)
    extra = extra or {}
    bucketed = values.groupBy(*group_cols, v.alias("_v"), F.floor(v / coarse).alias("_b")).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    by_bucket = bucketed.groupBy(*group_cols, "_b").agg(
        F.sum("_n").alias("_n"), *[inner.alias(f"_x_{k}") for k, (inner, _) in extra.items()]
    ).checkpoint()
    stats = by_bucket.groupBy(*group_cols).agg(
        F.sum("_n").alias("_count"), *[outer(f"_x_{k}").alias(k) for k, (_, outer) in extra.items()]
    )
    upto = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group_cols)
    cum = by_bucket.select(
        *group_cols, "_b", "_n", F.sum("_n").over(upto).alias("_cum"), F.sum("_n").over(whole).alias("_total")
    )
    targets = []
    for name, q in quantiles.items():
        rank = F.ceil(F.col("_total") * q)
        hit = cum.filter((F.col("_cum") >= rank) & (F.col("_cum") - F.col("_n") < rank)).select(
            *group_cols, F.lit(name).alias("_q"), "_b", (rank - (F.col("_cum") - F.col("_n"))).alias("_r")
        )
        targets.append(hit)
    target = targets[0]
    for t in targets[1:]:
        target = target.unionByName(t)
    exact = bucketed.join(target.select(*group_cols, "_b").distinct(), [*group_cols, "_b"])
    within = Window.partitionBy(*group_cols, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = exact.select(*group_cols, "_b", "_v", F.sum("_n").over(within).alias("_cum"))
    picked = ranked.join(target, [*group_cols, "_b"]).filter(F.col("_cum") >= F.col("_r")).groupBy(
        *group_cols
    ).pivot("_q", names).agg(F.min("_v"))
    kind = values.schema[value_col].dataType
    return stats.join(picked, group_cols, "left").select(
        *group_cols, "_count", *extra, *[F.col(n).cast(kind).alias(n) for n in names]
    )


def bad_message_reason(spec_key: Column) -> Column:
    """First reason a decoded clinical message carries no usable row."""
    return (
        F.when(~F.col("is_object"), F.lit("invalid_json"))
        .when(~F.coalesce(F.col("after_json").startswith("{"), F.lit(False)), F.lit("no_after"))
        .when(~F.coalesce(F.col("op").isin(*CHANGE_OPS), F.lit(False)), F.lit("bad_op"))
        .when(spec_key.isNull(), F.lit("null_key"))
    )
