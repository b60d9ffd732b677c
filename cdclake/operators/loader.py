"""Typed loading of CSV extracts into keyed tables.

Every field is text. Loading trims blanks, turns empty fields into nulls,
parses ids, dates, times, numbers and booleans strictly, and refuses rows
with the first reason that applies:

``bad_key``        the key is null or not integer text
``bad_value``      a non-empty id, date, time or number does not parse
``duplicate_key``  the key is held by rows that differ after typing
``orphan``         a non-null reference has no accepted parent

Exact repeats of an accepted row are folded into it, not refused. Key
conflicts are found with one aggregation (``min(row) != max(row)`` per key),
which combines map-side instead of gathering a key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdclake.functions.text import clean, parse_bool, parse_date, parse_id, parse_number, parse_timestamp
from cdclake.operators.lookup import left_lookup
from cdclake.spec import TableSpec

# Text values that mean "blank" in a table's free-text columns.
BLANK_TEXT = {"appointments": {"notes": ("NaN",)}}

_PARSERS = {
    "id": parse_id,
    "int_days": parse_date,
    "micros": parse_timestamp,
    "number": parse_number,
}


@dataclass
class LoadResult:
    accepted: DataFrame   # one row per accepted key, typed spec columns
    rejects: DataFrame    # one row per refused input row: reason + raw fields
    typed: DataFrame      # every input row typed, with its reason (null if fine)


def typed_rows(csv: DataFrame, spec: TableSpec) -> DataFrame:
    """Type every input row; adds ``_key_text``, ``_bad_key`` and ``_bad_value``.

    Raw fields are kept as ``_raw_<column>`` so refused rows can be
    quarantined as they were received.
    """
    typed_cols: list[Column] = []
    bad_value: Column = F.lit(False)
    blanks = BLANK_TEXT.get(spec.name, {})
    for name, kind in spec.columns:
        text = clean(F.col(name))
        if kind in _PARSERS:
            value = _PARSERS[kind](text)
            if name != spec.key:
                bad_value = bad_value | (text.isNotNull() & value.isNull())
        elif kind == "bool":
            value = parse_bool(text)
        else:
            value = text
            if name in blanks:
                value = F.when(~value.isin(*blanks[name]), value)
        typed_cols.append(value.alias(name))
    key_value = parse_id(clean(F.col(spec.key)))
    return csv.select(
        *typed_cols,
        F.col(spec.key).alias("_key_text"),
        key_value.isNull().alias("_bad_key"),
        bad_value.alias("_bad_value"),
        *[F.col(c).alias(f"_raw_{c}") for c in spec.column_names],
    )


def _row(spec: TableSpec) -> Column:
    return F.struct(*[F.col(c) for c in spec.column_names])


def conflicting_keys(candidates: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys held by differing rows: ``key, _conflict``."""
    return candidates.groupBy(spec.key).agg(
        (~F.min(_row(spec)).eqNullSafe(F.max(_row(spec)))).alias("_conflict")
    )


def clean_rows(csv: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows without bad keys, bad values or conflicting keys, one per key
    (before any reference check)."""
    typed = typed_rows(csv, spec)
    candidates = typed.filter(~F.col("_bad_key") & ~F.col("_bad_value"))
    conflicts = conflicting_keys(candidates, spec)
    kept = candidates.join(conflicts.filter(~F.col("_conflict")).select(spec.key), spec.key, "left_semi")
    return kept.select(*spec.column_names).dropDuplicates([spec.key])


def load(csv: DataFrame, spec: TableSpec, parents: dict[str, DataFrame] | None = None,
         keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> LoadResult:
    """Type, validate and key a CSV table.

    ``parents`` maps a foreign-key column to the accepted parent table (its
    key column named as in ``spec.foreign_keys``). ``keep`` may store the
    judged rows, so that accepted and refused ones come from a single run.
    """
    parents = parents or {}
    typed = typed_rows(csv, spec)
    candidates = typed.filter(~F.col("_bad_key") & ~F.col("_bad_value"))
    conflicts = conflicting_keys(candidates, spec)
    rows = left_lookup(typed, conflicts, spec.key)

    orphan: Column = F.lit(False)
    for fk in spec.foreign_keys:
        if fk.column not in parents:
            continue
        flag = f"_has_{fk.column}"
        parent_keys = parents[fk.column].select(F.col(fk.parent_column).alias(fk.column))
        rows = left_lookup(rows, parent_keys.withColumn(flag, F.lit(True)), fk.column)
        orphan = orphan | (F.col(fk.column).isNotNull() & F.col(flag).isNull())

    reason = (
        F.when(F.col("_bad_key"), F.lit("bad_key"))
        .when(F.col("_bad_value"), F.lit("bad_value"))
        .when(F.coalesce(F.col("_conflict"), F.lit(False)), F.lit("duplicate_key"))
        .when(orphan, F.lit("orphan"))
    )
    judged = keep(rows.withColumn("_reason", reason))
    accepted = (
        judged.filter(F.col("_reason").isNull())
        .select(*spec.column_names)
        .dropDuplicates([spec.key])
        .withMetadata(spec.key, {"primary_key": True})
    )
    rejects = judged.filter(F.col("_reason").isNotNull()).select(
        F.lit(spec.name).alias("table_name"),
        F.col("_key_text").alias("key_text"),
        F.col("_reason").alias("reason"),
        *[F.col(f"_raw_{c}").alias(c) for c in spec.column_names],
    )
    return LoadResult(accepted=accepted, rejects=rejects, typed=judged)


def load_all(patient_csv: DataFrame, appointment_csv: DataFrame, lab_csv: DataFrame,
             specs: tuple[TableSpec, TableSpec, TableSpec],
             settle: Callable[[str, LoadResult], LoadResult] | None = None,
             upto: str | None = None, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> dict[str, LoadResult]:
    """Load the three tables, parents before children (stopping after ``upto``).

    ``settle`` may materialize each result (for instance write it to a
    staging folder and read it back) before its accepted keys are used as
    parents, so parents are computed once.
    """
    settle = settle or (lambda _name, result: result)
    patients_spec, appointments_spec, labs_spec = specs
    out = {"patients": settle("patients", load(patient_csv, patients_spec, keep=keep))}
    if upto == "patients":
        return out
    out["appointments"] = settle("appointments", load(
        appointment_csv, appointments_spec, {"patient_id": out["patients"].accepted}, keep
    ))
    if upto == "appointments":
        return out
    out["lab_results"] = settle("lab_results", load(lab_csv, labs_spec, {
        "patient_id": out["patients"].accepted,
        "appointment_id": out["appointments"].accepted,
    }, keep))
    return out
