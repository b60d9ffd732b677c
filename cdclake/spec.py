"""Table specifications for the three keyed clinical tables.

A spec holds everything the operators need to know about a table: its key,
its row schema in wire form (as the change events carry it), which wire
columns are epoch-encoded dates or timestamps, its foreign keys, the silver
rule and the fields a change summary shows. The operators are written once
against a spec instead of once per table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Date on which the clinical rules (age, past appointments) are evaluated.
AS_OF_DATE = "2026-06-01"
# A year is 365 days in the age rule; 18 such years make an adult.
DAYS_PER_YEAR = 365
ADULT_AGE = 18

TOPIC_PREFIX = "clinic"
TOPIC_SCHEMA = "public"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    # Column name -> kind; kinds are id, int_days (date), micros (timestamp),
    # number, bool and text. Order is the table's column order.
    columns: tuple[tuple[str, str], ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    summary_fields: tuple[str, ...] = ()
    silver_rule: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def kind(self, column: str) -> str:
        return dict(self.columns)[column]

    def topic(self, prefix: str = TOPIC_PREFIX, schema: str = TOPIC_SCHEMA) -> str:
        return f"{prefix}.{schema}.{self.name}"

    @property
    def wire_schema(self) -> StructType:
        """Row image as change events carry it: dates as epoch days, times as
        epoch microseconds."""
        return StructType([StructField(c, _WIRE_TYPES[k]) for c, k in self.columns])

    @property
    def logical_types(self) -> dict[str, DataType]:
        return {c: _LOGICAL_TYPES[k] for c, k in self.columns}


_WIRE_TYPES: dict[str, DataType] = {
    "id": LongType(),
    "int_days": IntegerType(),
    "micros": LongType(),
    "number": DoubleType(),
    "bool": BooleanType(),
    "text": StringType(),
}

_LOGICAL_TYPES: dict[str, str] = {
    "id": "bigint",
    "int_days": "date",
    "micros": "timestamp_ntz",
    "number": "double",
    "bool": "boolean",
    "text": "string",
}


def age_years(date_of_birth_days, as_of=AS_OF_DATE):
    """Age in 365-day years on ``as_of`` from a wire date (signed epoch days)."""
    return F.floor((F.unix_date(F.lit(as_of).cast("date")) - date_of_birth_days) / DAYS_PER_YEAR)


def adults_as_of(as_of):
    """The silver rule of patients: adults on a date (text or a column, such as the current date)."""

    def rule(bronze: DataFrame) -> DataFrame:
        aged = bronze.withColumn("age", age_years(F.col("date_of_birth"), as_of))
        return aged.filter(F.col("age") >= ADULT_AGE).select(
            "patient_id", "first_name", "last_name", "age", "gender", "is_active"
        )

    return rule


def _silver_appointments(bronze: DataFrame) -> DataFrame:
    return bronze.filter(F.col("status") == "completed").select(
        "appointment_id", "patient_id", "department", "doctor_name", "status"
    )


def _silver_lab_results(bronze: DataFrame) -> DataFrame:
    return bronze.filter(F.col("is_abnormal")).select(
        "result_id", "patient_id", "test_name", "result_value", "unit",
        "reference_min", "reference_max",
    )


PATIENTS = TableSpec(
    name="patients",
    key="patient_id",
    columns=(
        ("patient_id", "id"),
        ("first_name", "text"),
        ("last_name", "text"),
        ("date_of_birth", "int_days"),
        ("gender", "text"),
        ("email", "text"),
        ("phone", "text"),
        ("registered_at", "micros"),
        ("is_active", "bool"),
    ),
    summary_fields=("patient_id", "first_name", "last_name", "is_active"),
    silver_rule=adults_as_of(AS_OF_DATE),
)

APPOINTMENTS = TableSpec(
    name="appointments",
    key="appointment_id",
    columns=(
        ("appointment_id", "id"),
        ("patient_id", "id"),
        ("doctor_name", "text"),
        ("department", "text"),
        ("scheduled_at", "micros"),
        ("status", "text"),
        ("notes", "text"),
    ),
    foreign_keys=(ForeignKey("patient_id", "patients", "patient_id"),),
    summary_fields=("appointment_id", "patient_id", "department", "status"),
    silver_rule=_silver_appointments,
)

LAB_RESULTS = TableSpec(
    name="lab_results",
    key="result_id",
    columns=(
        ("result_id", "id"),
        ("patient_id", "id"),
        ("appointment_id", "id"),
        ("test_name", "text"),
        ("result_value", "number"),
        ("unit", "text"),
        ("reference_min", "number"),
        ("reference_max", "number"),
        ("is_abnormal", "bool"),
        ("recorded_at", "micros"),
    ),
    foreign_keys=(
        ForeignKey("patient_id", "patients", "patient_id"),
        ForeignKey("appointment_id", "appointments", "appointment_id"),
    ),
    summary_fields=("result_id", "patient_id", "test_name", "is_abnormal"),
    silver_rule=_silver_lab_results,
)

CLINICAL_TABLES: tuple[TableSpec, ...] = (PATIENTS, APPOINTMENTS, LAB_RESULTS)
BY_NAME: dict[str, TableSpec] = {s.name: s for s in CLINICAL_TABLES}


def clinical_topics(prefix: str = TOPIC_PREFIX, schema: str = TOPIC_SCHEMA) -> list[str]:
    return [s.topic(prefix, schema) for s in CLINICAL_TABLES]
