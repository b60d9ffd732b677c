"""Shared inputs of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdclake.operators.events import table_events
from cdclake.operators.state import current_state
from cdclake.session import configure
from cdclake.sources.change_log import read_change_log, read_table
from cdclake.spec import APPOINTMENTS, LAB_RESULTS, PATIENTS, TableSpec

__all__ = [
    "APPOINTMENTS", "LAB_RESULTS", "PATIENTS", "change_log", "current",
    "events", "read_table",
]


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_change_log(spark, data_dir)


def events(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return table_events(change_log(spark, data_dir), spec)


def current(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return current_state(events(spark, data_dir, spec), spec)
