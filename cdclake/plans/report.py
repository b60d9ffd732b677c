"""The consistency report: every check as one table with an overall verdict.

A check that raises does not stop the report; its rows appear with observed
null and passed false. Run from the command line, the process exits with
status 1 when the overall verdict fails::

    python -m cdclake.plans.report <data_dir> [--groups tables,topics,lake,keys]
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cdclake.operators.checks import failed_check, overall
from cdclake.plans import current_tables, lake_streams, loading, topic_checks
from cdclake.session import configure, fresh_dir
from cdclake.spec import CLINICAL_TABLES, TableSpec, clinical_topics

logger = logging.getLogger(__name__)

TABLES = ["patients", "appointments", "lab_results"]
FK_SUBJECTS = ["appointments.patient_id", "lab_results.patient_id", "lab_results.appointment_id"]


def _checks(spark: SparkSession, data_dir: str, work: str) -> list[tuple[str, str, list[str], int, Callable[[list[TableSpec]], DataFrame]]]:
    """(group, check, subjects, expected, run) for every check, in report order.

    ``run`` takes the tables that exist; checks of single tables leave out the others.
    """
    target, lake = f"{work}/tables", f"{work}/lake"
    return [
        ("tables", "exists", TABLES, 1, lambda _: loading.check_tables_exist(spark, data_dir, target)),
        ("tables", "pk_not_null", TABLES, 0, lambda there: loading.check_pk_not_null(spark, data_dir, there)),
        ("tables", "pk_unique", TABLES, 0, lambda there: loading.check_pk_unique(spark, data_dir, there)),
        ("topics", "has_messages", clinical_topics(), 1, lambda _: topic_checks.check_topics(spark, data_dir)),
        ("topics", "envelopes", clinical_topics(), 0, lambda _: topic_checks.check_envelopes(spark, data_dir)),
        ("lake", "silver_rows", TABLES, 1, lambda _: lake_streams.check_lake_layer(spark, data_dir, lake)),
        ("keys", "fk_orphans", FK_SUBJECTS, 0, lambda _: current_tables.check_fk_current(spark, data_dir)),
    ]


def consistency_report(spark: SparkSession, data_dir: str, groups: list[str] | None = None,
                       work: str | None = None) -> DataFrame:
    """Rows of the selected check groups (all by default) and the overall verdict.

    A table that does not exist fails that check, and its other checks are skipped.
    """
    configure(spark)
    work = work or fresh_dir(spark, "report")
    rows, there = None, list(CLINICAL_TABLES)
    for group, check, subjects, expected, run in _checks(spark, data_dir, work):
        if groups and group not in groups or group == "tables" and not there:
            continue
        try:
            part = _materialized(spark, run(there))
        except Exception:
            logger.exception("check %s of group %s could not run", check, group)
            part = None
            for subject in subjects:
                failed = failed_check(spark, group, check, subject, expected)
                part = failed if part is None else part.unionByName(failed)
        if check == "exists":
            passed = {row.subject for row in part.where("passed").collect()}
            there = [spec for spec in CLINICAL_TABLES if spec.name in passed]
        rows = part if rows is None else rows.unionByName(part)
    return overall(rows)


def _materialized(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Run a check now, so that its failure is caught here; check results are a few rows."""
    return spark.createDataFrame(df.collect(), df.schema)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run the consistency checks.")
    parser.add_argument("data_dir")
    parser.add_argument("--groups", default="", help="comma-separated: tables,topics,lake,keys")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cdclake-consistency").getOrCreate()
    groups = [g for g in args.groups.split(",") if g] or None
    report = consistency_report(spark, args.data_dir, groups).collect()
    for row in report:
        print(f"{'PASS' if row.passed else 'FAIL'} {row.group}/{row.check} {row.subject}: "
              f"observed={row.observed} expected={row.expected}")
    return 0 if report[-1].passed else 1


if __name__ == "__main__":
    sys.exit(main())
