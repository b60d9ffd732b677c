"""Loading the CSV extracts into typed, keyed tables, and the checks and
exports around that load.

Single tables go to Parquet folders ``<target>/<table>``, refused rows to
``<target>/_rejects/<table>`` with their reason and raw fields. A full refresh
writes the same layout to a new folder ``<target>/load-<time>``, which counts
once its report is complete: readers of ``latest_load`` see all three new
tables or none. Earlier loads stay until their owner removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.operators.checks import check_rows
from cdclake.operators.diff import diff_keyed
from cdclake.operators.encode import encode_rows, message_value
from cdclake.operators.loader import LoadResult, clean_rows, load_all, typed_rows
from cdclake.operators.ranking import dense_number
from cdclake.plans.common import APPOINTMENTS, LAB_RESULTS, PATIENTS, current, read_table
from cdclake.session import configure, fresh_dir, written
from cdclake.sources.csv_files import read_csv_text, write_csv
from cdclake.sources.lake import COMMIT_MARKER, has_commit_record, last_path, overwrite, remove_own_folder
from cdclake.spec import CLINICAL_TABLES, TableSpec

CSV_TABLES = {"patients": "patient_csv", "appointments": "appointment_csv", "lab_results": "lab_csv"}
SNAPSHOT_PARTITIONS = 3
REPORT = "report"


def _csv(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, CSV_TABLES[table])


def received(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three tables as received, every column text."""
    return {table: _csv(spark, data_dir, table) for table in CSV_TABLES}


def csv_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The same from headered CSV files in ``<folder>/<table>``."""
    configure(spark)
    return {spec.name: read_csv_text(spark, spec, f"{folder}/{spec.name}") for spec in CLINICAL_TABLES}


def load_received(rows: dict[str, DataFrame], settle=None, upto: str | None = None) -> dict[str, LoadResult]:
    """The three tables typed and validated, parents before children (lazy
    unless ``settle`` materializes each result)."""
    stored = {"keep": lambda judged: written(judged, "judged")} if settle else {}
    return load_all(rows["patients"], rows["appointments"], rows["lab_results"],
                    (PATIENTS, APPOINTMENTS, LAB_RESULTS), settle, upto, **stored)


def loaded(spark: SparkSession, data_dir: str, settle=None, upto: str | None = None) -> dict[str, LoadResult]:
    """``load_received`` over the tables in a data folder."""
    return load_received(received(spark, data_dir), settle, upto)


def staged(spark: SparkSession, staging: str):
    """A ``settle`` step writing each loaded table and its rejects to
    ``staging`` and reading them back, so children reuse written parents."""

    def stage(table: str, result: LoadResult) -> LoadResult:
        result.accepted.write.mode("overwrite").parquet(f"{staging}/{table}")
        result.rejects.write.mode("overwrite").parquet(f"{staging}/_rejects/{table}")
        return LoadResult(
            accepted=spark.read.parquet(f"{staging}/{table}"),
            rejects=spark.read.parquet(f"{staging}/_rejects/{table}"),
            typed=result.typed,
        )

    return stage


def _target(spark: SparkSession, target: str | None) -> str:
    return target or fresh_dir(spark, "load")


def _load_one(spark: SparkSession, data_dir: str, table: str, target: str | None) -> DataFrame:
    root = _target(spark, target)
    staging = f"{root}/_staging/{uuid.uuid4().hex[:12]}"
    result = loaded(spark, data_dir, staged(spark, staging), upto=table)[table]
    result.rejects.write.mode("overwrite").parquet(f"{root}/_rejects/{table}")
    overwrite(result.accepted, f"{root}/{table}")
    remove_own_folder(spark, staging)
    return spark.read.parquet(f"{root}/{table}")


def load_patients(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the typed patients table (and its refused rows); return it."""
    return _load_one(spark, data_dir, "patients", target)


def load_appointments(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the typed appointments table, patient references checked; return it."""
    return _load_one(spark, data_dir, "appointments", target)


def load_lab_results(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the typed lab results table, both references checked; return it."""
    return _load_one(spark, data_dir, "lab_results", target)


def all_rejects(results: dict[str, LoadResult]) -> DataFrame:
    parts = [results[t].rejects.select("table_name", "key_text", "reason") for t in CSV_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_rejects(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every refused CSV row with its first reason.

    Runs the load into ``target``: typed tables at ``<target>/<table>`` and
    the refused rows, raw fields and reason, at ``<target>/_rejects/<table>``.
    """
    root = _target(spark, target)
    loaded(spark, data_dir, staged(spark, root))
    parts = [spark.read.parquet(f"{root}/_rejects/{t}").select("table_name", "key_text", "reason") for t in CSV_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def full_refresh(spark: SparkSession, rows: dict[str, DataFrame], target: str) -> DataFrame:
    """Reload the three tables as one unit and report loaded and refused rows.

    The tables are written to a folder of their own, parents first, and the
    report last; its commit record puts all three in place at once. After a
    failure the load before stays the latest. A rerun writes identical tables.
    """
    load = f"{target}/load-{time.time_ns()}"
    results = load_received(rows, staged(spark, load))
    parts = []
    for t in CSV_TABLES:
        rows = results[t].accepted.select(F.lit(1).alias("l"), F.lit(0).alias("r"))
        refused = results[t].rejects.select(F.lit(0).alias("l"), F.lit(1).alias("r"))
        parts.append(rows.unionByName(refused).agg(
            F.sum("l").cast("bigint").alias("loaded_rows"), F.sum("r").cast("bigint").alias("rejected_rows"),
        ).select(F.lit(t).alias("table_name"), F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"),
                 F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows")))
    return overwrite(parts[0].unionByName(parts[1]).unionByName(parts[2]), f"{load}/{REPORT}")


def latest_load(spark: SparkSession, target: str) -> str | None:
    """Folder of the last complete full refresh."""
    report = last_path(spark, f"{target}/load-*/{REPORT}/{COMMIT_MARKER}")
    return report and report.removesuffix(f"/{REPORT}/{COMMIT_MARKER}")


def load_csv_folder(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Full refresh from a folder of headered CSV files; returns ``table_name, row_id`` of every loaded row."""
    root = _target(spark, target)
    full_refresh(spark, csv_folder(spark, folder), root)
    load = latest_load(spark, root)
    parts = [spark.read.parquet(f"{load}/{spec.name}").select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_id"))
             for spec in CLINICAL_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def full_refresh_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Reload all three CSV files into a target and report rows per table."""
    return full_refresh(spark, received(spark, data_dir), _target(spark, target))


def check_tables_exist(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """After a full refresh, each keyed table exists in the target."""
    root = _target(spark, target)
    full_refresh(spark, received(spark, data_dir), root)
    load = latest_load(spark, root)
    found = [(t, 1 if has_commit_record(spark, f"{load}/{t}") else 0) for t in CSV_TABLES]
    observed = spark.createDataFrame(found, "subject string, observed bigint")
    return check_rows(observed, "tables", "exists", F.col("subject"), F.col("observed"), 1, "==")


def check_row_counts(spark: SparkSession, data_dir: str, expected: dict[str, int] | None = None,
                     target: str | None = None) -> DataFrame:
    """Row count of each loaded table against an expected count (0 by default)."""
    expected = expected or {t: 0 for t in CSV_TABLES}
    root = _target(spark, target)
    counts = full_refresh(spark, received(spark, data_dir), root)
    exp = spark.createDataFrame(list(expected.items()), "table_name string, expected bigint")
    joined = counts.join(exp, "table_name")
    return check_rows(joined, "tables", "row_count", F.col("table_name"), F.col("loaded_rows"), F.col("expected"), "==")


def check_pk_not_null(spark: SparkSession, data_dir: str, specs: Sequence[TableSpec] = CLINICAL_TABLES) -> DataFrame:
    """Rows of each CSV table whose key is empty, absent or not integer text."""
    parts = []
    for spec in specs:
        typed = typed_rows(_csv(spark, data_dir, spec.name), spec)
        counted = typed.agg(F.count_if("_bad_key").alias("n")).withColumn("subject", F.lit(spec.name))
        parts.append(check_rows(counted, "tables", "pk_not_null", F.col("subject"), F.col("n"), 0, "=="))
    return reduce(DataFrame.unionByName, parts)


def check_pk_unique(spark: SparkSession, data_dir: str, specs: Sequence[TableSpec] = CLINICAL_TABLES) -> DataFrame:
    """Keys of each CSV table held by two or more differing rows.

    Rows are compared as received; exact repeated rows count once.
    """
    parts = []
    for spec in specs:
        typed = typed_rows(_csv(spark, data_dir, spec.name), spec).filter(~F.col("_bad_key"))
        row = F.struct(*[F.col(f"_raw_{c}") for c in spec.column_names])
        per_key = typed.groupBy(spec.key).agg((~F.min(row).eqNullSafe(F.max(row))).alias("_dup"))
        counted = per_key.agg(F.count_if("_dup").alias("n")).withColumn("subject", F.lit(spec.name))
        parts.append(check_rows(counted, "tables", "pk_unique", F.col("subject"), F.col("n"), 0, "=="))
    return reduce(DataFrame.unionByName, parts)


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose non-null reference has no typed parent row."""
    clean = {spec.name: clean_rows(_csv(spark, data_dir, spec.name), spec) for spec in CLINICAL_TABLES}
    parts = []
    for spec in CLINICAL_TABLES:
        for fk in spec.foreign_keys:
            parents = clean[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
            missing = clean[spec.name].filter(F.col(fk.column).isNotNull()).join(parents, fk.column, "left_anti")
            parts.append(missing.select(
                F.lit(spec.name).alias("child_table"), F.lit(fk.column).alias("fk_column"),
                F.col(spec.key).alias("child_id"), F.col(fk.column).alias("missing_id"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_patients_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write loaded patients as headered CSV, and read them back with the load rules."""
    path = out_dir or f"{fresh_dir(spark, 'export')}/patients_csv"
    patients = loaded(spark, data_dir)["patients"].accepted
    write_csv(patients, PATIENTS, path)
    back = typed_rows(read_csv_text(spark, PATIENTS, path), PATIENTS)
    return back.select(*PATIENTS.column_names)


def encode_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded patients as snapshot change messages (key and value JSON)."""
    patients = loaded(spark, data_dir)["patients"].accepted
    return encode_rows(patients, PATIENTS, "r")


def snapshot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded row once as a read event, routed to topic and partition."""
    results = loaded(spark, data_dir)
    parts = []
    for spec in CLINICAL_TABLES:
        rows = results[spec.name].accepted
        parts.append(rows.select(
            F.lit(spec.topic()).alias("topic"),
            F.pmod(F.col(spec.key), F.lit(SNAPSHOT_PARTITIONS)).cast("int").alias("partition"),
            F.col(spec.key).alias("record_id"),
            F.lit("r").alias("op"),
            message_value(spec, "r", with_source=False).alias("value"),
        ))
    events = parts[0].unionByName(parts[1]).unionByName(parts[2])
    numbered = dense_number(events, ["topic", "partition"], ["record_id"], "offset")
    return numbered.select("topic", "partition", "offset", "record_id", "op", "value")


def diff_patients_since_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients changed between the loaded CSV snapshot and current state."""
    old = loaded(spark, data_dir)["patients"].accepted
    new = current(spark, data_dir, PATIENTS)
    diff = diff_keyed(old, new, "patient_id", PATIENTS.column_names)
    return diff.select("patient_id", "op", "changed_columns")


def main(argv: list[str] | None = None) -> int:
    """Reload the three CSV tables into a target folder and print the counts.

    python -m cdclake.plans.loading <data_dir> <target> [--csv]
    """
    import argparse

    parser = argparse.ArgumentParser(description="Full refresh of the keyed clinical tables.")
    parser.add_argument("data_dir", help="folder with patient_csv, appointment_csv and lab_csv tables")
    parser.add_argument("target", help="folder receiving load-<time>/<table> and load-<time>/_rejects/<table>")
    parser.add_argument("--csv", action="store_true", help="data_dir holds CSV files in patients/, appointments/ and lab_results/")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cdclake-full-refresh").getOrCreate()
    rows = (csv_folder if args.csv else received)(spark, args.data_dir)
    for row in full_refresh(spark, rows, args.target).collect():
        print(f"{row.table_name}: loaded {row.loaded_rows}, rejected {row.rejected_rows}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
