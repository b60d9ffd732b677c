"""Report jobs on a few records, with the expected rows written out."""

import json
from datetime import date, datetime, timezone

import pytest

from cdclake.plans import current_tables, lake_streams, loading
from cdclake.spec import APPOINTMENTS, LAB_RESULTS, PATIENTS

SPECS = {spec.name: spec for spec in (PATIENTS, APPOINTMENTS, LAB_RESULTS)}


def at(*when):
    return int(datetime(*when, tzinfo=timezone.utc).timestamp() * 1_000_000)


def patient(key, born, phone="1"):
    return "patients", [key, "Ann", "Lee", born, "F", "a@example.org", phone, at(2024, 1, 1), True]


def visit(key, patient_id, doctor, department, scheduled, status):
    return "appointments", [key, patient_id, doctor, department, scheduled, status, None]


def lab(key, patient_id, appointment, test, value, low, high, abnormal):
    return "lab_results", [key, patient_id, appointment, test, value, "u", low, high, abnormal, at(2025, 5, 1)]


# Made-up changes, in order; "d" deletes the record.
CHANGES = [
    ("c", patient(1, 3652)),  # born 1980-01-01
    ("c", patient(2, 16436)),  # born 2015-01-01
    ("c", patient(3, 3652)),
    ("d", patient(3, 3652)),
    ("c", patient(4, None)),
    ("c", visit(10, 1, "Dr. A", "cardiology", at(2025, 3, 5, 9), "scheduled")),
    ("u", visit(10, 1, "Dr. A", "cardiology", at(2025, 3, 5, 9), "completed")),
    ("c", visit(11, 1, "Dr. A", "cardiology", at(2025, 3, 31, 10), "completed")),
    ("u", visit(11, 1, "Dr. A", "cardiology", at(2025, 3, 31, 10), "cancelled")),
    ("c", visit(12, 2, "Dr. B", "surgery", at(2025, 4, 1, 8), "No-Show")),
    ("c", visit(13, 2, "Dr. A", "cardiology", at(2030, 1, 1), "scheduled")),
    ("c", visit(14, 2, "Dr. B", "surgery", at(2025, 4, 2), "completed")),
    ("d", visit(14, 2, "Dr. B", "surgery", at(2025, 4, 2), "completed")),
    ("c", lab(20, 1, 10, "glucose", 5.0, 4.0, 6.0, False)),
    ("c", lab(21, 1, 11, "glucose", 9.0, 4.0, 6.0, False)),  # outside its range, yet not flagged
    ("c", lab(22, 2, 10, "glucose", 6.0, 4.0, 6.0, True)),  # on the bound; another patient's visit
    ("c", lab(23, 2, 12, "iron", None, 2.0, 3.0, True)),
    ("c", lab(24, 1, None, "iron", 1.0, 2.0, 3.0, True)),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clinic"))
    messages = []
    for n, (op, (table, values)) in enumerate(CHANGES):
        spec, ms = SPECS[table], at(2025, 6, 1) // 1_000 + n
        row = dict(zip(spec.column_names, values, strict=True))
        value = {"before": row if op == "d" else None, "after": None if op == "d" else row, "source": {"ts_ms": ms, "table": table}, "op": op, "ts_ms": ms}
        key = {spec.column_names[0]: values[0]}
        messages.append((json.dumps(key).encode(), json.dumps(value).encode(), f"clinic.public.{table}", 0, n, datetime(2025, 6, 1), 0))
    log = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp_ntz, timestampType int"
    spark.createDataFrame(messages, log).write.parquet(f"{folder}/change_log.parquet")
    received = {
        "patient_csv": [(key, "Ann", "Lee", "1980-01-01", "F", "a@example.org", phone, "2024-01-01 00:00:00", "True") for key, phone in (("1", "2"), ("5", "1"))],
        "appointment_csv": [], "lab_csv": [],
    }
    for (name, rows), spec in zip(received.items(), SPECS.values()):
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in spec.column_names)).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    current_tables.current_completed_appointments: [(10, 1, "cardiology", "Dr. A", "completed")],
    current_tables.current_abnormal_lab_results: [
        (22, 2, "glucose", 6.0, "u", 4.0, 6.0), (23, 2, "iron", None, "u", 2.0, 3.0), (24, 1, "iron", 1.0, "u", 2.0, 3.0)],
    current_tables.adult_minor_split: [(3, 1, 1)],  # one without a date of birth
    current_tables.abnormal_rate: [(5, 3, 60.0)],
    current_tables.abnormal_rate_by_test: [("glucose", 3, 1, 1, 100 / 3), ("iron", 2, 2, 1, 100.0)],
    current_tables.range_flag_lab_results: [
        (20, 5.0, 4.0, 6.0, False), (21, 9.0, 4.0, 6.0, True), (22, 6.0, 4.0, 6.0, False), (23, None, 2.0, 3.0, None), (24, 1.0, 2.0, 3.0, True)],
    current_tables.lab_flag_mismatches: [(21, "glucose", 9.0, 4.0, 6.0, False, True), (22, "glucose", 6.0, 4.0, 6.0, True, False)],
    current_tables.abnormal_by_department: [("cardiology", 3, 1, 2), ("surgery", 1, 1, 1)],
    current_tables.lab_parent_lookup: [
        (20, 10, 1, 1, datetime(2025, 3, 5, 9), "completed", True), (21, 11, 1, 1, datetime(2025, 3, 31, 10), "cancelled", True),
        (22, 10, 2, 1, datetime(2025, 3, 5, 9), "completed", False), (23, 12, 2, 2, datetime(2025, 4, 1, 8), "No-Show", True)],
    current_tables.labs_on_uncompleted_appointments: [(21, 11, "cancelled"), (23, 12, "No-Show")],
    current_tables.department_completion_rates: [("cardiology", 2, 1, 1, 0, 0, 0.5), ("surgery", 1, 0, 0, 1, 0, 0.0)],
    current_tables.doctor_monthly_workload: [("Dr. A", date(2025, 3, 1), 2, 1), ("Dr. A", date(2030, 1, 1), 1, 0), ("Dr. B", date(2025, 4, 1), 1, 0)],
    lake_streams.stale_silver_appointments: [(11, "cancelled", 1), (14, None, 1)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report(spark, data_dir, job):
    assert sorted((tuple(r) for r in job(spark, data_dir).collect()), key=lambda r: r[:2]) == EXPECTED[job]


def test_patients_changed_since_the_load(spark, data_dir):
    found = {r["patient_id"]: (r["op"], r["changed_columns"]) for r in loading.diff_patients_since_load(spark, data_dir).collect()}
    assert {key: op for key, (op, _) in found.items()} == {1: "u", 2: "c", 4: "c", 5: "d"}
    assert found[1][1] == "phone"
