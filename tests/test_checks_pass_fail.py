"""Each data-quality check, passing on a clean hand-made data folder and
failing on a broken one."""

import json
from datetime import datetime

import pytest

from cdclake.plans import current_tables, lake_streams, loading, topic_checks
from cdclake.sources.change_log import CHANGE_LOG_SCHEMA

TOPIC = "clinic.public.{}"
KEYS = {"patients": "patient_id", "appointments": "appointment_id", "lab_results": "result_id"}


def message(table, key, op, after, offset):
    # Made-up change messages for the test.
    value = None if op is None else json.dumps({"op": op, "before": None, "after": after, "source": {"ts_ms": 1000 + offset}}).encode()
    return (json.dumps({KEYS[table]: key}).encode(), value, TOPIC.format(table), key % 3, offset,
            datetime(2026, 1, 1, 0, 0, offset % 60), 0)


def csv_tables(spark, folder, patients, appointments, labs):
    spark.createDataFrame(patients, "patient_id string, first_name string, last_name string, date_of_birth string, "
                          "gender string, email string, phone string, registered_at string, is_active string") \
        .write.parquet(f"{folder}/patient_csv.parquet")
    spark.createDataFrame(appointments, "appointment_id string, patient_id string, doctor_name string, department string, "
                          "scheduled_at string, status string, notes string").write.parquet(f"{folder}/appointment_csv.parquet")
    spark.createDataFrame(labs, "result_id string, patient_id string, appointment_id string, test_name string, "
                          "result_value string, unit string, reference_min string, reference_max string, "
                          "is_abnormal string, recorded_at string").write.parquet(f"{folder}/lab_csv.parquet")


PATIENT = {"patient_id": 1, "first_name": "Ana", "last_name": "Lind", "date_of_birth": 3000, "gender": "F",
           "email": "a@example.org", "phone": "1 2 3", "registered_at": 0, "is_active": True}
APPOINTMENT = {"appointment_id": 10, "patient_id": 1, "doctor_name": "Dr. Vale", "department": "cardiology",
               "scheduled_at": 0, "status": "completed", "notes": None}
LAB = {"result_id": 20, "patient_id": 1, "appointment_id": 10, "test_name": "ldl", "result_value": 200.0, "unit": "mg/dL",
       "reference_min": 0.0, "reference_max": 129.0, "is_abnormal": True, "recorded_at": 0}
CSV_PATIENT = ("1", "Ana", "Lind", "1978-03-21", "F", "a@example.org", "1 2 3", "2020-01-01 08:00:00", "True")
CSV_APPOINTMENT = ("10", "1", "Dr. Vale", "cardiology", "2025-01-01 09:00:00", "completed", "")
CSV_LAB = ("20", "1", "10", "ldl", "200", "mg/dL", "0", "129", "True", "2025-01-01 10:00:00")


@pytest.fixture()
def clean(spark, workdir):
    rows = [message("patients", 1, "r", PATIENT, 0), message("appointments", 10, "r", APPOINTMENT, 1),
            message("lab_results", 20, "r", LAB, 2)]
    spark.createDataFrame(rows, CHANGE_LOG_SCHEMA).write.parquet(f"{workdir}/clean/change_log.parquet")
    csv_tables(spark, f"{workdir}/clean", [CSV_PATIENT], [CSV_APPOINTMENT], [CSV_LAB])
    return f"{workdir}/clean"


@pytest.fixture()
def broken(spark, workdir):
    rows = [message("patients", 1, "r", PATIENT, 0), message("patients", 1, "d", None, 3),
            message("appointments", 10, "r", APPOINTMENT, 1),
            (b'{"appointment_id":11}', b'{"op":"c","after":', TOPIC.format("appointments"), 2, 4, datetime(2026, 1, 1), 0)]
    spark.createDataFrame(rows, CHANGE_LOG_SCHEMA).write.parquet(f"{workdir}/broken/change_log.parquet")
    csv_tables(spark, f"{workdir}/broken", [CSV_PATIENT, (" ",) + CSV_PATIENT[1:], ("1",) + CSV_PATIENT[1:2] + ("Other",) + CSV_PATIENT[3:]],
               [CSV_APPOINTMENT], [CSV_LAB])
    return f"{workdir}/broken"


def verdicts(df):
    return {r.subject: r.passed for r in df.collect()}


def test_checks_pass_on_clean_data(spark, clean, workdir):
    assert all(verdicts(topic_checks.check_topics(spark, clean)).values())
    assert all(verdicts(topic_checks.check_envelopes(spark, clean)).values())
    assert all(verdicts(loading.check_pk_not_null(spark, clean)).values())
    assert all(verdicts(loading.check_pk_unique(spark, clean)).values())
    assert all(verdicts(loading.check_tables_exist(spark, clean, f"{workdir}/t1")).values())
    assert all(verdicts(current_tables.check_fk_current(spark, clean)).values())
    assert all(verdicts(lake_streams.check_lake_layer(spark, clean, f"{workdir}/l1")).values())
    assert all(verdicts(loading.check_row_counts(spark, clean, {"patients": 1, "appointments": 1, "lab_results": 1},
                                                 f"{workdir}/t2")).values())


def test_checks_fail_on_broken_data(spark, broken, workdir):
    topics = verdicts(topic_checks.check_topics(spark, broken))
    assert topics == {"clinic.public.patients": True, "clinic.public.appointments": True, "clinic.public.lab_results": False}
    envelopes = verdicts(topic_checks.check_envelopes(spark, broken))
    assert envelopes["clinic.public.appointments"] is False and envelopes["clinic.public.patients"] is True
    assert verdicts(loading.check_pk_not_null(spark, broken))["patients"] is False
    assert verdicts(loading.check_pk_unique(spark, broken))["patients"] is False
    fks = verdicts(current_tables.check_fk_current(spark, broken))
    assert fks["appointments.patient_id"] is False
    lake = verdicts(lake_streams.check_lake_layer(spark, broken, f"{workdir}/l2"))
    assert lake == {"patients": True, "appointments": True, "lab_results": False}
    # Patient 1 has conflicting rows, so nothing loads: the children become orphans.
    expected = {"patients": 1, "appointments": 1, "lab_results": 1}
    assert not any(verdicts(loading.check_row_counts(spark, broken, expected, f"{workdir}/t3")).values())
