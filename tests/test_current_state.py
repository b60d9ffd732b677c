"""Current tables and the reports over them, against the plain-Python model."""

import math
from collections import Counter

import pytest

from cdclake.plans import current_tables as ct
from cdclake.plans.common import APPOINTMENTS, LAB_RESULTS, PATIENTS, current
from tests import model

SPECS = {"patients": PATIENTS, "appointments": APPOINTMENTS, "lab_results": LAB_RESULTS}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request):
    d = request.getfixturevalue(request.param)
    return d, model.rows(d, "change_log")


@pytest.mark.parametrize("table", model.TABLES)
def test_current_table_matches_model(spark, data, table):
    d, log = data
    expected = model.current(log, table)
    got = {r[model.KEYS[table]]: r.asDict() for r in current(spark, d, SPECS[table]).collect()}
    assert got.keys() == expected.keys()
    for k, row in expected.items():
        for c, v in row.items():
            g = got[k][c]
            if isinstance(v, float) and isinstance(g, float) and math.isnan(v):
                assert math.isnan(g)
            else:
                assert g == v, (table, k, c, g, v)


def test_written_current_table_reads_back(spark, sf001, workdir):
    df = ct.current_patients(spark, sf001, out_dir=f"{workdir}/patients")
    assert df.count() == current(spark, sf001, PATIENTS).count()
    assert df.schema["patient_id"].dataType.simpleString() == "bigint"


def test_hot_record_is_one_row(spark, sf001):
    rows = current(spark, sf001, PATIENTS).filter("patient_id = 1").collect()
    assert len(rows) == 1


def test_adults_apply_rule_to_state(spark, data):
    d, log = data
    patients = model.current(log, "patients")
    expected = set()
    for k, r in patients.items():
        if r["date_of_birth"] is None:
            continue
        a = model.age((r["date_of_birth"] - model.date(1970, 1, 1)).days)
        if a >= 18:
            expected.add((k, a))
    got = {(r.patient_id, r.age) for r in ct.current_adult_patients(spark, d).collect()}
    assert got == expected


def test_counts_and_rates(spark, data):
    d, log = data
    labs = model.current(log, "lab_results")
    appts = model.current(log, "appointments")
    patients = model.current(log, "patients")
    counts = {r.table_name: r.row_count for r in ct.table_row_counts(spark, d).collect()}
    assert counts == {"patients": len(patients), "appointments": len(appts), "lab_results": len(labs)}
    rate = ct.abnormal_rate(spark, d).collect()[0]
    abnormal = sum(1 for r in labs.values() if r["is_abnormal"] is True)
    assert (rate.total, rate.abnormal) == (len(labs), abnormal)
    assert rate.abnormal_pct == (pytest.approx(100 * abnormal / len(labs)) if labs else None)


def test_value_counts_sorted_with_null_first(spark, data):
    d, log = data
    rows = ct.value_counts(spark, d).collect()
    appts = model.current(log, "appointments")
    status = Counter(r["status"] for r in appts.values())
    got = {r.value: r.row_count for r in rows if r.column_name == "status"}
    assert got == dict(status)
    keys = [(r.column_name, r.value) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] is not None, k[1] or ""))


def test_computed_flag_bounds_are_normal(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [(1.0, 1.0, 2.0), (2.0, 1.0, 2.0), (0.99, 1.0, 2.0), (2.01, 1.0, 2.0), (None, 1.0, 2.0), (1.5, None, 2.0)],
        "result_value double, reference_min double, reference_max double",
    )
    got = [r[0] for r in df.select(ct.computed_abnormal()).collect()]
    assert got == [False, False, True, True, None, None]
    assert df.select(F.count("*")).collect()[0][0] == 6


def test_fk_orphans_count_null_references_never(spark, data):
    d, log = data
    patients = model.current(log, "patients")
    appts = model.current(log, "appointments")
    labs = model.current(log, "lab_results")
    expected = {
        "appointments.patient_id": sum(1 for r in appts.values() if r["patient_id"] is not None and r["patient_id"] not in patients),
        "lab_results.patient_id": sum(1 for r in labs.values() if r["patient_id"] is not None and r["patient_id"] not in patients),
        "lab_results.appointment_id": sum(1 for r in labs.values() if r["appointment_id"] is not None and r["appointment_id"] not in appts),
    }
    got = {r.subject: (r.observed, r.passed) for r in ct.check_fk_current(spark, d).collect()}
    assert got == {k: (v, v == 0) for k, v in expected.items()}


def test_patient_lab_summary_zero_fills(spark, data):
    d, log = data
    patients = model.current(log, "patients")
    appts = model.current(log, "appointments")
    labs = model.current(log, "lab_results")
    got = {r.patient_id: r for r in ct.patient_lab_summary(spark, d).collect()}
    assert got.keys() == patients.keys()
    for pid, row in got.items():
        mine = [a for a in appts.values() if a["patient_id"] == pid]
        done = [a for a in mine if a["status"] == "completed"]
        assert row.appointments == len(mine) and row.completed == len(done)
        last = max((a["scheduled_at"] for a in done if a["scheduled_at"] is not None), default=None)
        assert row.last_completed_at == last
        assert row.lab_results == sum(1 for r in labs.values() if r["patient_id"] == pid)
