"""Lab intake: catalogue lookup, validation, ids and insertion."""

import pytest

from cdclake.plans import intake as it
from tests import model


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def _model(d):
    log = model.rows(d, "change_log")
    patients, appts, labs = (model.current(log, t) for t in model.TABLES)
    cat = {r["test_name"].strip(" ").lower(): r for r in model.rows(d, "lab_tests") if r["catalogue"] == "standard"}
    by_ref = {}
    for r in model.rows(d, "lab_intake"):
        by_ref.setdefault(r["intake_ref"], set()).add(tuple(sorted(r.items())))
    result = {}
    for ref, versions in by_ref.items():
        if ref is None:
            continue
        if len(versions) > 1:
            result[ref] = ("conflict", None)
            continue
        r = dict(next(iter(versions)))
        test = r["test_name"].strip(" ").lower() if r["test_name"] is not None else None
        if r["appointment_id"] is None or r["appointment_id"] not in appts:
            reason = "no_appointment"
        elif r["patient_id"] is not None and r["patient_id"] not in patients:
            reason = "unknown_patient"
        elif test not in cat:
            reason = "unknown_test"
        elif r["result_value"] is None:
            reason = "no_value"
        else:
            reason = None
        result[ref] = (reason, r)
    top = max(labs, default=0)
    ids = {ref: top + i + 1 for i, ref in enumerate(sorted(by_ref, key=lambda s: s.encode("utf-8")))}
    return result, ids, appts, cat


def test_validation_and_ids(spark, data, workdir):
    result, ids, _, _ = _model(data)
    got = {r.intake_ref: (r.valid, r.reason) for r in it.intake_validation(spark, data, f"{workdir}/q").collect()}
    assert got == {ref: (reason is None, reason) for ref, (reason, _) in result.items()}
    got_ids = {r.intake_ref: r.result_id for r in it.assign_lab_result_ids(spark, data).collect()}
    assert got_ids == ids


def test_reference_ranges_keep_every_row(spark, data):
    rows = it.lab_reference_ranges(spark, data).collect()
    assert len(rows) == len(model.rows(data, "lab_intake"))
    _, _, _, cat = _model(data)
    for r in rows:
        entry = cat.get(r.test_name)
        assert (r.unit, r.reference_min) == ((entry["unit"], entry["reference_min"]) if entry else (None, None))


def test_insert(spark, data, workdir):
    result, ids, appts, cat = _model(data)
    got = {r.result_id: r for r in it.insert_lab_intake(spark, data, f"{workdir}/i").collect()}
    valid = {ref: r for ref, (reason, r) in result.items() if reason is None}
    assert set(got) == {ids[ref] for ref in valid}
    for ref, r in valid.items():
        row = got[ids[ref]]
        entry = cat[r["test_name"].strip(" ").lower()]
        assert row.patient_id == (r["patient_id"] if r["patient_id"] is not None else appts[r["appointment_id"]]["patient_id"])
        assert row.is_abnormal == (r["result_value"] < entry["reference_min"] or r["result_value"] > entry["reference_max"])
        assert row.unit == entry["unit"]
    assert spark.read.parquet(f"{workdir}/i/events").count() == len(valid)
