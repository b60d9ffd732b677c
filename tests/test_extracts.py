"""Extract diffs, reconciliation, status edits, sampled updates."""

import hashlib
from datetime import date, datetime, timezone

import pytest

from cdclake.plans import extracts as ex
from tests import model

COLS = ["appointment_id", "patient_id", "doctor_name", "department", "scheduled_at", "status", "notes"]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def _extract(d, day):
    return {r["appointment_id"]: r for r in model.rows(d, "appointment_extracts") if r["extract_date"] == day}


def test_diff_applies_old_into_new(spark, data):
    old, new = _extract(data, date(2026, 4, 30)), _extract(data, date(2026, 5, 31))
    events = {r.appointment_id: r.asDict() for r in ex.diff_appointment_extracts(spark, data).collect()}
    replay = {k: {c: v[c] for c in COLS} for k, v in old.items()}
    for k, e in events.items():
        if e["op"] == "d":
            assert k in old and k not in new
            del replay[k]
        else:
            assert e["op"] == ("u" if k in old else "c")
            replay[k] = {c: e[c] for c in COLS}
    assert replay == {k: {c: v[c] for c in COLS} for k, v in new.items()}
    unchanged = [k for k in old if k in new and all(old[k][c] == new[k][c] for c in COLS)]
    assert not set(unchanged) & events.keys()


def test_snapshot_then_changes_replays_to_new(spark, data):
    log = sorted(ex.snapshot_then_changes(spark, data).collect(), key=lambda r: r.seq)
    assert [r.seq for r in log] == list(range(1, len(log) + 1))
    state = {}
    for r in log:
        if r.op == "d":
            state.pop(r.appointment_id, None)
        else:
            state[r.appointment_id] = r.status
    new = _extract(data, date(2026, 5, 31))
    assert state == {k: v["status"] for k, v in new.items()}


def test_as_of_and_reconcile(spark, data):
    log = model.rows(data, "change_log")
    cutoff = int(datetime(2026, 5, 31, 23, 59, tzinfo=timezone.utc).timestamp() * 1000)
    events = [e for e in model.table_events(log, "appointments") if e["source_ts_ms"] is not None and e["source_ts_ms"] <= cutoff]
    state = {k: model.logical("appointments", e["after"], k) for k, e in model.latest(events).items() if e["op"] != "d"}
    got = {r.appointment_id: r.asDict() for r in ex.appointments_as_of(spark, data).collect()}
    assert got == state
    extract = _extract(data, date(2026, 5, 31))
    expected = {}
    for k in set(extract) | set(state):
        if k not in state:
            expected[k] = ("only_in_extract", None)
        elif k not in extract:
            expected[k] = ("only_in_log", None)
        else:
            diff = [c for c in COLS[1:] if extract[k][c] != state[k][c]]
            if diff:
                expected[k] = ("differs", ",".join(diff))
    got = {r.appointment_id: (r.issue, r.differing_columns) for r in ex.reconcile_extract_with_log(spark, data).collect()}
    assert got == expected


def test_status_edits(spark, data, workdir):
    base = _extract(data, date(2026, 5, 31))
    winners = {}
    for e in {tuple(sorted(r.items())) for r in model.rows(data, "status_edits")}:
        e = dict(e)
        s = (e["status"] or "").strip(" ").lower() if e["status"] is not None else None
        if s not in ("scheduled", "completed", "cancelled", "no_show") or e["appointment_id"] not in base:
            continue
        k = (e["edited_at"], e["edit_id"])
        if e["appointment_id"] not in winners or k > winners[e["appointment_id"]][0]:
            winners[e["appointment_id"]] = (k, s)
    expected = {k: ((winners[k][1], True) if k in winners else (v["status"], False)) for k, v in base.items()}
    got = {r.appointment_id: (r.status, r.edited) for r in ex.apply_status_edits(spark, data, f"{workdir}/e").collect()}
    assert got == expected


def test_sampled_updates(spark, data, workdir):
    base = _extract(data, date(2026, 5, 31))
    cands = sorted((hashlib.md5(f"42:{k}".encode()).hexdigest(), k) for k, v in base.items() if v["status"] == "scheduled")
    picked = [k for _, k in cands[:25]]
    expected = {k: ("completed" if i < 20 else "cancelled", i + 1) for i, k in enumerate(picked)}
    got = {r.appointment_id: (r.new_status, r.rank) for r in ex.sampled_status_updates(spark, data, f"{workdir}/s").collect()}
    assert got == expected
    events = spark.read.parquet(f"{workdir}/s/events").collect()
    assert len(events) == len(picked)
