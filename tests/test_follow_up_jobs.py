"""Jobs on current patients, field drift, lake upkeep and lab alerts against the plain model."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cdclake.operators.as_of import latest_before
from cdclake.plans import change_streams, drift, lake_upkeep, patients
from cdclake.sources.change_log import read_change_log
from cdclake.streaming import rewrite
from cdclake.streaming.medallion import LAKE_TABLES, lake_table, read_lake, run_streams
from tests import model


@pytest.fixture(params=["odd", "sf001"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def log(data_dir):
    return model.rows(data_dir, "change_log")


def test_patient_documents_hold_every_child_once(spark, data_dir, log):
    people, *children = (model.current(log, table) for table in model.TABLES)
    expected = {p: ([], []) for p in people}
    for lists, rows in enumerate(children):
        for key, row in sorted(rows.items()):
            if row["patient_id"] in expected:
                expected[row["patient_id"]][lists].append((key, *(v for c, v in row.items() if c not in ("patient_id", ("appointment_id", "result_id")[lists]))))
    found = patients.patient_documents(spark, data_dir)
    assert found.columns == ["patient_id", "first_name", "last_name", "date_of_birth", "appointments", "lab_results"]
    rows = {r["patient_id"]: r for r in found.collect()}
    assert {p: tuple([tuple(x) for x in r[name]] for name in ("appointments", "lab_results")) for p, r in rows.items()} == expected
    assert all(tuple(r)[1:4] == tuple(people[p][c] for c in ("first_name", "last_name", "date_of_birth")) for p, r in rows.items())


def test_results_without_a_later_visit(spark, data_dir, log):
    people, visits, labs = (model.current(log, table) for table in model.TABLES)
    times = defaultdict(list)
    for v in visits.values():
        if v["scheduled_at"] and (v["status"] or "").strip(" ").lower() in ("completed", "scheduled"):
            times[v["patient_id"]].append(v["scheduled_at"])
    expected = sorted(
        (key, r["patient_id"], r["test_name"], r["recorded_at"], people[r["patient_id"]]["phone"]) for key, r in labs.items()
        if r["is_abnormal"] and r["recorded_at"] and r["patient_id"] in people and not any(t > r["recorded_at"] for t in times[r["patient_id"]]))
    assert sorted(tuple(r) for r in patients.abnormal_without_follow_up(spark, data_dir).collect()) == expected and expected


def test_field_drift(spark, data_dir, log):
    found, seen = defaultdict(list), set()
    for r in log:
        table = r["topic"].rsplit(".", 1)[1]
        after = (model.parse_object(r["value"]) or {}).get("after")
        place = r["topic"], r["partition"], r["offset"]
        if table not in model.TABLES or not isinstance(after, dict) or place in seen:
            continue
        seen.add(place)
        row = model.image(after, table)
        findings = [(f, "unknown") for f in after if f not in row] + [(c, "missing") for c in row if c not in after]
        for field, finding in findings + [(c, "unreadable") for c in row if after.get(c) is not None and row[c] is None]:
            found[table, field, finding].append(r["timestamp"])
    expected = {(*k, len(t), min(t), max(t)) for k, t in found.items()}
    assert {tuple(r) for r in drift.schema_drift_report(spark, data_dir).collect()} == expected and expected


def test_unknown_missing_and_unreadable_fields_of_one_message(spark):
    # Made-up change of a patient.
    value = json.dumps({"op": "u", "after": {"patient_id": "P1", "First_name": "A", "first_name": None, "last_name": 5, "vip": None}}).encode()
    rows = [(value, drift.CLINICAL_TABLES[0].topic(), 0, 1)] * 2
    log = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long").withColumn("timestamp", F.lit("2026-01-01").cast("timestamp_ntz"))
    found = {(r["field"], r["finding"], r["messages"]) for r in drift.table_drift(log, drift.CLINICAL_TABLES[0]).collect()}
    assert found == {("First_name", "unknown", 1), ("vip", "unknown", 1), ("patient_id", "unreadable", 1), ("last_name", "unreadable", 1),
                     *((c, "missing", 1) for c in ("date_of_birth", "gender", "email", "phone", "registered_at", "is_active"))}


def lake_rows(spark, root):
    return {t.name: Counter(tuple(r) for r in read_lake(spark, t, root).collect()) for t in LAKE_TABLES}


def test_deleted_patients_leave_the_lake(spark, odd, workdir, monkeypatch):
    log, root = model.rows(odd, "change_log"), f"{workdir}/lake"
    read_change_log(spark, odd).where("offset % 2 = 0").write.parquet(f"{workdir}/landing")
    run_streams(spark, f"{workdir}/landing", root)
    read_change_log(spark, odd).where("offset % 2 = 1").write.mode("append").parquet(f"{workdir}/landing")
    run_streams(spark, f"{workdir}/landing", root)
    deleted = {k for k, e in model.latest(model.table_events(log, "patients")).items() if e["op"] == "d"}
    before = lake_rows(spark, root)
    place = {t.name: read_lake(spark, t, root).columns.index("patient_id") for t in LAKE_TABLES}
    kept = {name: Counter({r: n for r, n in rows.items() if r[place[name]] not in deleted}) for name, rows in before.items()}
    gone = Counter()
    for name, rows in before.items():
        for r, n in (rows - kept[name]).items():
            gone[(*name.split("_", 1), r[place[name]])] += n

    # A stop after each write of the first table leaves it as it was or as it should be.
    finish = rewrite.finish_rewrite
    calls = iter(range(9))

    def stopped(spark, path):
        if next(calls) == 2:
            raise OSError("made-up stop before the rows are in their place")
        finish(spark, path)

    monkeypatch.setattr(rewrite, "finish_rewrite", stopped)
    monkeypatch.setattr(lake_upkeep, "finish_rewrite", stopped)
    with pytest.raises(OSError):
        lake_upkeep.purge_deleted_patients(spark, odd, root)
    monkeypatch.undo()
    first = lake_table("bronze", "patients")
    assert Counter(tuple(r) for r in read_lake(spark, first, root).collect()) == kept[first.name]

    report = {tuple(r)[:3]: r["removed_rows"] for r in lake_upkeep.purge_deleted_patients(spark, odd, root).collect()}
    assert report == {k: n for k, n in gone.items() if k[:2] != ("bronze", "patients")} and report
    assert lake_rows(spark, root) == kept
    assert lake_upkeep.purge_deleted_patients(spark, odd, root).count() == 0
    whole = {tuple(r)[:3]: r["removed_rows"] for r in lake_upkeep.purge_deleted_patients(spark, odd).collect()}
    assert whole == dict(gone)
    run_streams(spark, f"{workdir}/landing", root)  # streams go on
    assert lake_rows(spark, root) == kept


def test_missing_adults_are_added_once(spark, data_dir, log, workdir):
    there = set()
    for r in log:
        after = (model.parse_object(r["value"]) or {}).get("after")
        if r["topic"] == model.TOPIC.format("patients") and isinstance(after, dict):
            row = model.image(after, "patients")
            if row["date_of_birth"] is not None and model.age(row["date_of_birth"], r["timestamp"].date()) >= 18:
                there.add(row["patient_id"])
    expected = set()
    for key, p in model.current(log, "patients").items():
        if p["date_of_birth"] and key not in there:
            years = model.age((p["date_of_birth"] - model.EPOCH.date()).days)
            if years >= 18:
                expected.add((key, p["first_name"], p["last_name"], years, p["gender"], p["is_active"], p["date_of_birth"] + timedelta(days=6570)))
    assert {tuple(r) for r in lake_upkeep.silver_adults_top_up(spark, data_dir).collect()} == expected and expected
    root, table = f"{workdir}/lake", lake_table("silver", "patients")
    assert lake_upkeep.silver_adults_top_up(spark, data_dir, root).count() > len(expected)  # an empty lake lacks all adults
    rows = read_lake(spark, table, root).count()
    lake_upkeep.silver_adults_top_up(spark, data_dir, root)
    assert read_lake(spark, table, root).count() == rows


def plain_alerts(log):
    order = lambda e: (e["source_ts_ms"], e["offset"])
    timed = {t: sorted((e for e in model.table_events(log, t) if e["source_ts_ms"] is not None), key=order) for t in model.TABLES}
    history = {t: defaultdict(list) for t in model.TABLES}
    for t, events in timed.items():
        for e in events:
            history[t][e["key_id"]].append(e)

    def standing(table, key, ts):
        known = [e for e in history[table][key] if e["source_ts_ms"] <= ts]
        return known[-1]["after"] if known and known[-1]["op"] != "d" else {}

    alerts, told = [], set()
    for e in timed["lab_results"]:
        if e["key_id"] in told or not (e["after"] or {}).get("is_abnormal"):
            continue
        told.add(e["key_id"])
        if e["op"] != "r":
            row, ts = e["after"], e["source_ts_ms"]
            visit, patient = standing("appointments", row["appointment_id"], ts), standing("patients", row["patient_id"], ts)
            alerts.append((e["key_id"], model.EPOCH + timedelta(milliseconds=ts), row["patient_id"], row["test_name"], row["result_value"],
                           visit.get("doctor_name"), visit.get("department"), patient.get("phone")))
    return sorted(alerts, key=str)


def test_lab_alerts_whatever_the_order(spark, odd, workdir):
    log = model.rows(odd, "change_log")
    expected = plain_alerts(log)
    assert expected
    assert sorted((tuple(r) for r in change_streams.stream_abnormal_lab_alerts(spark, odd).collect()), key=str) == expected
    for part in (2, 0, 1):  # arrivals out of order
        read_change_log(spark, odd).where(f"pmod(xxhash64(offset), 3) = {part}").write.mode("append").parquet(f"{workdir}/landing")
        job = change_streams.run_lab_alerts(spark, f"{workdir}/landing", f"{workdir}/a")
    assert sorted((tuple(r) for r in job.read().collect()), key=str) == expected
    stored = job.alerts.read().count()
    job.apply_batch(read_change_log(spark, odd), 9)  # everything again
    assert job.alerts.read().count() == stored


def test_lookup_as_of_a_time_equals_a_search(spark):
    events = [(k, t, p, (f"{k}-{t}-{p}",)) for k in (1, 2) for t in range(0, 300, 7) for p in (0, 1) if (k + t + p) % 5]
    lookups = [(i, k, t) for i, (k, t) in enumerate([(k, t) for k in (1, 2, 3, None) for t in (-5, 0, 3, 7, 100, 294, 999, None)])]
    frames = spark.createDataFrame(lookups, "id int, key int, ts long"), spark.createDataFrame(events, "key int, ts long, place int, value struct<said: string>")
    found = {r["id"]: r["value"] and r["value"]["said"] for r in latest_before(*frames, slice_ms=50).collect()}
    for i, key, ts in lookups:
        known = [e for e in events if e[0] == key and ts is not None and e[1] <= ts]
        assert found[i] == (max(known, key=lambda e: e[1:3])[3][0] if known else None)
