"""The schedule board, overdue visits and the research extract against the plain model."""

import hashlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from cdclake.plans import change_streams, research
from cdclake.sources.change_log import read_change_log
from tests import model


@pytest.fixture(params=["odd", "sf001"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def land_out_of_order(spark, data_dir, landing):
    """Three arrivals of a log, none in order."""
    for part in (2, 0, 1):
        read_change_log(spark, data_dir).where(f"pmod(xxhash64(offset), 3) = {part}").write.mode("append").parquet(landing)
        yield landing


def plain_board(log):
    cells = defaultdict(Counter)
    for a in model.current(log, "appointments").values():
        if a["scheduled_at"]:
            status = (a["status"] or "").strip(" ").lower().replace("no-show", "no_show")
            cells[a["department"], a["scheduled_at"].date()].update({"appointments", status})
    return {(*cell, *(n[name] for name in ("appointments", "scheduled", "completed", "cancelled", "no_show"))) for cell, n in cells.items()}


def test_board_whatever_the_order(spark, odd, data_dir, workdir):
    expected = plain_board(model.rows(data_dir, "change_log"))
    found = [tuple(r) for r in change_streams.stream_schedule_board(spark, data_dir).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0
    if data_dir == odd:
        for landing in land_out_of_order(spark, odd, f"{workdir}/landing"):
            board = change_streams.run_schedule_board(spark, landing, f"{workdir}/b")
        assert {tuple(r) for r in board.read().collect()} == expected
        for _ in range(2):  # everything again, and that batch retried
            board.apply_batch(read_change_log(spark, odd), 3)
            assert {tuple(r) for r in board.read().collect()} == expected


def plain_overdue(log, stop=datetime(2026, 6, 1)):
    events = defaultdict(list)
    for e in model.table_events(log, "appointments"):
        if e["source_ts_ms"] is not None:
            events[e["key_id"]].append(e)
    alerts = {}
    for key, own in events.items():
        own.sort(key=lambda e: (e["source_ts_ms"], e["offset"]))
        for e, following in zip(own, [*own[1:], None]):
            row = e["after"] if e["op"] != "d" else None
            if not row or row["status"] != "scheduled" or row["scheduled_at"] is None:
                continue
            at = lambda event: model.EPOCH + timedelta(milliseconds=event["source_ts_ms"])
            due = max(model.micros(row["scheduled_at"]) + timedelta(hours=24), at(e))
            if due <= stop and (following is None or at(following) > due):
                alerts.setdefault((key, model.micros(row["scheduled_at"])), (due, row["patient_id"], row["doctor_name"], row["department"]))
    return {(*k, *v) for k, v in alerts.items()}


def test_overdue_visits_whatever_the_order(spark, odd, data_dir, workdir):
    log = model.rows(data_dir, "change_log")
    expected = plain_overdue(log)
    found = [tuple(r) for r in change_streams.stream_overdue_appointments(spark, data_dir).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0
    if data_dir == odd:
        for landing in land_out_of_order(spark, odd, f"{workdir}/landing"):
            job = change_streams.run_overdue_visits(spark, landing, f"{workdir}/o")
        assert {tuple(r) for r in job.read().collect()} == expected
        earlier = plain_overdue(log, datetime(2025, 9, 1))
        assert {tuple(r) for r in job.read("2025-09-01").collect()} == earlier != expected  # the clock alone raises alerts
        job.apply_batch(read_change_log(spark, odd), 3)
        assert {tuple(r) for r in job.read().collect()} == expected


def test_research_extract(spark, data_dir):
    log = model.rows(data_dir, "change_log")
    people, visits, labs = (model.current(log, table) for table in model.TABLES)
    records = defaultdict(list)
    for v in visits.values():
        records[v["patient_id"]].append(("appointment", v["scheduled_at"], v["department"], v["status"], None, None, None, None))
    for r in labs.values():
        records[r["patient_id"]].append(("lab_result", r["recorded_at"], None, None, r["test_name"], r["result_value"], r["unit"], r["is_abnormal"]))
    traits = {p: (row["gender"], row["date_of_birth"] and row["date_of_birth"].year // 10 * 10) for p, row in people.items() if p in records}
    sizes = Counter(traits.values())
    traits = {p: t if sizes[t] >= 10 else (None, None) for p, t in traits.items()}
    expected = Counter()
    for p, t in traits.items():
        if t != (None, None) or Counter(traits.values())[t] >= 10:
            start = min((r[1].date() for r in records[p] if r[1]), default=None)
            subject = hashlib.sha256(f"study-1:{p}".encode()).hexdigest()
            expected.update((subject, *t, r[0], r[1] and (r[1].date() - start).days, *r[2:]) for r in records[p])
    assert Counter(tuple(r) for r in research.research_extract(spark, data_dir).collect()) == expected and expected


def test_rare_traits_are_hidden_or_left_out(spark):
    def shown(*groups):
        people = [(i * 100 + n, gender, decade) for i, (size, gender, decade) in enumerate(groups) for n in range(size)]
        rows = research.hide_rare(spark.createDataFrame(people, "patient_id long, gender string, birth_decade int"), 3).collect()
        return Counter(tuple(r)[1:] for r in rows)

    assert shown((3, "f", 1980), (2, "m", 1980)) == {("f", 1980): 3}
    assert shown((3, "f", None), (2, "m", 1980), (1, None, None)) == {("f", None): 3, (None, None): 3}
    assert shown() == {}
