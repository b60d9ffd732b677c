"""Message-level jobs against the plain-Python model."""

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cdclake.operators import events
from cdclake.plans import topic_checks as tc
from tests import model

CLINICAL = [model.TOPIC.format(t) for t in model.TABLES]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request):
    d = request.getfixturevalue(request.param)
    return d, model.rows(d, "change_log")


def test_route_topics(spark, data):
    d, log = data
    expected = Counter((r["topic"].rsplit(".", 1)[1], r["topic"], r["partition"], r["offset"])
                       for r in log if r["topic"] in CLINICAL)
    got = Counter(tuple(r) for r in tc.route_topics(spark, d).collect())
    assert got == expected


def test_dedupe_redelivered_messages(spark, data):
    d, log = data
    groups: dict = {}
    for r in log:
        ident = (r["topic"], r["key"], r["value"]) if r["value"] is not None else (r["topic"], "tomb", r["partition"], r["offset"])
        pos = (r["partition"], r["offset"])
        first, n = groups.get(ident, (pos, 0))
        groups[ident] = (min(first, pos), n + 1)
    expected = Counter((i[0], p[0], p[1], n) for i, (p, n) in groups.items())
    got = Counter(tuple(r) for r in tc.dedupe_redelivered_messages(spark, d).collect())
    assert got == expected


def _has_op(raw):
    obj = model.parse_object(raw)
    return obj is not None and "op" in obj


def test_first_message_and_envelope_check(spark, data):
    d, log = data
    first = {}
    for r in log:
        pos = (r["partition"], r["offset"])
        if r["topic"] not in first or pos < first[r["topic"]][0]:
            first[r["topic"]] = (pos, r["value"])
    got = {r.topic: (r.partition, r.offset, r.has_op) for r in tc.first_message_per_topic(spark, d).collect()}
    assert got == {t: (p[0], p[1], _has_op(v)) for t, (p, v) in first.items()}
    bad = Counter(r["topic"] for r in log if r["topic"] in CLINICAL and r["value"] is not None and not _has_op(r["value"]))
    rows = {r.subject: (r.observed, r.passed) for r in tc.check_envelopes(spark, d).collect()}
    assert rows == {t: (bad.get(t, 0), bad.get(t, 0) == 0) for t in CLINICAL}


def test_topic_counts_and_missing(spark, data):
    d, log = data
    n = Counter(r["topic"] for r in log)
    got = {r.topic: r.messages for r in tc.topic_message_counts(spark, d).collect()}
    assert got == {t: n.get(t, 0) for t in CLINICAL}
    missing = {r.topic for r in tc.missing_topics(spark, d).collect()}
    assert missing == {t for t in CLINICAL + ["clinic.public.prescriptions"] if n.get(t, 0) == 0}


def _image(env):
    for side in ("after", "before"):
        v = env.get(side)
        if isinstance(v, dict) and v:
            return v
    return None


def test_row_images_and_summary(spark, data):
    d, log = data
    expected_ids, expected_lines = Counter(), Counter()
    fields = {"patients": ["patient_id", "first_name", "last_name", "is_active"],
              "appointments": ["appointment_id", "patient_id", "department", "status"],
              "lab_results": ["result_id", "patient_id", "test_name", "is_abnormal"]}
    labels = {"r": "READ (snapshot)", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        return v if isinstance(v, str) else json.dumps(v)

    for r in log:
        if r["topic"] not in CLINICAL:
            continue
        env = model.parse_object(r["value"])
        if env is None:
            continue
        table = r["topic"].rsplit(".", 1)[1]
        img = _image(env)
        rid = model.typed(img.get(model.KEYS[table]), "long") if img else None
        op = env.get("op")
        expected_ids[(table, r["partition"], r["offset"], model.typed(op, "text_form"), rid)] += 1
        label = labels.get(op, op) if op is not None else "?"
        vals = tuple(text(img.get(f)) if img else None for f in fields[table])
        expected_lines[(table, r["partition"], r["offset"], model.typed(label, "text_form")) + vals] += 1
    got_ids = Counter((r.table_name, r.partition, r.offset, r.op, r.record_id) for r in tc.row_images(spark, d).collect())
    assert got_ids == expected_ids
    got_lines = Counter(tuple(r) for r in tc.change_summary(spark, d).collect())
    assert got_lines == expected_lines


def _lag_rows(log):
    seen = {}
    for r in log:
        if r["topic"] not in CLINICAL:
            continue
        env = model.parse_object(r["value"])
        src = env.get("source") if env else None
        ts = model.typed(src.get("ts_ms"), "long") if isinstance(src, dict) else None
        if ts is None:
            continue
        broker_ms = (r["timestamp"] - model.EPOCH) // model.timedelta(milliseconds=1)
        seen[(r["topic"], r["partition"], r["offset"])] = (broker_ms - ts, ts, r["timestamp"])
    return seen


def test_capture_lag_and_late_arrivals(spark, data):
    d, log = data
    lags = _lag_rows(log)
    per_topic: dict = {}
    for (t, _, _), (lag, _, _) in lags.items():
        per_topic.setdefault(t, []).append(lag)
    got = {r.topic: r for r in tc.capture_lag_by_topic(spark, d).collect()}
    assert got.keys() == per_topic.keys()
    for t, values in per_topic.items():
        values.sort()
        n = len(values)
        row = got[t]
        assert row.messages == n and row.max_ms == values[-1]
        assert row.p50_ms == values[math.ceil(0.5 * n) - 1]
        assert row.p99_ms == values[math.ceil(0.99 * n) - 1]
        assert row.late == sum(1 for v in values if v > 60000)
    late = {(r.topic, r.partition, r.offset): r.lag_ms for r in tc.late_change_arrivals(spark, d).collect()}
    assert late == {k: v[0] for k, v in lags.items() if v[0] > 3600000}


def test_quarantine_reasons(spark, data, workdir):
    d, log = data
    expected = Counter()
    for r in log:
        if r["topic"] not in CLINICAL or r["value"] is None:
            continue
        table = r["topic"].rsplit(".", 1)[1]
        env = model.parse_object(r["value"])
        if env is not None and env.get("op") == "d":
            continue
        if env is None:
            reason = "invalid_json"
        elif not isinstance(env.get("after"), dict):
            reason = "no_after"
        elif env.get("op") not in ("r", "c", "u", "d"):
            reason = "bad_op"
        elif model.typed(env["after"].get(model.KEYS[table]), "long") is None:
            reason = "null_key"
        else:
            continue
        expected[(r["topic"], r["partition"], r["offset"], reason)] += 1
    got = Counter(tuple(r) for r in tc.quarantine_bad_messages(spark, d, out_dir=f"{workdir}/q").collect())
    assert got == expected


def test_decode_envelopes_keeps_repeats_and_images(spark, data):
    d, log = data
    expected = Counter()
    for r in log:
        if r["topic"] != "clinic.public.appointments":
            continue
        env = model.parse_object(r["value"])
        if env is None:
            continue
        after = model.image(env.get("after"), "appointments")
        expected[(r["partition"], r["offset"], model.key_id(r["key"], "appointments"), model.typed(env.get("op"), "text_form"),
                  None if after is None else after["appointment_id"])] += 1
    got = Counter((r.partition, r.offset, r.key_id, r.op, r.after.appointment_id if r.after else None)
                  for r in tc.decode_envelopes(spark, d).collect())
    assert got == expected


def test_folding_tasks_hold_as_much_of_a_long_log_as_of_a_short_one(spark, monkeypatch):
    monkeypatch.setattr(events, "TASK_BYTES", 200_000)
    for n in (10_000, 40_000):  # made-up messages of 100 bytes, each of them sent twice
        ids = spark.range(2 * n).selectExpr(f"id % {n} as event", "id as offset", "0 as partition", f"cast(cast(id % {n} as string) as binary) as key")
        messages = ids.withColumn("value", F.lpad(F.col("event").cast("string"), 100, "0").cast("binary"))
        tasks = events.fold_by(messages, ["key", "value"]).groupBy(F.spark_partition_id()).agg(
            F.count(F.lit(1)).alias("events"), F.min("copies").alias("least"), F.max("copies").alias("most")).collect()
        assert sum(t["events"] for t in tasks) == n and {(t["least"], t["most"]) for t in tasks} == {(2, 2)}
        assert max(t["events"] for t in tasks) < 1_500
