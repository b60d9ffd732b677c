"""History, churn, sketches and sampling against the plain-Python model."""

import hashlib
import math
from collections import Counter
from datetime import timedelta

import pytest

from cdclake.plans import history as hi
from cdclake.plans import patients as pa
from tests import model


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request):
    d = request.getfixturevalue(request.param)
    return d, model.rows(d, "change_log")


def _ms(ts):
    return None if ts is None else model.EPOCH + timedelta(milliseconds=ts)


def _ordered(events):
    by_key = {}
    for e in events:
        if e["source_ts_ms"] is not None:
            by_key.setdefault(e["key_id"], []).append(e)
    for evs in by_key.values():
        evs.sort(key=lambda e: (e["source_ts_ms"], e["offset"], e["partition"]))
    return by_key


def test_patient_history_versions(spark, data):
    d, log = data
    expected = {}
    for k, evs in _ordered(model.table_events(log, "patients")).items():
        version = 0
        for i, e in enumerate(evs):
            if e["op"] == "d":
                continue
            version += 1
            nxt = evs[i + 1] if i + 1 < len(evs) else None
            a = e["after"]
            expected[(k, version)] = (_ms(e["source_ts_ms"]), _ms(nxt["source_ts_ms"]) if nxt else None, nxt is None,
                                      a["phone"], a["email"], a["is_active"])
    got = {(r.patient_id, r.version): (r.valid_from, r.valid_to, r.is_current, r.phone, r.email, r.is_active)
           for r in hi.patient_history_versions(spark, d).collect()}
    assert got == expected


def test_appointment_status_history(spark, data):
    d, log = data
    expected = set()
    for k, evs in _ordered(model.table_events(log, "appointments")).items():
        marks = []
        for i, e in enumerate(evs):
            status = e["after"]["status"] if e["after"] else None
            prev = evs[i - 1] if i else None
            prev_status = (prev["after"]["status"] if prev and prev["after"] else None)
            starts = prev is None or prev["op"] == "d" or (e["op"] != "d" and status != prev_status)
            marks.append((starts, e, status))
        bounds = [(s, e, st) for s, e, st in marks if s or e["op"] == "d"]
        for j, (s, e, st) in enumerate(bounds):
            if s:
                nxt = bounds[j + 1][1] if j + 1 < len(bounds) else None
                expected.add((k, st, _ms(e["source_ts_ms"]), _ms(nxt["source_ts_ms"]) if nxt else None))
    got = {tuple(r) for r in hi.appointment_status_history(spark, d).collect()}
    assert got == expected


def test_most_changed_and_recreated(spark, data):
    d, log = data
    expected = set()
    for table in model.TABLES:
        counts = Counter(e["key_id"] for e in model.table_events(log, table))
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        expected |= {(table, k, n, i + 1) for i, (k, n) in enumerate(ranked)}
    assert {tuple(r) for r in hi.most_changed_keys(spark, d).collect()} == expected

    evs = model.table_events(log, "patients")
    current = model.current(log, "patients")
    by_key = {}
    for e in evs:
        by_key.setdefault(e["key_id"], []).append(e)
    recreated = {}
    for k, es in by_key.items():
        es.sort(key=lambda e: (e["offset"], e["partition"]))
        first_d = next((i for i, e in enumerate(es) if e["op"] == "d"), None)
        if first_d is not None and any(e["op"] == "c" for e in es[first_d + 1:]):
            recreated[k] = (sum(e["op"] == "d" for e in es), sum(e["op"] == "c" for e in es), k in current)
    got = {r.patient_id: (r.deletes, r.creates, r.exists_now) for r in hi.deleted_then_recreated_keys(spark, d).collect()}
    assert got == recreated


def test_approx_changed_keys_within_five_percent(spark, data):
    d, log = data
    exact = {}
    for table in model.TABLES:
        seen = set()
        for r in log:
            if r["topic"] != model.TOPIC.format(table) or r["value"] is None or (r["key"], r["value"]) in seen:
                continue
            seen.add((r["key"], r["value"]))
            env = model.parse_object(r["value"])
            if env is None or env.get("op") not in ("c", "u", "d"):
                continue
            src = env.get("source")
            ts = model.typed(src.get("ts_ms"), "long") if isinstance(src, dict) else None
            kid = model.key_id(r["key"], table)
            if ts is None or kid is None:
                continue
            exact.setdefault((table, _ms(ts).date()), set()).add(kid)
    got = {(r.table_name, r.day): r.changed_keys_est for r in hi.approx_changed_keys_daily(spark, d).collect()}
    assert got.keys() == exact.keys()
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)


def test_quantiles_within_rank_error(spark, data):
    d, log = data
    values = {}
    for r in model.current(log, "lab_results").values():
        if r["result_value"] is not None:
            values.setdefault(r["test_name"], []).append(r["result_value"])
    got = {r.test_name: r for r in hi.approx_lab_value_quantiles(spark, d).collect()}
    assert got.keys() == values.keys()
    for t, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[t].results == n
        for q, est in ((0.5, got[t].p50), (0.95, got[t].p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 0)


def test_sample_patients(spark, data):
    d, log = data
    ids = sorted(model.current(log, "patients"), key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))[:100]
    got = sorted((r.rank, r.patient_id) for r in hi.sample_patients(spark, d).collect())
    assert got == [(i + 1, k) for i, k in enumerate(ids)]


def test_duplicate_groups(spark, data):
    d, log = data
    patients = model.current(log, "patients")
    parent = {k: k for k in patients}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for k, r in patients.items():
        email = (r["email"] or "").strip(" ").lower()
        phone = "".join(ch for ch in (r["phone"] or "") if ch.isdigit())
        for tok in ([f"e:{email}"] if email else []) + ([f"p:{phone}"] if phone else []):
            if tok in owner:
                a, b = find(owner[tok]), find(k)
                parent[max(a, b)] = min(a, b)
            else:
                owner[tok] = k
    groups = {}
    for k in patients:
        groups.setdefault(find(k), []).append(k)
    expected = {k: (min(g), len(g)) for g in groups.values() if len(g) > 1 for k in g}
    got = {r.patient_id: (r.group_id, r.group_size) for r in pa.patient_duplicate_groups(spark, d).collect()}
    assert got == expected


def test_sequence_spreads_a_hot_key(spark):
    """A key holding most rows still gets exact neighbours and running counts."""
    from pyspark.sql import functions as F

    from cdclake.operators.sequence import sequence

    rows = [(1, i) for i in range(500)] + [(k, 0) for k in range(2, 40)]
    df = spark.createDataFrame(rows, "k long, t long")
    out = sequence(df, "k", ["t"], [], partitions=8).select("k", "t", F.col("_prev.t").alias("p"),
                                                            F.col("_next.t").alias("n"), "_running").collect()
    for r in out:
        if r.k == 1:
            assert (r.p, r.n, r._running) == (r.t - 1 if r.t else None, r.t + 1 if r.t < 499 else None, r.t + 1)
        else:
            assert (r.p, r.n, r._running) == (None, None, 1)


def test_status_transition_counts(spark, data):
    d, log = data
    appts = model.current(log, "appointments")
    expected = Counter()
    for k, evs in _ordered(model.table_events(log, "appointments")).items():
        marks = []
        for i, e in enumerate(evs):
            status = e["after"]["status"] if e["after"] else None
            prev = evs[i - 1] if i else None
            prev_status = (prev["after"]["status"] if prev and prev["after"] else None)
            starts = prev is None or prev["op"] == "d" or (e["op"] != "d" and status != prev_status)
            if starts or e["op"] == "d":
                marks.append((starts, status))
        for (s1, st1), (s2, st2) in zip(marks, marks[1:]):
            if s1 and s2:
                dept = appts[k]["department"] if k in appts else None
                expected[(dept, st1, st2)] += 1
    got = {(r.department, r.from_status, r.to_status): r.transitions for r in hi.status_transition_counts(spark, d).collect()}
    assert got == dict(expected)


def test_monthly_abnormal_rates(spark, data):
    d, log = data
    expected = {}
    for r in model.current(log, "lab_results").values():
        if r["recorded_at"] is None:
            continue
        key = (r["test_name"], r["recorded_at"].date().replace(day=1))
        n, a = expected.get(key, (0, 0))
        expected[key] = (n + 1, a + (r["is_abnormal"] is True))
    got = {(r.test_name, r.month): (r.results, r.abnormal) for r in hi.monthly_abnormal_rates(spark, d).collect()}
    assert got == expected


def test_sequence_and_numbering_by_broadcast_and_by_shuffle(spark):
    """The side tables can be joined either way, with the same result."""
    from pyspark.sql import functions as F

    from cdclake.operators.ranking import dense_number
    from cdclake.operators.sequence import sequence

    rows = [(1, i) for i in range(300)] + [(k, 0) for k in range(2, 30)]
    df = spark.createDataFrame(rows, "k long, t long")

    def run():
        seq = sequence(df, "k", ["t"], [], partitions=6).select("k", "t", F.col("_next.t").alias("n"), "_running")
        num = dense_number(df, ["k"], ["t"], "i", partitions=6).select("k", "t", "i")
        return sorted(tuple(r) for r in seq.collect()), sorted(tuple(r) for r in num.collect())

    broadcast, setting = run(), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        assert run() == broadcast
    finally:
        spark.conf.set(setting, before)
    assert [r[2] for r in broadcast[1] if r[0] == 1] == list(range(300))


def test_lab_trend_alerts(spark, workdir):
    import json

    from cdclake.plans.history import lab_trend_alerts
    from cdclake.sources.change_log import CHANGE_LOG_SCHEMA

    # Made-up lab results for the test: (id, patient, test, value, recorded); the range is 4 to 6.
    labs = [(1, 1, "a1c", 5.0, 10), (2, 1, "a1c", 6.0, 20), (3, 1, "a1c", 6.1, 30), (4, 1, "a1c", None, 40), (5, 1, "a1c", 3.9, 50),
            (7, 1, "a1c", 4.0, 60), (6, 1, "a1c", 7.0, 60), (8, 1, "A1C", 9.0, 70), (9, 2, "a1c", 9.0, 80), (10, None, "a1c", 1.0, 90)]
    log = [(json.dumps({"result_id": i}).encode(), json.dumps({"op": "c", "after": {
        "result_id": i, "patient_id": p, "test_name": t, "result_value": v, "reference_min": 4.0, "reference_max": 6.0,
        "recorded_at": at}}).encode(), "clinic.public.lab_results", 0, i, None, 0) for i, p, t, v, at in labs]
    spark.createDataFrame(log, CHANGE_LOG_SCHEMA).write.parquet(f"{workdir}/change_log.parquet")
    got = sorted((r.result_id, r.position, r.previous_result_id, r.previous_position) for r in lab_trend_alerts(spark, workdir).collect())
    assert got == [(3, "above", 2, "within"), (5, "below", 3, "above"), (6, "above", 5, "below"), (7, "within", 6, "above")]
