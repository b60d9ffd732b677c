"""A plain-Python model of the change-log semantics, used as the brute-force
reference in tests. It reads the Parquet tables with pyarrow and applies the
rules row by row, independently of the Spark operators."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

TOPIC = "clinic.public.{}"
TABLES = ("patients", "appointments", "lab_results")
KEYS = {"patients": "patient_id", "appointments": "appointment_id", "lab_results": "result_id"}
COLUMNS = {
    "patients": [("patient_id", "long"), ("first_name", "str"), ("last_name", "str"), ("date_of_birth", "int"),
                 ("gender", "str"), ("email", "str"), ("phone", "str"), ("registered_at", "long"),
                 ("is_active", "bool")],
    "appointments": [("appointment_id", "long"), ("patient_id", "long"), ("doctor_name", "str"),
                     ("department", "str"), ("scheduled_at", "long"), ("status", "str"), ("notes", "str")],
    "lab_results": [("result_id", "long"), ("patient_id", "long"), ("appointment_id", "long"),
                    ("test_name", "str"), ("result_value", "double"), ("unit", "str"),
                    ("reference_min", "double"), ("reference_max", "double"), ("is_abnormal", "bool"),
                    ("recorded_at", "long")],
}
EPOCH = datetime(1970, 1, 1)


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def parse_object(raw: bytes | None):
    """The JSON object in raw bytes, or None when not UTF-8 JSON with an object at top level."""
    if raw is None:
        return None
    try:
        text = raw.decode("utf-8")
        value = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def typed(value, kind):
    if value is None:
        return None
    if kind in ("long", "int"):
        if isinstance(value, bool) or not isinstance(value, int):
            return None
        limit = 2**63 if kind == "long" else 2**31
        return value if -limit <= value < limit else None
    if kind == "double":
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            return None
        return float(value)
    if kind == "bool":
        return value if isinstance(value, bool) else None
    if kind == "text_form":  # any JSON value as text
        return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    return value if isinstance(value, str) else None


def image(obj, table: str):
    """A typed row image, or None when absent or not an object."""
    if not isinstance(obj, dict):
        return None
    return {c: typed(obj.get(c), k) for c, k in COLUMNS[table]}


def key_id(raw_key: bytes | None, table: str):
    obj = parse_object(raw_key)
    return None if obj is None else typed(obj.get(KEYS[table]), "long")


def table_events(log: list[dict], table: str) -> list[dict]:
    """Folded change events of one table, as the current-state rules read them."""
    first: dict = {}
    for r in log:
        if r["topic"] != TOPIC.format(table) or r["value"] is None:
            continue
        ident = (r["key"], r["value"])
        pos = (r["partition"], r["offset"])
        if ident not in first or pos < first[ident]:
            first[ident] = pos
    out = []
    for (k, v), pos in first.items():
        env = parse_object(v)
        kid = key_id(k, table)
        if env is None or kid is None:
            continue
        op = env.get("op")
        if op not in ("r", "c", "u", "d"):
            continue
        if op != "d" and not isinstance(env.get("after"), dict):
            continue
        src = env.get("source")
        ts = typed(src.get("ts_ms"), "long") if isinstance(src, dict) else None
        out.append({"key_id": kid, "partition": pos[0], "offset": pos[1], "op": op,
                    "after": image(env.get("after"), table), "source_ts_ms": ts})
    return out


def latest(events: list[dict]) -> dict:
    best: dict = {}
    for e in events:
        k = e["key_id"]
        if k not in best or (e["offset"], e["partition"]) > (best[k]["offset"], best[k]["partition"]):
            best[k] = e
    return best


def days(n):
    return None if n is None else date(1970, 1, 1) + timedelta(days=n)


def micros(n):
    return None if n is None else EPOCH + timedelta(microseconds=n)


def logical(table: str, after: dict, kid: int) -> dict:
    row = dict(after)
    row[KEYS[table]] = kid
    for c, _ in COLUMNS[table]:
        if c in ("date_of_birth",):
            row[c] = days(row[c])
        elif c in ("registered_at", "scheduled_at", "recorded_at"):
            row[c] = micros(row[c])
    return row


def current(log: list[dict], table: str) -> dict[int, dict]:
    return {k: logical(table, e["after"], k) for k, e in latest(table_events(log, table)).items() if e["op"] != "d"}


def bronze(log: list[dict], table: str) -> list[tuple]:
    out = []
    for r in log:
        if r["topic"] != TOPIC.format(table):
            continue
        env = parse_object(r["value"])
        if env is None:
            continue
        img = image(env.get("after"), table)
        if img is None:
            continue
        op = env.get("op")
        out.append((typed(op, "text_form"),) + tuple(img[c] for c, _ in COLUMNS[table]))
    return out


def age(dob_days: int, as_of=date(2026, 6, 1)) -> int:
    return math.floor(((as_of - date(1970, 1, 1)).days - dob_days) / 365)
