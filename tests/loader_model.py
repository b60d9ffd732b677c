"""Plain-Python model of the CSV loading rules, for tests."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime

from tests import model

KINDS = {
    "patients": {"patient_id": "id", "date_of_birth": "date", "registered_at": "ts", "is_active": "bool"},
    "appointments": {"appointment_id": "id", "patient_id": "id", "scheduled_at": "ts"},
    "lab_results": {"result_id": "id", "patient_id": "id", "appointment_id": "id", "result_value": "num",
                    "reference_min": "num", "reference_max": "num", "is_abnormal": "bool", "recorded_at": "ts"},
}
CSV = {"patients": "patient_csv", "appointments": "appointment_csv", "lab_results": "lab_csv"}
FKS = {"patients": [], "appointments": [("patient_id", "patients")],
       "lab_results": [("patient_id", "patients"), ("appointment_id", "appointments")]}


def clean(v):
    if v is None:
        return None
    v = v.strip(" ")
    return v or None


def parse(v, kind):
    """(value, ok): ok is False when non-empty text does not parse."""
    if v is None:
        return None, True
    if kind == "id":
        if re.fullmatch(r"-?[0-9]+", v) and -(2**63) <= int(v) < 2**63:
            return int(v), True
        return None, False
    if kind == "num":
        if re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
            return float(v), True
        return None, False
    if kind == "date":
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            try:
                return date.fromisoformat(v), True
            except ValueError:
                return None, False
        return None, False
    if kind == "ts":
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
            try:
                return datetime.strptime(v, "%Y-%m-%d %H:%M:%S"), True
            except ValueError:
                return None, False
        return None, False
    if kind == "bool":
        return {"True": True, "False": False}.get(v), True
    return v, True


def type_row(raw: dict, table: str):
    key = model.KEYS[table]
    out, bad_value = {}, False
    for c, _ in model.COLUMNS[table]:
        v = clean(raw[c])
        kind = KINDS[table].get(c, "text")
        value, ok = parse(v, kind)
        if table == "appointments" and c == "notes" and value == "NaN":
            value = None
        if not ok and c != key:
            bad_value = True
        out[c] = value
    key_value, key_ok = parse(clean(raw[key]), "id")
    bad_key = key_value is None
    return out, bad_key, bad_value


def load_all(data_dir: str):
    """(accepted rows by table: {key: row}, rejects: Counter of (table, key_text, reason))."""
    accepted, rejects = {}, Counter()
    for table in model.TABLES:
        key = model.KEYS[table]
        cols = [c for c, _ in model.COLUMNS[table]]
        raws = model.rows(data_dir, CSV[table])
        typed = [(raw,) + type_row(raw, table) for raw in raws]
        versions: dict = {}
        for raw, row, bad_key, bad_value in typed:
            if not bad_key and not bad_value:
                versions.setdefault(row[key], set()).add(tuple(row[c] for c in cols))
        conflict = {k for k, v in versions.items() if len(v) > 1}
        good = {}
        for raw, row, bad_key, bad_value in typed:
            if bad_key:
                reason = "bad_key"
            elif bad_value:
                reason = "bad_value"
            elif row[key] in conflict:
                reason = "duplicate_key"
            elif any(row[fk] is not None and row[fk] not in accepted[parent] for fk, parent in FKS[table]):
                reason = "orphan"
            else:
                good[row[key]] = row
                continue
            rejects[(table, raw[key], reason)] += 1
        accepted[table] = good
    return accepted, rejects
