"""CSV loading, rejects, refresh, checks, export and encoding."""

import json
from collections import Counter

import pytest

from cdclake.plans import loading
from cdclake.streaming.medallion import lake_table, read_lake, run_streams
from tests import loader_model, model


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request):
    d = request.getfixturevalue(request.param)
    return d, loader_model.load_all(d)


@pytest.mark.parametrize("table", model.TABLES)
def test_load_matches_model(spark, data, table, workdir):
    d, (accepted, _) = data
    job = {"patients": loading.load_patients, "appointments": loading.load_appointments,
           "lab_results": loading.load_lab_results}[table]
    got = {r[0]: r.asDict() for r in job(spark, d, workdir).collect()}
    assert got == accepted[table]


def test_rejects_and_refresh_counts(spark, data, workdir):
    d, (accepted, rejects) = data
    got = Counter(tuple(r) for r in loading.load_rejects(spark, d, workdir).collect())
    assert got == rejects
    counts = {r.table_name: (r.loaded_rows, r.rejected_rows) for r in loading.full_refresh_load(spark, d, workdir).collect()}
    per_table = Counter()
    for (t, _, _), n in rejects.items():
        per_table[t] += n
    assert counts == {t: (len(accepted[t]), per_table[t]) for t in model.TABLES}


def test_refresh_rerun_changes_nothing(spark, sf001, workdir):
    first = sorted(loading.full_refresh_load(spark, sf001, workdir).collect())
    before = sorted(spark.read.parquet(f"{loading.latest_load(spark, workdir)}/appointments").collect())
    second = sorted(loading.full_refresh_load(spark, sf001, workdir).collect())
    after = sorted(spark.read.parquet(f"{loading.latest_load(spark, workdir)}/appointments").collect())
    assert first == second and before == after


def test_table_checks(spark, data, workdir):
    d, (accepted, _) = data
    exists = {r.subject: r.passed for r in loading.check_tables_exist(spark, d, workdir).collect()}
    assert exists == {t: True for t in model.TABLES}
    counts = {r.subject: (r.observed, r.passed) for r in loading.check_row_counts(spark, d, target=workdir).collect()}
    assert counts == {t: (len(accepted[t]), len(accepted[t]) == 0) for t in model.TABLES}
    passing = loading.check_row_counts(spark, d, {t: len(accepted[t]) for t in model.TABLES}, workdir).collect()
    assert all(r.passed for r in passing)


def test_key_checks(spark, data):
    d, _ = data
    null_keys, dup_keys = {}, {}
    for table in model.TABLES:
        raws = model.rows(d, loader_model.CSV[table])
        key = model.KEYS[table]
        typed = [(raw, loader_model.parse(loader_model.clean(raw[key]), "id")[0]) for raw in raws]
        null_keys[table] = sum(1 for _, k in typed if k is None)
        versions: dict = {}
        for raw, k in typed:
            if k is not None:
                versions.setdefault(k, set()).add(tuple(raw[c] for c, _ in model.COLUMNS[table]))
        dup_keys[table] = sum(1 for v in versions.values() if len(v) > 1)
    got = {r.subject: r.observed for r in loading.check_pk_not_null(spark, d).collect()}
    assert got == null_keys
    got = {r.subject: r.observed for r in loading.check_pk_unique(spark, d).collect()}
    assert got == dup_keys


def test_orphan_children(spark, data):
    d, _ = data
    clean = {}
    for table in model.TABLES:
        key = model.KEYS[table]
        cols = [c for c, _ in model.COLUMNS[table]]
        rows = [loader_model.type_row(raw, table) for raw in model.rows(d, loader_model.CSV[table])]
        versions: dict = {}
        for row, bk, bv in rows:
            if not bk and not bv:
                versions.setdefault(row[key], {})[tuple(row[c] for c in cols)] = row
        clean[table] = {k: next(iter(v.values())) for k, v in versions.items() if len(v) == 1}
    expected = Counter()
    for table in model.TABLES:
        for fk, parent in loader_model.FKS[table]:
            for k, row in clean[table].items():
                if row[fk] is not None and row[fk] not in clean[parent]:
                    expected[(table, fk, k, row[fk])] += 1
    got = Counter(tuple(r) for r in loading.orphan_children(spark, d).collect())
    assert got == expected


def test_export_round_trip(spark, data, workdir):
    d, (accepted, _) = data
    back = {r.patient_id: r.asDict() for r in loading.export_patients_csv(spark, d, f"{workdir}/csv").collect()}
    assert back == accepted["patients"]


def test_export_keeps_awkward_text(spark, workdir):
    from cdclake.sources.csv_files import read_csv_text, write_csv
    from cdclake.operators.loader import typed_rows
    from cdclake.spec import PATIENTS
    from datetime import date, datetime

    # Made-up patients for the test, with a comma, quotes, non-ASCII letters and a line break in text.
    rows = [(1, 'Zoë, "Jr"', "Ångström", date(1960, 2, 29), "F", None, "1 2 3", datetime(2020, 1, 1, 8, 0, 0), True),
            (2, "line\nbreak", "", None, None, "a@b.c", None, None, None)]
    df = spark.createDataFrame(rows, "patient_id bigint, first_name string, last_name string, date_of_birth date, "
                                     "gender string, email string, phone string, registered_at timestamp_ntz, is_active boolean")
    write_csv(df, PATIENTS, f"{workdir}/awkward")
    back = typed_rows(read_csv_text(spark, PATIENTS, f"{workdir}/awkward"), PATIENTS).select(*PATIENTS.column_names)
    got = sorted(tuple(r) for r in back.collect())
    assert got[0] == rows[0]
    assert got[1][1] == "line\nbreak" and got[1][2] is None


def test_encoded_events_decode_back(spark, data, workdir):
    d, (accepted, _) = data
    encoded = loading.encode_change_events(spark, d)
    messages = encoded.selectExpr(
        "cast(key as binary) as key", "cast(value as binary) as value", "'clinic.public.patients' as topic",
        "0 as partition", "patient_id as offset", "timestamp_ntz'2026-01-01 00:00:00' as timestamp", "0 as timestampType",
    )
    messages.write.parquet(f"{workdir}/landing")
    table = lake_table("bronze", "patients")
    run_streams(spark, f"{workdir}/landing", f"{workdir}/lake", [table])
    bronze = {r.patient_id: r for r in read_lake(spark, table, f"{workdir}/lake").collect()}
    assert bronze.keys() == accepted["patients"].keys()
    for k, row in accepted["patients"].items():
        b = bronze[k]
        assert b.op == "r" and b.first_name == row["first_name"] and b.is_active == row["is_active"]
        if row["date_of_birth"] is not None:
            assert b.date_of_birth == (row["date_of_birth"] - model.date(1970, 1, 1)).days
    for r in encoded.limit(5).collect():
        assert json.loads(r.key) == {"patient_id": r.patient_id}
        value = json.loads(r.value)
        assert value["op"] == "r" and value["before"] is None and len(value["after"]) == 9


def test_snapshot_events_offsets(spark, data):
    d, (accepted, _) = data
    got = spark_rows = loading.snapshot_events(spark, d).collect()
    by_part: dict = {}
    for r in spark_rows:
        by_part.setdefault((r.topic, r.partition), []).append((r.record_id, r.offset))
    for (topic, part), items in by_part.items():
        items.sort()
        assert [o for _, o in items] == list(range(len(items)))
        assert all(k % 3 == part for k, _ in items)
    assert len(got) == sum(len(v) for v in accepted.values())
    for r in spark_rows[:20]:
        value = json.loads(r.value)
        assert set(value) == {"op", "before", "after"} and value["op"] == "r" and value["before"] is None
        table = r.topic.rsplit(".", 1)[1]
        assert value["after"][model.KEYS[table]] == r.record_id


def made_up_tables(spark, labs=1):
    """Made-up rows as received: one patient with an appointment and some lab results."""
    from cdclake.spec import CLINICAL_TABLES

    values = {"patient_id": "1", "appointment_id": "2", "first_name": 'Ann, "A"\nB'}
    one = {s.name: spark.createDataFrame([tuple(values.get(c) for c in s.column_names)], ", ".join(f"{c} string" for c in s.column_names))
           for s in CLINICAL_TABLES}
    results = spark.range(labs).selectExpr(*[f"cast({'id' if c == 'result_id' else values.get(c, 'null')} as string) as {c}"
                                             for c in one["lab_results"].columns])
    return one | {"lab_results": results}


def test_failed_refresh_keeps_the_load_before(spark, workdir):
    loading.full_refresh(spark, made_up_tables(spark), workdir)
    before = loading.latest_load(spark, workdir)
    broken = made_up_tables(spark, 3)
    broken["lab_results"] = broken["lab_results"].selectExpr("raise_error('made-up failure') as result_id", "* except (result_id)")
    with pytest.raises(Exception, match="made-up failure"):
        loading.full_refresh(spark, broken, workdir)
    assert loading.latest_load(spark, workdir) == before
    loading.full_refresh(spark, made_up_tables(spark, 3), workdir)
    assert spark.read.parquet(f"{loading.latest_load(spark, workdir)}/lab_results").count() == 3


def test_csv_columns_are_found_by_name(spark, workdir):
    from cdclake.sources.csv_files import CSV_OPTIONS

    for table, rows in made_up_tables(spark, 2).items():
        rows.select(*reversed(rows.columns)).write.options(**CSV_OPTIONS).csv(f"{workdir}/csv/{table}")
    got = sorted(tuple(r) for r in loading.load_csv_folder(spark, f"{workdir}/csv", f"{workdir}/t").collect())
    assert got == [("appointments", 2), ("lab_results", 0), ("lab_results", 1), ("patients", 1)]
    name = spark.read.parquet(f"{loading.latest_load(spark, f'{workdir}/t')}/patients").first().first_name
    assert name == 'Ann, "A"\nB'
