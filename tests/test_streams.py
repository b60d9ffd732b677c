"""Streaming jobs: stream equals batch, restarts, retries, empty batches,
and stateful jobs fed in several arrivals."""

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cdclake.plans import change_streams as cs
from cdclake.plans import lake_streams as ls
from cdclake.plans.common import APPOINTMENTS, current
from cdclake.plans.topic_checks import dedupe_redelivered_messages
from cdclake.sources.change_log import read_change_log
from cdclake.streaming.medallion import lake_table, read_lake, row_counts, run_streams
from cdclake.streaming.upsert import CurrentTable
from tests import model

SPLITS = ["2025-06-01 00:00:00", "2025-11-15 00:00:00"]


def land_arrivals(spark, data_dir, landing):
    """Yield once per arrival after writing it: the log cut at SPLITS by broker time."""
    log = read_change_log(spark, data_dir)
    ts = F.col("timestamp")
    bounds = [None, *SPLITS, None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo:
            cond = cond & (ts >= F.lit(lo).cast("timestamp_ntz"))
        if hi:
            cond = cond & (ts < F.lit(hi).cast("timestamp_ntz"))
        log.filter(cond).write.mode("append").parquet(landing)
        yield


@pytest.mark.parametrize("table", model.TABLES)
def test_bronze_stream_equals_model(spark, sf001, workdir, table):
    job = {"patients": ls.stream_bronze_patients, "appointments": ls.stream_bronze_appointments,
           "lab_results": ls.stream_bronze_lab_results}[table]
    got = Counter(tuple(r) for r in job(spark, sf001, f"{workdir}/lake").collect())
    assert got == Counter(model.bronze(model.rows(sf001, "change_log"), table))


def test_silver_streams_follow_rules(spark, odd, workdir):
    log = model.rows(odd, "change_log")
    patients = [r for r in model.bronze(log, "patients") if r[4] is not None and model.age(r[4]) >= 18]
    got = Counter(tuple(r) for r in ls.stream_silver_adult_patients(spark, odd, f"{workdir}/a").collect())
    assert got == Counter((r[1], r[2], r[3], model.age(r[4]), r[5], r[9]) for r in patients)
    appts = [r for r in model.bronze(log, "appointments") if r[6] == "completed"]
    got = Counter(tuple(r) for r in ls.stream_silver_completed_appointments(spark, odd, f"{workdir}/b").collect())
    assert got == Counter((r[1], r[2], r[4], r[3], r[6]) for r in appts)
    labs = [r for r in model.bronze(log, "lab_results") if r[9] is True]
    got = Counter(tuple(r) for r in ls.stream_silver_abnormal_lab_results(spark, odd, f"{workdir}/c").collect())
    assert got == Counter((r[1], r[2], r[4], r[5], r[6], r[7], r[8]) for r in labs)


def test_six_streams_backfill_and_resume(spark, odd, workdir):
    streamed = {(r.layer, r.table_name): r.row_count for r in ls.bronze_silver_streams(spark, odd, f"{workdir}/s").collect()}
    log = model.rows(odd, "change_log")
    assert streamed[("bronze", "appointments")] == len(model.bronze(log, "appointments"))
    filled = {(r.layer, r.table_name): r.row_count for r in ls.backfill_lake_from_log(spark, odd, f"{workdir}/b").collect()}
    assert filled == streamed
    again = {(r.layer, r.table_name): r.row_count for r in ls.backfill_lake_from_log(spark, odd, f"{workdir}/b").collect()}
    assert again == streamed
    run_streams(spark, odd, f"{workdir}/b", file_glob="change_log.parquet")
    resumed = {(r.layer, r.table_name): r.row_count for r in row_counts(spark, f"{workdir}/b").collect()}
    assert resumed == streamed


def test_retried_batch_adds_nothing(spark, odd, workdir):
    table = lake_table("bronze", "lab_results")
    got = ls.replay_safe_bronze_append(spark, odd, f"{workdir}/r")
    assert Counter(tuple(r) for r in got.collect()) == Counter(model.bronze(model.rows(odd, "change_log"), "lab_results"))
    plain = ls.stream_bronze_lab_results(spark, odd, f"{workdir}/p")
    assert got.count() == plain.count()
    assert read_lake(spark, table, f"{workdir}/r").count() == plain.count()


def test_new_checkpoint_on_streamed_table_is_refused(spark, odd, workdir):
    table = lake_table("bronze", "patients")
    run_streams(spark, odd, f"{workdir}/x", [table], "change_log.parquet")
    other = f"{workdir}/y"
    shutil.copytree(f"{workdir}/x/bronze", f"{other}/bronze")
    with pytest.raises(RuntimeError, match="checkpoint"):
        run_streams(spark, odd, other, [table], "change_log.parquet")


def test_empty_batches_write_nothing(spark, workdir):
    from cdclake.sources.change_log import CHANGE_LOG_SCHEMA
    from cdclake.sources.lake import path_exists

    # Made-up messages for the test: one delete and one tombstone, no row images.
    rows = [(b'{"patient_id":5}', b'{"op":"d","before":{"patient_id":5},"after":null}', "clinic.public.patients", 0, 1, None, 0),
            (b'{"patient_id":5}', None, "clinic.public.patients", 0, 2, None, 0)]
    spark.createDataFrame(rows, CHANGE_LOG_SCHEMA).write.parquet(f"{workdir}/landing")
    run_streams(spark, f"{workdir}/landing", f"{workdir}/lake")
    for t in ("patients", "appointments"):
        assert not path_exists(spark, f"{workdir}/lake/bronze/{t}")
        assert not path_exists(spark, f"{workdir}/lake/silver/{t}")


def test_restart_over_arrivals_equals_one_run(spark, sf001, workdir):
    table = lake_table("bronze", "appointments")
    for _ in land_arrivals(spark, sf001, f"{workdir}/landing"):
        run_streams(spark, f"{workdir}/landing", f"{workdir}/lake", [table])
    got = Counter(tuple(r) for r in read_lake(spark, table, f"{workdir}/lake").collect())
    assert got == Counter(model.bronze(model.rows(sf001, "change_log"), "appointments"))


def test_upserts_over_arrivals_equal_current_state(spark, sf001, workdir):
    for _ in land_arrivals(spark, sf001, f"{workdir}/landing"):
        table = cs.run_current_appointments(spark, f"{workdir}/landing", f"{workdir}/up")
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == sorted(tuple(r) for r in current(spark, sf001, APPOINTMENTS).collect())
    again = sorted(tuple(r) for r in cs.stream_current_appointments(spark, sf001, f"{workdir}/one").collect())
    assert again == got


def test_retried_upsert_batch_changes_nothing(spark, odd, workdir):
    batch = read_change_log(spark, odd)
    table = CurrentTable(spark, APPOINTMENTS, f"{workdir}/u")
    table.apply_batch(batch, 0)
    first = sorted(tuple(r) for r in table.read().collect())
    table.apply_batch(batch, 0)
    assert sorted(tuple(r) for r in table.read().collect()) == first


def test_dedupe_over_arrivals(spark, sf001, workdir):
    for _ in land_arrivals(spark, sf001, f"{workdir}/landing"):
        stream = cs.run_dedupe(spark, f"{workdir}/landing", f"{workdir}/d")
    got = Counter(tuple(r) for r in stream.read().collect())
    expected = Counter((r.topic, r.partition, r.offset) for r in dedupe_redelivered_messages(spark, sf001).collect())
    assert got == expected


def test_hourly_counts_over_arrivals(spark, sf001, workdir):
    for _ in land_arrivals(spark, sf001, f"{workdir}/landing"):
        job = cs.run_hourly(spark, f"{workdir}/landing", f"{workdir}/h")
    got = {(r.table_name, r.op, r.hour_start): r.events for r in job.read().collect()}
    one = {(r.table_name, r.op, r.hour_start): r.events for r in cs.changes_per_hour(spark, sf001, f"{workdir}/h1").collect()}
    assert got == one
    log = model.rows(sf001, "change_log")
    expected = Counter()
    seen = set()
    for r in log:
        if r["topic"] not in [model.TOPIC.format(t) for t in model.TABLES] or r["value"] is None:
            continue
        ident = (r["topic"], r["key"], r["value"])
        if ident in seen:
            continue
        seen.add(ident)
        env = model.parse_object(r["value"])
        if env is None or env.get("op") not in ("r", "c", "u", "d"):
            continue
        src = env.get("source")
        ts = model.typed(src.get("ts_ms"), "long") if isinstance(src, dict) else None
        if ts is None:
            continue
        hour = (model.EPOCH + model.timedelta(milliseconds=ts)).replace(minute=0, second=0, microsecond=0)
        expected[(r["topic"].rsplit(".", 1)[1], env["op"], hour)] += 1
    assert got == dict(expected)


def test_stream_command_runs_once(spark, odd, workdir):
    from cdclake.streaming import medallion

    landing = f"{workdir}/landing"
    read_change_log(spark, odd).write.parquet(landing)
    assert medallion.main([f"{workdir}/lake", "--files", landing, "--once"]) == 0
    counts = {(r.layer, r.table_name): r.row_count for r in row_counts(spark, f"{workdir}/lake").collect()}
    assert counts[("bronze", "lab_results")] == len(model.bronze(model.rows(odd, "change_log"), "lab_results"))


def test_load_command(spark, odd, workdir, capsys):
    from cdclake.plans import loading

    assert loading.main([odd, f"{workdir}/t"]) == 0
    assert "patients: loaded" in capsys.readouterr().out
