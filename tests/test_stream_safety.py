import time

import pytest

from cdclake.sources.change_log import CHANGE_LOG_SCHEMA, stream_change_log
from cdclake.spec import APPOINTMENTS
from cdclake.streaming.dedupe import DedupedStream
from cdclake.streaming.medallion import await_all
from cdclake.streaming.upsert import CurrentTable
from cdclake.streaming.writers import refuse_new_checkpoint, replay_safe_append


def test_new_checkpoint_is_refused_after_an_empty_first_batch(spark, workdir):
    table, write = f"{workdir}/table", replay_safe_append(f"{workdir}/table")
    write(spark.range(0), 0)
    refuse_new_checkpoint(spark, table, f"{workdir}/new")
    write(spark.range(3), 1)
    with pytest.raises(RuntimeError, match="already holds"):
        refuse_new_checkpoint(spark, table, f"{workdir}/new")


def test_a_failing_query_ends_the_wait_while_others_run(spark, workdir):
    def fail(batch, batch_id):
        raise ValueError("made-up failure")

    source = lambda: spark.readStream.format("rate").load()
    steady = source().writeStream.format("noop").option("checkpointLocation", f"{workdir}/a").start()
    failing = source().writeStream.foreachBatch(fail).option("checkpointLocation", f"{workdir}/b").start()
    began = time.time()
    with pytest.raises(Exception, match="made-up failure"):
        await_all([steady, failing])
    assert time.time() - began < 60 and not steady.isActive


def appointment_message(offset, status, op="u"):
    """A made-up change of appointment 3."""
    value = f'{{"op":"{op}","after":{{"appointment_id":3,"status":"{status}"}}}}'.encode()
    return b'{"appointment_id":3}', value, "clinic.public.appointments", 0, offset, None, 0


def land(spark, messages, folder):
    spark.createDataFrame(messages, CHANGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return stream_change_log(spark, folder)


def test_deduped_stream_survives_a_stop_at_each_write(spark, workdir, monkeypatch):
    stream, landing = DedupedStream(spark, f"{workdir}/d"), f"{workdir}/landing"
    assert stream.read().count() == 0
    for arrival in ([appointment_message(9, "a"), appointment_message(4, "b")], [appointment_message(3, "a"), appointment_message(10, "c")]):
        messages = land(spark, arrival, landing)
        for table in (stream.output, stream.again):
            write = table.write

            def stopped(rows, batch_id):
                write(rows, batch_id)
                raise OSError("made-up stop after a write")

            monkeypatch.setattr(table, "write", stopped)
            with pytest.raises(Exception, match="made-up stop"):
                await_all([stream.start(messages)])
            monkeypatch.setattr(table, "write", write)
        await_all([stream.start(messages)])
    assert sorted(r.offset for r in stream.read().collect()) == [3, 4, 10]
    assert sorted(r.offset for r in stream.output.read().collect()) == [4, 9, 10]  # first copies only


def test_current_table_merges_and_forgets_deleted_rows(spark, workdir):
    """Each batch is applied twice, as after a stop; a copy of a merged event changes nothing."""
    def message(key, offset, status, op="u"):
        value = f'{{"op":"{op}","after":{{"appointment_id":{key},"status":"{status}"}},"source":{{"ts_ms":{offset % 3 * 86_400_000}}}}}'
        return f'{{"appointment_id":{key}}}'.encode(), value.encode(), "clinic.public.appointments", 0, offset, None, 0

    old = message(1, 1, "old")
    batches = [[old, message(2, 2, "kept")], [message(1, 3, "new"), message(5, 4, "secret")], [message(5, 5, "", "d")],
               [(*old[:4], 60, None, 0)], [message(3, 61, "x")], [(*old[:4], 62, None, 0)], [message(4, 63, "y")], [message(4, 64, "z")], [old]]
    table = CurrentTable(spark, APPOINTMENTS, workdir, merge_every=2)
    expected = {}
    for batch_id, batch in enumerate(batches):
        for _ in range(2):
            table.apply_batch(spark.createDataFrame(batch, CHANGE_LOG_SCHEMA), batch_id)
        expected |= [{1: "old", 2: "kept"}, {1: "new", 5: "secret"}, {}, {}, {3: "x"}, {}, {4: "y"}, {4: "z"}, {}][batch_id]
        if batch_id == 2:
            del expected[5]
        assert {r.appointment_id: r.status for r in table.read().collect()} == expected, batch_id
    stored = [spark.read.parquet(f"{table.path}/{name}").select("after.status").distinct().collect() for name in ("rows", "changes")]
    assert "secret" not in {r.status for rows in stored for r in rows}
    assert spark.read.parquet(f"{table.path}/changes").select("slot").distinct().count() <= 4


def test_late_copy_does_not_override_a_newer_change(spark, workdir):
    table = CurrentTable(spark, APPOINTMENTS, workdir)
    assert table.read().count() == 0
    for batch_id, message in enumerate([appointment_message(1, "old"), appointment_message(2, "new"), appointment_message(5, "old")]):
        table.apply_batch(spark.createDataFrame([message], CHANGE_LOG_SCHEMA), batch_id)
        table.apply_batch(spark.createDataFrame([message], CHANGE_LOG_SCHEMA), batch_id)
    assert [r.status for r in table.read().collect()] == ["new"]
    table.apply_batch(spark.createDataFrame([appointment_message(6, "", "d")], CHANGE_LOG_SCHEMA), 3)
    assert table.read().count() == 0
