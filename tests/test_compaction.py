"""Merging small files of lake tables, with stops, retries and streams that go on."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cdclake.sources.change_log import read_change_log
from cdclake.streaming import compaction, rewrite
from cdclake.streaming.compaction import compact_lake, data_files, merge_small_files
from cdclake.streaming.medallion import lake_table, read_lake, run_streams
from cdclake.streaming.writers import replay_safe_append

TABLES = (lake_table("bronze", "appointments"), lake_table("silver", "patients"))


def rows_of(spark, root):
    return [Counter(tuple(r) for r in read_lake(spark, t, root).collect()) for t in TABLES]


def test_files_merge_and_streams_go_on(spark, odd, workdir, monkeypatch):
    landing, root = f"{workdir}/landing", f"{workdir}/lake"
    halves = [read_change_log(spark, odd).where(F.col("offset") % 2 == half) for half in (0, 1)]
    halves[0].repartition(4, "offset").write.parquet(landing)
    run_streams(spark, landing, root, TABLES, max_files=1)
    rows, bronze = rows_of(spark, root), TABLES[0].path(root)
    files = data_files(spark, bronze).count()
    assert files >= 4

    finish, calls = rewrite.finish_rewrite, iter(range(9))

    def stopped(spark, path):
        if next(calls) == 1:
            raise OSError("made-up stop before the rows are in their place")
        finish(spark, path)

    monkeypatch.setattr(rewrite, "finish_rewrite", stopped)
    with pytest.raises(OSError):
        compact_lake(spark, root, TABLES)
    monkeypatch.undo()
    assert rows_of(spark, root) == rows

    compact_lake(spark, root, TABLES)
    report = [tuple(r) for r in compact_lake(spark, root, TABLES).collect()]  # a second run changes nothing
    assert report == [(t.layer, t.spec.name, sum(n.values()), 1, 1) for t, n in zip(TABLES, rows)]
    assert rows_of(spark, root) == rows
    assert len(read_lake(spark, TABLES[0], root).inputFiles()) == 1  # replaced files are gone

    replay_safe_append(bronze)(read_lake(spark, TABLES[0], root).limit(3), 3)  # a merged batch comes again
    assert rows_of(spark, root) == rows
    halves[1].repartition(2, "offset").write.mode("append").parquet(landing)
    run_streams(spark, landing, root, TABLES, max_files=1)
    whole = rows_of(spark, root)
    assert whole == [Counter(tuple(r) for r in t.rows(read_change_log(spark, odd)).collect()) for t in TABLES]
    assert [r["files_after"] for r in compact_lake(spark, root, TABLES).collect()] == [1, 1]
    assert rows_of(spark, root) == whole


def test_large_files_stay(spark, workdir):
    write = replay_safe_append(workdir)
    for batch_id, size in enumerate((60_000, 200, 300, 50_000, 20_000)):
        write(spark.range(size).select(F.rand(batch_id).alias("x")).coalesce(1), batch_id)
    rows = rewrite.read_batches(spark, workdir).select("x").collect()
    large = {r["file"] for r in data_files(spark, workdir).collect() if r["size"] >= 300_000}
    merge_small_files(spark, workdir, upto=4, target_bytes=600_000)
    after = {r["file"]: r["size"] for r in data_files(spark, workdir).collect()}
    assert large < after.keys() and len(large) == 2 and len(after) == 3
    assert sorted(rewrite.read_batches(spark, workdir).select("x").collect()) == sorted(rows)
    merge_small_files(spark, workdir, upto=4, target_bytes=2_000_000)
    sizes = [r["size"] for r in data_files(spark, workdir).collect()]
    assert sum(size < 1_000_000 for size in sizes) <= 1


def test_merging_sorts_no_files_in_memory(spark, workdir, monkeypatch):
    """Spark sorts a task's rows for a partitioned write, and for a deal without a key; a task would hold a whole file."""
    write = replay_safe_append(workdir)
    for batch_id in range(4):
        write(spark.range(20_000).select("id", F.rand(batch_id).alias("x")).coalesce(1), batch_id)
    rows = sorted(rewrite.read_batches(spark, workdir).select("id", "x").collect())
    frame, writer, calls = type(spark.range(1)), type(spark.range(1).write), []
    repartition, partition_by = frame.repartition, writer.partitionBy
    monkeypatch.setattr(frame, "repartition", lambda self, *by: calls.append(("deal", len(by) > 1)) or repartition(self, *by))
    monkeypatch.setattr(writer, "partitionBy", lambda self, *by: calls.append(("partitioned write", False)) or partition_by(self, *by))
    merge_small_files(spark, workdir, upto=3, target_bytes=500_000)
    monkeypatch.undo()
    assert ("deal", True) in calls and ("deal", False) not in calls
    assert calls.count(("partitioned write", False)) == 3  # the three emptied batches
    sizes = [r["size"] for r in data_files(spark, workdir).collect()]
    assert len(sizes) == 2 and min(sizes) > 250_000
    assert sorted(rewrite.read_batches(spark, workdir).select("id", "x").collect()) == rows


def test_no_table_has_no_files(spark, workdir):
    assert [tuple(r) for r in compaction.compact_lake(spark, workdir, TABLES[:1]).collect()] == [("bronze", "appointments", 0, 0, 0)]
