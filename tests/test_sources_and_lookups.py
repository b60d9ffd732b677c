"""CSV headers, lake formats, stream limits, and joins with null keys, on made-up rows."""

import os

from pyspark.sql import functions as F

from cdclake.operators.lookup import left_lookup
from cdclake.plans import report
from cdclake.sources.change_log import read_change_log
from cdclake.sources.csv_files import read_csv_text
from cdclake.spec import PATIENTS
from cdclake.streaming.medallion import lake_table, read_lake, run_streams, tables_as_of


def test_csv_files_may_order_their_columns_differently(spark, workdir):
    names = PATIENTS.column_names
    for i, header in enumerate([names, names[::-1], ["extra", *names]]):
        with open(f"{workdir}/part {i}.csv", "w") as f:
            f.write(",".join(header) + "\n" + ",".join(f"{name}{i}" for name in header) + "\n")
    rows = sorted(tuple(r) for r in read_csv_text(spark, PATIENTS, workdir).collect())
    assert rows == [tuple(f"{name}{i}" for name in names) for i in range(3)]


def test_lake_format_and_files_per_batch(spark, odd, workdir):
    read_change_log(spark, odd).repartition(3).write.parquet(f"{workdir}/landing")
    table = next(t for t in tables_as_of("2026-06-01", "orc") if t.name == "bronze_lab_results")
    run_streams(spark, f"{workdir}/landing", f"{workdir}/lake", [table], max_files=1)
    batches = [name for name in os.listdir(table.path(f"{workdir}/lake")) if name.startswith("batch_id=")]
    assert len(batches) == 3
    plain = lake_table("bronze", "lab_results")
    run_streams(spark, f"{workdir}/landing", f"{workdir}/other", [plain])
    rows = [sorted(map(str, read_lake(spark, t, root).collect())) for t, root in ((table, f"{workdir}/lake"), (plain, f"{workdir}/other"))]
    assert rows[0] == rows[1] and rows[0]


def test_rows_without_a_key_are_spread(spark):
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 4 == 0, F.col("id") % 100).alias("key"))
    parents = spark.range(50).select(F.col("id").alias("key"), (F.col("id") * 2).alias("twice"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = left_lookup(rows, parents, "key")
        assert found.columns == ["key", "id", "twice"]
        placed = found.withColumn("task", F.spark_partition_id()).groupBy("task").agg(F.count_if(F.col("key").isNull()).alias("n"))
        sizes = [r["n"] for r in placed.collect()]
        assert len(sizes) > 4 and max(sizes) < 2 * 30_000 / len(sizes)
        assert {tuple(r) for r in found.where("id < 101 and key is not null").collect()} == {
            (i % 100, i, 2 * (i % 100) if i % 100 < 50 else None) for i in range(0, 101, 4)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])


def test_other_checks_of_a_missing_table_are_skipped(spark, odd, workdir, monkeypatch):
    exists = report.loading.has_commit_record
    monkeypatch.setattr(report.loading, "has_commit_record", lambda spark, path: not path.endswith("/appointments") and exists(spark, path))
    rows = report.consistency_report(spark, odd, groups=["tables"], work=workdir).collect()
    assert {(r.check, r.subject) for r in rows[:-1]} == {
        *(("exists", t) for t in report.TABLES), *((c, t) for c in ("pk_not_null", "pk_unique") for t in ("patients", "lab_results"))}
    assert [r.subject for r in rows if not r.passed and r.check == "exists"] == ["appointments"]
