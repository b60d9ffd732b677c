"""Merging the small files that frequent micro-batches leave in a lake table.

Every batch that holds a small file gives its rows to the newest of them,
whose folder then holds them in even files of about the target size. Those are
not small, so later runs leave them alone and every row is moved a few times
at most. Only batches that the stream has committed take part, so the stream
can go on meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.sources.lake import file_names
from cdclake.streaming.medallion import LAKE_TABLES, LakeTable
from cdclake.streaming.rewrite import finish_rewrite, read_batches, rewrite_batches
from cdclake.streaming.writers import BATCH_COLUMN, settle

TARGET_BYTES = 128 << 20


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """``batch_id, file, size, rows`` of the files that hold a table's rows."""
    rows = read_batches(spark, path)
    if rows is None:
        return spark.createDataFrame([], f"{BATCH_COLUMN} bigint, file string, size bigint, rows bigint")
    return rows.groupBy(F.col(BATCH_COLUMN).cast("bigint").alias(BATCH_COLUMN), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"))


def committed_upto(spark: SparkSession, checkpoint: str) -> int:
    """The last micro-batch that a stream has committed; -1 for none."""
    return max((int(name) for name in file_names(spark, f"{checkpoint}/commits/*") if name.isdigit()), default=-1)


def merge_small_files(spark: SparkSession, path: str, upto: int, target_bytes: int = TARGET_BYTES) -> None:
    """Merge files under half the target size in the batches up to ``upto``, until one is left at most."""
    while True:
        files = data_files(spark, path).where(F.col(BATCH_COLUMN) <= upto)
        batches = files.groupBy(BATCH_COLUMN).agg(F.sum("size").alias("size"), F.count_if(F.col("size") < target_bytes // 2).alias("small")).where("small > 0").collect()
        if sum(batch["small"] for batch in batches) < 2:
            return
        ids = [batch[BATCH_COLUMN] for batch in batches]
        table = read_batches(spark, path)
        rows = table.where(F.col(BATCH_COLUMN).isin(ids)).withColumn(BATCH_COLUMN, F.lit(max(ids)).cast(table.schema[BATCH_COLUMN].dataType))
        settle(spark, path, upto)
        # Merged files shrink, so their own sizes decide whether they need another round.
        rewrite_batches(spark, path, rows, ids, files=max(1, round(sum(batch["size"] for batch in batches) / target_bytes)))


def compact_lake(spark: SparkSession, root: str, tables: tuple[LakeTable, ...] = LAKE_TABLES, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of Parquet lake tables; report rows and files before and after.

    ``layer, table_name, row_count, files_before, files_after``, zeros for a table without rows.
    """
    report = []
    for table in tables:
        path = table.path(root)
        finish_rewrite(spark, path)
        before = data_files(spark, path).count()
        merge_small_files(spark, path, committed_upto(spark, table.checkpoint(root)), target_bytes)
        rows, after = data_files(spark, path).agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count(F.lit(1))).first()
        report.append((table.layer, table.spec.name, rows, before, after))
    return spark.createDataFrame(report, "layer string, table_name string, row_count bigint, files_before bigint, files_after bigint")
