"""Rewriting some micro-batches of an append-only lake table while streams go on.

The new rows of the batches concerned are written aside first. A record that
names those batches then appears at once, and readers take their rows from
there. Next the batches' own folders are overwritten, and the record is
withdrawn. Whenever the work stops, the table is whole: before the record it
is the old one, from then on the new one, and the next run finishes what it
finds. Streams only add folders of later batches and are not disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.sources.lake import COMMIT_MARKER, path_exists, read_if_exists
from cdclake.streaming.writers import BATCH_COLUMN

ASIDE = "_rewrite"
BATCH_LIST = f"{BATCH_COLUMN} bigint, files int"


def replaced_batches(spark: SparkSession, path: str) -> list[int]:
    """Batches whose rows are read from aside at the moment."""
    record = f"{path}/{ASIDE}/batches"
    if not path_exists(spark, f"{record}/{COMMIT_MARKER}"):
        return []
    return [row[0] for row in spark.read.schema(BATCH_LIST).parquet(record).collect()]


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table's rows with their ``batch_id``; None before the first batch."""
    path = path.rstrip("/")
    rows, replaced = read_if_exists(spark, path, fmt), replaced_batches(spark, path)
    if not replaced:
        return rows
    aside = spark.read.schema(rows.schema).parquet(f"{path}/{ASIDE}/rows")
    return rows.where(~F.col(BATCH_COLUMN).isin(replaced)).unionByName(aside)


def _in_files(rows: DataFrame, files: int) -> DataFrame:
    """Rows read from files, dealt out evenly by their place there; a deal without a key would first sort them all in memory."""
    return rows.repartition(files, F.col("_metadata.row_index"))


def _leave_empty(spark: SparkSession, folder: str) -> None:
    """Overwrite a batch's folder with nothing; a partitioned write without rows makes no file."""
    spark.range(0).selectExpr("id", "id as part").write.mode("overwrite").partitionBy("part").parquet(folder)


def finish_rewrite(spark: SparkSession, path: str) -> None:
    """Bring the rows from aside to their place, if a rewrite was stopped before that."""
    replaced = replaced_batches(spark, path)
    if not replaced:
        return
    schema = read_if_exists(spark, path).schema
    rows = spark.read.schema(schema).parquet(f"{path}/{ASIDE}/rows")
    left = {row[0] for row in rows.select(BATCH_COLUMN).distinct().collect()}
    files = spark.read.schema(BATCH_LIST).parquet(f"{path}/{ASIDE}/batches").agg(F.max("files")).first()[0]
    if not files:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(path)
    for batch_id in left if files else ():  # a single one, so no task has to sort a whole file by batch
        _in_files(rows, files).drop(BATCH_COLUMN).write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
    if not left:  # one file without rows keeps the table's columns
        left = {max(replaced)}
        spark.createDataFrame([], schema).drop(BATCH_COLUMN).write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={max(replaced)}")
    for batch_id in set(replaced) - left:
        _leave_empty(spark, f"{path}/{BATCH_COLUMN}={batch_id}")
    spark.createDataFrame([], BATCH_LIST).write.mode("overwrite").parquet(f"{path}/{ASIDE}/batches")
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{ASIDE}/rows")


def rewrite_batches(spark: SparkSession, path: str, rows: DataFrame, batches: list[int], files: int | None = None) -> None:
    """Replace all rows of ``batches`` by ``rows``, which carry their ``batch_id``.

    With ``files``, which is for rows of a single batch as read from the table's files, they end up in so many files.
    """
    path = path.rstrip("/")
    finish_rewrite(spark, path)
    aside = f"{path}/{ASIDE}/rows"
    if files:
        _in_files(rows, files).write.mode("overwrite").parquet(aside)
    else:
        rows.write.mode("overwrite").partitionBy(BATCH_COLUMN).parquet(aside)
    spark.createDataFrame([(b, files) for b in batches], BATCH_LIST).coalesce(1).write.mode("overwrite").parquet(f"{path}/{ASIDE}/batches")
    finish_rewrite(spark, path)
