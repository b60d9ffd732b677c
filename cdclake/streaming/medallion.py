"""Bronze and silver lake tables fed by the change topics.

Six named streaming queries - bronze and silver for patients, appointments
and lab results - each read the topic from the earliest offset, decode with
the same operators as batch jobs, and append non-empty micro-batches with a
replay-safe writer. Tables live at ``<root>/<layer>/<table>``, checkpoints
at ``<root>/_checkpoints/<layer>/<table>``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdclake.operators.envelope import bronze
from cdclake.sources.change_log import CHANGE_LOG_SCHEMA, stream_change_log
from cdclake.sources.lake import read_if_exists, table_path
from cdclake.spec import CLINICAL_TABLES, TableSpec, adults_as_of
from cdclake.streaming.rewrite import read_batches
from cdclake.streaming.writers import BATCH_COLUMN, refuse_new_checkpoint, replay_safe_append

LAYERS = ("bronze", "silver")
AVAILABLE_NOW = {"availableNow": True}


@dataclass(frozen=True)
class LakeTable:
    layer: str
    spec: TableSpec
    fmt: str = "parquet"  # any format Spark writes as a folder of files

    @property
    def name(self) -> str:
        return f"{self.layer}_{self.spec.name}"

    def path(self, root: str) -> str:
        return table_path(root, self.layer, self.spec.name)

    def checkpoint(self, root: str) -> str:
        return table_path(f"{root.rstrip('/')}/_checkpoints", self.layer, self.spec.name)

    def rows(self, messages: DataFrame) -> DataFrame:
        """This table's rows from change messages (batch or stream)."""
        decoded = bronze(messages, self.spec)
        return decoded if self.layer == "bronze" else self.spec.silver_rule(decoded)


LAKE_TABLES = tuple(LakeTable(layer, spec) for layer in LAYERS for spec in CLINICAL_TABLES)


def lake_table(layer: str, table: str) -> LakeTable:
    return next(t for t in LAKE_TABLES if t.layer == layer and t.spec.name == table)


def start(spark: SparkSession, table: LakeTable, source: DataFrame, root: str,
          trigger: dict | None = None, write: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start one named query appending ``table``'s rows from a message stream; ``write`` replaces the batch writer."""
    path, checkpoint = table.path(root), table.checkpoint(root)
    refuse_new_checkpoint(spark, path, checkpoint)
    return (
        table.rows(source).writeStream
        .queryName(table.name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write or replay_safe_append(path, table.fmt))
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; stop the rest and raise as soon as one fails."""
    try:
        running = list(queries)
        while running:
            # Raises what the query raised, whichever of them fails first.
            running = [q for q in running if not q.awaitTermination(1)]
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


RESUME_OFFSETS = "_resume_offsets"
BACKFILL_BATCH = -1


def resume_offsets(spark: SparkSession, root: str) -> DataFrame | None:
    """Next offset per (topic, partition) after a backfill, if one ran."""
    return read_if_exists(spark, f"{root.rstrip('/')}/{RESUME_OFFSETS}")


def after_backfill(source: DataFrame, offsets: DataFrame | None) -> DataFrame:
    """Drop messages a backfill already wrote. The offsets table has one row
    per topic partition; it is small by nature."""
    if offsets is None:
        return source
    joined = source.join(offsets, ["topic", "partition"], "left")
    kept = joined.filter(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
    return kept.select(*source.columns)


def run_streams(spark: SparkSession, source_folder: str | None, root: str, tables=LAKE_TABLES,
                file_glob: str = "*.parquet", trigger: dict | None = None,
                source: Callable[[str], DataFrame] | None = None, max_files: int | None = None) -> list[StreamingQuery]:
    """Start the given lake streams from one entry point and wait for them.

    With the default ``availableNow`` trigger the queries process everything
    that has landed and stop; with ``processingTime`` they run until one
    fails, which fails the entry point. After a backfill the streams resume
    past the backfilled offsets. ``max_files`` limits the files of a
    micro-batch. ``source`` replaces the file stream: it gives the stream of
    one topic, such as ``sources.change_log.stream_kafka`` of that topic, so
    no query receives what it does not keep.
    """
    offsets = resume_offsets(spark, root)
    source = source or (lambda topic: stream_change_log(spark, source_folder, file_glob, max_files).where(F.col("topic") == topic))
    queries = [start(spark, t, after_backfill(source(t.spec.topic()), offsets), root, trigger) for t in tables]
    await_all(queries)
    return queries


def backfill(spark: SparkSession, log: DataFrame, root: str, tables=LAKE_TABLES) -> None:
    """Rebuild lake tables in one batch run from a retained log, replacing them.

    Each table is overwritten with the rows its stream would produce from the
    whole log (kept in a batch partition of its own); silver tables apply
    their rule to the bronze table just written instead of decoding the log
    again. The next offset per topic partition is recorded so streams
    started afterwards resume there.
    """
    written: dict[str, DataFrame] = {}
    for t in sorted(tables, key=lambda t: t.layer):
        if t.layer == "silver" and t.spec.name in written:
            rows = t.spec.silver_rule(written[t.spec.name])
        else:
            rows = t.rows(log)
        (rows.withColumn(BATCH_COLUMN, F.lit(BACKFILL_BATCH).cast("bigint"))
         .write.mode("overwrite").partitionBy(BATCH_COLUMN).format(t.fmt).save(t.path(root)))
        if t.layer == "bronze":
            written[t.spec.name] = read_lake(spark, t, root)
    (log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
     .write.mode("overwrite").parquet(f"{root.rstrip('/')}/{RESUME_OFFSETS}"))


def empty_rows(spark: SparkSession, table: LakeTable) -> DataFrame:
    return table.rows(spark.createDataFrame([], CHANGE_LOG_SCHEMA))


def read_lake(spark: SparkSession, table: LakeTable, root: str) -> DataFrame:
    """A lake table's rows, without the batch bookkeeping column."""
    rows, empty = read_batches(spark, table.path(root), table.fmt), empty_rows(spark, table)
    return spark.createDataFrame([], empty.schema) if rows is None else rows.select(*empty.columns)


def row_counts(spark: SparkSession, root: str, tables=LAKE_TABLES) -> DataFrame:
    """``layer, table_name, row_count`` for each lake table (0 when absent)."""
    parts = [
        read_lake(spark, t, root).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t.layer).alias("layer"), F.lit(t.spec.name).alias("table_name"), "row_count")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tables_as_of(as_of, fmt: str = "parquet") -> list[LakeTable]:
    """All lake tables in a format, with the age of patients taken on ``as_of``."""
    return [replace(t, fmt=fmt, spec=replace(t.spec, silver_rule=adults_as_of(as_of)) if t.spec.name == "patients" else t.spec)
            for t in LAKE_TABLES]


def main(argv: list[str] | None = None) -> int:
    """Run the six lake streams until one fails (or once, with ``--once``).

    python -m cdclake.streaming.medallion <root> (--files <folder> | --kafka <servers>)
        [--trigger-seconds 15] [--max-files n] [--format parquet] [--once] [--as-of yyyy-mm-dd]
    """
    import argparse

    from cdclake.session import configure
    from cdclake.sources.change_log import stream_kafka

    parser = argparse.ArgumentParser(description="Bronze and silver lake streams.")
    parser.add_argument("root", help="lake root; tables at <root>/<layer>/<table>")
    parser.add_argument("--files", help="folder of change-log Parquet files to stream")
    parser.add_argument("--kafka", help="Kafka bootstrap servers to stream the clinical topics from")
    parser.add_argument("--trigger-seconds", type=int, default=15)
    parser.add_argument("--max-files", type=int, help="change-log files in a micro-batch at most")
    parser.add_argument("--format", default="parquet", help="format of the lake tables")
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    parser.add_argument("--as-of", help="date on which patients count as adults; by default the day of each batch")
    args = parser.parse_args(argv)
    if bool(args.files) == bool(args.kafka):
        parser.error("give exactly one of --files and --kafka")
    spark = configure(SparkSession.builder.appName("cdclake-lake-streams").getOrCreate())
    source = (lambda topic: stream_kafka(spark, args.kafka, [topic])) if args.kafka else None
    trigger = AVAILABLE_NOW if args.once else {"processingTime": f"{args.trigger_seconds} seconds"}
    run_streams(spark, args.files, args.root, tables_as_of(args.as_of or F.current_date(), args.format), trigger=trigger,
                source=source, max_files=args.max_files)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
