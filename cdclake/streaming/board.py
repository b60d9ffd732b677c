"""A live board of appointments per department and day.

Each appointment counts once, by its present department, day and status. When
a micro-batch touches an appointment, its count as of the batch before is
taken back and its present one added; the board is small and written whole.

Boards take turns in a ring of folders, and readers switch to a new one when
its record appears. A retried batch starts again from the board before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdclake.functions.text import normalize_status
from cdclake.functions.wire import micros_to_timestamp
from cdclake.sources.lake import path_exists
from cdclake.spec import APPOINTMENTS
from cdclake.streaming.event_history import EventHistory
from cdclake.streaming.writers import refuse_new_checkpoint

STATUSES = ("scheduled", "completed", "cancelled", "no_show")
COUNTS = ("appointments", *STATUSES)
BOARD_SCHEMA = f"department string, day date, {', '.join(f'{name} bigint' for name in COUNTS)}"
# Boards on disk; a reader may take as many batches as this before its board is overwritten.
KEPT = 10


def moved_counts(events: DataFrame) -> DataFrame:
    """Changes of the board from the events of touched appointments, as ``EventHistory.of`` gives them."""
    latest = events.groupBy("key").agg(F.max_by("value", "earlier").alias("before"), F.max_by("value", "place").alias("now"))
    sides = F.array(*[F.struct(F.lit(sign).cast("bigint").alias("n"), F.col(side).alias("row")) for sign, side in ((-1, "before"), (1, "now"))])
    counted = latest.select(F.inline(sides)).where("row.op <> 'd' and row.scheduled_at is not null")
    status = normalize_status(F.col("row.status"))
    return counted.select(
        "row.department", micros_to_timestamp(F.col("row.scheduled_at")).cast("date").alias("day"), F.col("n").alias("appointments"),
        *[F.when(status == name, F.col("n")).otherwise(0).alias(name) for name in STATUSES])


class ScheduleBoard:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, root = spark, root.rstrip("/")
        self.events = EventHistory(spark, APPOINTMENTS, root, ("department", "scheduled_at", "status"), untimed=True)
        self.path, self.checkpoint = f"{root}/board", f"{root}/_checkpoints/board"

    def _board(self, before: int | None = None) -> DataFrame:
        """The newest board, or the newest of those before a batch."""
        records, last = f"{self.path}/versions", None
        if path_exists(self.spark, records):
            versions = self.spark.read.schema("upto bigint").parquet(records)
            last = versions.where(F.lit(True) if before is None else F.col("upto") < before).agg(F.max("upto")).first()[0]
        if last is None:
            return self.spark.createDataFrame([], BOARD_SCHEMA)
        return self.spark.read.schema(BOARD_SCHEMA).parquet(f"{self.path}/rows/slot={last % KEPT}")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        touched = self.events.write(batch, batch_id)
        rows = self._board(before=batch_id).unionByName(moved_counts(self.events.of(touched, batch_id)))
        board = rows.groupBy("department", "day").agg(*[F.sum(name).alias(name) for name in COUNTS]).where("appointments > 0")
        board.write.mode("overwrite").parquet(f"{self.path}/rows/slot={batch_id % KEPT}")
        record = self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("upto"))
        record.write.mode("overwrite").parquet(f"{self.path}/versions/slot={batch_id % KEPT}")

    def start(self, messages: DataFrame, trigger: dict | None = None, name: str = "schedule_board") -> StreamingQuery:
        refuse_new_checkpoint(self.spark, f"{self.path}/versions", self.checkpoint, "slot=[0-9]*")
        return (
            messages.where(F.col("topic") == APPOINTMENTS.topic()).writeStream.queryName(name)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.apply_batch)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def read(self) -> DataFrame:
        """The board after the last micro-batch."""
        return self._board()
