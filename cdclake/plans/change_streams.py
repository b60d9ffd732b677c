"""Stateful streaming jobs over the change log: a current appointments
table kept by upserts, a de-duplicated event stream, and hourly counts.

Each job streams the retained log files of the data folder; pointed at a
landing folder or a Kafka source the same jobs run continuously, and a
restart resumes from the checkpoint under the job's root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdclake.session import configure, fresh_dir
from cdclake.sources.change_log import retained_log_files, stream_change_log
from cdclake.spec import APPOINTMENTS
from cdclake.streaming.alerts import LabAlerts
from cdclake.streaming.board import ScheduleBoard
from cdclake.streaming.dedupe import DedupedStream
from cdclake.streaming.hourly import HourlyChanges
from cdclake.streaming.medallion import await_all
from cdclake.streaming.overdue import OverdueVisits
from cdclake.streaming.upsert import CurrentTable


def run_current_appointments(spark: SparkSession, source_folder: str, root: str,
                             file_glob: str = "*.parquet", trigger: dict | None = None) -> CurrentTable:
    """Keep ``<root>/current/appointments`` up to date from the log files."""
    table = CurrentTable(spark, APPOINTMENTS, root)
    await_all([table.start(stream_change_log(spark, source_folder, file_glob), trigger)])
    return table


def run_dedupe(spark: SparkSession, source_folder: str, root: str,
               file_glob: str = "*.parquet", trigger: dict | None = None) -> DedupedStream:
    """Append first copies of each event to ``<root>/events``."""
    stream = DedupedStream(spark, root)
    await_all([stream.start(stream_change_log(spark, source_folder, file_glob), trigger)])
    return stream


def run_hourly(spark: SparkSession, source_folder: str, root: str,
               file_glob: str = "*.parquet", trigger: dict | None = None) -> HourlyChanges:
    """Keep ``<root>/changes_per_hour`` up to date from the log files."""
    job = HourlyChanges(spark, root)
    await_all([job.start(stream_change_log(spark, source_folder, file_glob), trigger)])
    return job


def run_lab_alerts(spark: SparkSession, source_folder: str, root: str,
                   file_glob: str = "*.parquet", trigger: dict | None = None) -> LabAlerts:
    """Keep ``<root>/alerts`` up to date from the log files."""
    job = LabAlerts(spark, root)
    await_all([job.start(stream_change_log(spark, source_folder, file_glob), trigger)])
    return job


def run_schedule_board(spark: SparkSession, source_folder: str, root: str,
                       file_glob: str = "*.parquet", trigger: dict | None = None) -> ScheduleBoard:
    """Keep ``<root>/board`` up to date from the log files."""
    board = ScheduleBoard(spark, root)
    await_all([board.start(stream_change_log(spark, source_folder, file_glob), trigger)])
    return board


def run_overdue_visits(spark: SparkSession, source_folder: str, root: str,
                       file_glob: str = "*.parquet", trigger: dict | None = None) -> OverdueVisits:
    """Keep ``<root>/overdue`` up to date from the log files."""
    job = OverdueVisits(spark, root)
    await_all([job.start(stream_change_log(spark, source_folder, file_glob), trigger)])
    return job


def stream_schedule_board(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Count appointments per department and day by their present status; return the board."""
    configure(spark)
    folder, glob = retained_log_files(spark, data_dir)
    return run_schedule_board(spark, folder, root or fresh_dir(spark, "board"), glob).read()


def stream_overdue_appointments(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Alert on visits still marked scheduled a day after their time; return the alerts."""
    configure(spark)
    folder, glob = retained_log_files(spark, data_dir)
    return run_overdue_visits(spark, folder, root or fresh_dir(spark, "overdue"), glob).read()


def stream_abnormal_lab_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Alert once on each newly abnormal lab result; return the alerts."""
    configure(spark)
    folder, glob = retained_log_files(spark, data_dir)
    return run_lab_alerts(spark, folder, root or fresh_dir(spark, "alerts"), glob).read()


def stream_current_appointments(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep a current appointments table from the stream; return it."""
    configure(spark)
    folder, glob = retained_log_files(spark, data_dir)
    return run_current_appointments(spark, folder, root or fresh_dir(spark, "upsert"), glob).read()


def stream_dedupe_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append each change event once from the stream; return the output table."""
    configure(spark)
    folder, glob = retained_log_files(spark, data_dir)
    return run_dedupe(spark, folder, root or fresh_dir(spark, "dedupe"), glob).read()


def changes_per_hour(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream hourly change counts per table and operation; return the table."""
    configure(spark)
    folder, glob = retained_log_files(spark, data_dir)
    return run_hourly(spark, folder, root or fresh_dir(spark, "hourly"), glob).read()
