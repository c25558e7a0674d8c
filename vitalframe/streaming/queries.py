"""Queries that replay the archived tables in ``data_dir`` through the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from vitalframe.sources.folders import create_work_folder
from vitalframe.sources.tables import read_table
from vitalframe.streaming import conflicts, escalations, readings, reports
from vitalframe.streaming.live import TableStreamingJob


def _replay_job(
    job_cls: type[TableStreamingJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    archive_df = read_table(spark, data_dir, job_cls.input_table)
    return job_cls(spark, create_work_folder(spark, "live")).replay(archive_df)


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated readings."""
    return _replay_job(readings.LiveDeduplication, spark, data_dir)


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned minute tier, updated as adjacent readings arrive."""
    return _replay_job(readings.LiveMinuteTier, spark, data_dir)


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly aggregates of the clamped readings, with late sample counts."""
    return _replay_job(readings.LiveHourlyRollup, spark, data_dir)


def stream_low_spo2_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one low-oxygen alert per user and day, with its first low and critical timestamps."""
    return _replay_job(readings.LiveOxygenAlerts, spark, data_dir)


def stream_spo2_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-oxygen episodes, escalated after 5 and 15 minutes without a normal reading."""
    return _replay_job(escalations.LiveOxygenEscalations, spark, data_dir)


def stream_report_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hourly and daily report and whether it conflicts with the user's samples."""
    job = conflicts.LiveReportConflicts(spark, create_work_folder(spark, "live"))
    return job.replay(
        {table: read_table(spark, data_dir, table) for table in job.input_tables}
    )


def stream_wear_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's device wear sessions, separated by gaps in the readings."""
    return _replay_job(readings.LiveWearSessions, spark, data_dir)


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates of the hourly reports, with all corrections applied."""
    return _replay_job(reports.LiveDailyRollup, spark, data_dir)


def stream_hr_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heart-rate spike alerts still active after all late and corrected reports."""
    return _replay_job(reports.LiveSpikeAlerts, spark, data_dir)


def stream_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-activity, short-sleep and rising-heart-rate alerts active after the replay."""
    return _replay_job(reports.LiveTrendAlerts, spark, data_dir)


def stream_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest snapshot from the daily reports."""
    return _replay_job(reports.LiveSummaries, spark, data_dir)
