"""Queries that build the tiers from the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from vitalframe.schemas import HOURLY_BASELINES_SCHEMA, USER_DAY_KEY
from vitalframe.sources.datasets import store
from vitalframe.sources.folders import create_work_folder
from vitalframe.sources.tables import read_table
from vitalframe.tiers.baselines import compute_calendar_baselines, with_baselines
from vitalframe.tiers.cleaning import clean, with_day_periods
from vitalframe.tiers.days import with_moving_averages
from vitalframe.tiers.feeds import read_daily_feed, read_hourly_feed
from vitalframe.tiers.rollups import (
    daily_tier,
    build_hourly_tier,
    merge_by_source_priority,
    roll_up_to_daily,
    roll_up_to_hourly,
)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the minute tier: gaps filled, heart rate smoothed, values clamped."""
    minute_df = clean(read_table(spark, data_dir, "readings"))
    return store(minute_df, f"{create_work_folder(spark, 'clean')}/minute")


def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the hourly tier built from the readings, with baselines and z-scores."""
    hourly_df = build_hourly_tier(clean(read_table(spark, data_dir, "readings")))
    return store(hourly_df, f"{create_work_folder(spark, 'features')}/hourly")


def label_day_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with its period of the day, imputing null sleep flags from the hour."""
    labelled_df = with_day_periods(read_table(spark, data_dir, "readings"))
    return labelled_df.select(
        "user_id", "ts", "sleep_period", "active_period", "is_sleep", "inferred"
    )


def rolling_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user rolling baselines and the heart rate z-score for each reported hour."""
    return with_baselines(read_hourly_feed(spark, data_dir)).selectExpr(
        *HOURLY_BASELINES_SCHEMA.names
    )


def calendar_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heart rate baselines for each reported hour over a seven-day time-based window."""
    return compute_calendar_baselines(read_hourly_feed(spark, data_dir))


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly reports to daily rows, including each day's closing baseline."""
    return daily_tier(with_baselines(read_hourly_feed(spark, data_dir)))


def daily_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving averages of steps and sleep over seven and five reported days, respectively."""
    return with_moving_averages(read_daily_feed(spark, data_dir)).selectExpr(
        *USER_DAY_KEY,
        "total_steps",
        "sleep_hrs",
        "steps_average AS steps_7d",
        "sleep_average AS sleep_5d",
    )


def unify_daily_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one daily table for all devices, preferring the most granular source."""
    daily_df = merge_by_source_priority(
        {
            "minute": roll_up_to_daily(
                roll_up_to_hourly(clean(read_table(spark, data_dir, "readings")))
            ),
            "hourly": roll_up_to_daily(read_hourly_feed(spark, data_dir)),
            "daily": read_daily_feed(spark, data_dir),
        }
    )
    return store(daily_df, f"{create_work_folder(spark, 'unify')}/daily")
