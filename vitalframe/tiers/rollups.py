"""Minute-to-hourly and hourly-to-daily rollups."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import named_exprs, exact, named
from vitalframe.functions.values import SLEEP_HOURS
from vitalframe.schemas import MEASURES_SCHEMA, USER_DAY_KEY, USER_HOUR_KEY
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.tiers.baselines import CLOSING_BASELINE_EXPR, with_baselines


def roll_up_to_hourly(
    minute_df: DataFrame, settings: Settings = DEFAULTS, **extra_aggs: str
) -> DataFrame:
    """Aggregate the six measures and any ``extra_aggs`` per user and hour."""
    return minute_df.groupBy(*USER_HOUR_KEY).agg(
        *named(
            avg_hr=f"bround({exact.mean('heart_rate', places=settings.sensor_places)}, 1)",
            max_hr="max(heart_rate)",
            min_spo2="min(spo2)",
            avg_spo2=f"bround({exact.mean('spo2', places=settings.sensor_places)}, 2)",
            total_steps="coalesce(sum(steps), 0)",
            sleep_mins="coalesce(sum(is_sleep), 0)",
            **extra_aggs,
        )
    )


def roll_up_to_daily(hourly_df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate the six measures and any ``extra_aggs`` per user and day, and add ``sleep_hrs``.

    Daily means are unweighted averages of the hourly means, regardless of each hour's sample count.
    Totals are null on 64-bit overflow, which error codes reported as values can cause.
    """
    daily_df = hourly_df.groupBy(*USER_DAY_KEY).agg(
        *named(
            avg_hr=f"bround({exact.mean('avg_hr')}, 1)",
            max_hr="max(max_hr)",
            min_spo2="min(min_spo2)",
            avg_spo2=f"bround({exact.mean('avg_spo2')}, 2)",
            total_steps="IF(count(total_steps) = 0, 0, try_sum(total_steps))",
            sleep_mins="IF(count(sleep_mins) = 0, 0, try_sum(sleep_mins))",
            **extra_aggs,
        )
    )
    return with_sleep_hours(daily_df)


def with_sleep_hours(daily_df: DataFrame) -> DataFrame:
    """Add ``sleep_hrs``: sleep minutes converted to hours, rounded to 2 decimal places."""
    return daily_df.withColumns(named_exprs(sleep_hrs=SLEEP_HOURS))


def build_hourly_tier(minute_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the hourly tier from the minute tier: measures, per-user baselines and the z-score."""
    return with_baselines(roll_up_to_hourly(minute_df, settings), settings)


def daily_tier(hourly: DataFrame) -> DataFrame:
    """Build the daily tier from the hourly tier: measures and each day's closing baseline."""
    return roll_up_to_daily(hourly, hr_baseline=CLOSING_BASELINE_EXPR)


def merge_by_source_priority(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Merge daily tables, taking all measures for a user and day from the first source with a row."""
    ranked_dfs = [
        daily_df.selectExpr(
            *USER_DAY_KEY, *MEASURES_SCHEMA.names, f"{priority} AS preference"
        )
        for priority, daily_df in enumerate(sources.values())
    ]
    measure_exprs = {
        name: f"min_by({name}, preference)" for name in MEASURES_SCHEMA.names
    }
    return (
        reduce(DataFrame.unionByName, ranked_dfs)
        .groupBy(*USER_DAY_KEY)
        .agg(
            F.get(F.lit(list(sources)), F.min("preference")).alias("source"),
            *named(source_count="CAST(count(1) AS INT)", **measure_exprs),
        )
    )
