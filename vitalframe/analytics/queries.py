"""Queries for episodes, per-user baselines and population metrics over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from vitalframe.analytics import episodes, evaluation, histories, personal, population
from vitalframe.schemas import USER_DAY_KEY
from vitalframe.sources.tables import read_table
from vitalframe.tiers.baselines import with_baselines
from vitalframe.tiers.cleaning import with_calendar_columns
from vitalframe.tiers.feeds import read_daily_feed, read_hourly_feed


def sleep_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sleep sessions, both nights and naps, without splitting them at midnight."""
    return episodes.sessionize_sleep(read_table(spark, data_dir, "readings"))


def sleeping_resting_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nightly resting heart rate during sleep and whether it is rising."""
    return episodes.compute_nightly_resting_hr(read_table(spark, data_dir, "readings"))


def desaturation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return oxygen desaturation episodes with their duration and depth."""
    return episodes.find_oxygen_desaturations(read_table(spark, data_dir, "readings"))


def spike_activity_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high heart-rate minutes with recent steps and sleep, to tell exercise from anomalies."""
    return episodes.find_spikes_with_context(read_table(spark, data_dir, "readings"))


def multi_metric_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours where heart rate, SpO2 or steps deviate from the user's baseline."""
    return personal.find_outlier_hours(read_hourly_feed(spark, data_dir))


def weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's typical heart rate, steps and sleep by weekday and hour."""
    return personal.compute_weekly_rhythm(read_hourly_feed(spark, data_dir))


def robust_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-user heart-rate baseline that is robust to spikes."""
    return personal.compute_sigma_clipped_baselines(read_hourly_feed(spark, data_dir))


def readings_with_known_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the user's latest daily report received as of its timestamp."""
    readings_df = read_table(spark, data_dir, "readings").select(
        "user_id", "ts", "heart_rate", "spo2"
    )
    return histories.join_report_as_of(
        readings_df, read_table(spark, data_dir, "daily_feed")
    )


def decayed_hr_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time-decayed heart-rate baseline for each reading, with a one-day half-life."""
    return histories.compute_decayed_baselines(read_table(spark, data_dir, "readings"))


def hr_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each user's days at change points in the mean heart rate."""
    return histories.segment_heart_rate_levels(read_daily_feed(spark, data_dir))


def estimate_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute heart rate and SpO2, with standard errors, for missing hours in each user's history."""
    return histories.impute_missing_hours(read_hourly_feed(spark, data_dir))


def circadian_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the period, strength and peak time of each user's circadian heart-rate cycle."""
    return histories.estimate_circadian_cycles(read_table(spark, data_dir, "readings"))


def approx_personal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's typical heart-rate range by sleep state."""
    return personal.compute_typical_heart_rates(read_table(spark, data_dir, "readings"))


def cohort_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate heart rate, activity, sleep and low SpO2 by cohort and week, with totals."""
    wearers_df = read_table(spark, data_dir, "wearers")
    return population.aggregate_cohort_weeks(
        read_daily_feed(spark, data_dir), wearers_df
    )


def personal_vs_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours per cohort flagged by personal baselines and by the population baseline."""
    wearers_df = read_table(spark, data_dir, "wearers")
    return population.compare_baselines(read_hourly_feed(spark, data_dir), wearers_df)


def evaluate_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-cohort false positives and negatives for the spike rule and its two conditions."""
    return evaluation.evaluate_spikes(
        with_baselines(read_hourly_feed(spark, data_dir)),
        read_table(spark, data_dir, "hour_labels"),
        read_table(spark, data_dir, "wearers"),
    )


def approx_vital_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population percentiles of heart rate and SpO2 by hour of day."""
    return population.compute_normal_ranges(read_table(spark, data_dir, "readings"))


def approx_active_wearers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active wearers across all three feeds."""
    activity_df = with_calendar_columns(read_table(spark, data_dir, "readings")).select(
        *USER_DAY_KEY
    )
    for feed in ("hourly_feed", "daily_feed"):
        activity_df = activity_df.unionByName(
            read_table(spark, data_dir, feed).select(*USER_DAY_KEY)
        )
    return population.estimate_active_users(activity_df)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 1% of all readings, such as shared or misconfigured ones."""
    return population.find_heavy_hitters(read_table(spark, data_dir, "readings"))
