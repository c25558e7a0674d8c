"""Detect events that hourly and daily aggregates hide: sleep sessions, desaturations and spikes."""

from pyspark.sql import DataFrame

from vitalframe.functions import clock, named_exprs, exact, named
from vitalframe.functions.values import null_if_out_of_range, severity, in_range
from vitalframe.operators.runs import find_flagged_runs, merge_spans, to_spans
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.tiers import days as windows

SLEEP_GAP_MINUTES = 30
DESATURATION_GAP_MINUTES = 5
SPIKE_CONTEXT_MINUTES = 10
MIN_NIGHT_SAMPLES = 30


def sessionize_sleep(
    readings: DataFrame, gap_minutes: int = SLEEP_GAP_MINUTES
) -> DataFrame:
    """Group sleep readings into sessions. ``is_main`` marks the longest per user and wake date."""
    sleep_samples = readings.filter("is_sleep = 1").select("user_id", "ts").distinct()
    sessions = merge_spans(
        to_spans(sleep_samples, ["user_id"], gap_minutes), ["user_id"], gap_minutes
    )
    duration_micros = "((end_ts - start_ts) div INTERVAL 1 MICROSECOND)"
    longest_first = (
        "PARTITION BY user_id, wake_date ORDER BY end_ts - start_ts DESC, start_ts"
    )
    return sessions.withColumns(
        named_exprs(
            span_hrs=f"bround({duration_micros} / 3600e6, 2)",
            wake_date="CAST(end_ts AS DATE)",
        )
    ).withColumns(named_exprs(is_main=f"row_number() OVER ({longest_first}) = 1"))


def compute_nightly_resting_hr(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean sleeping heart rate per user and night, and flag rising trends.

    A night runs from noon to noon and is labelled with the date on which it ends.
    """
    nights = (
        readings.filter(
            f"is_sleep = 1 AND {in_range('heart_rate', settings.heart_rate_range)}"
        )
        .groupBy("user_id", *named(local_date="CAST(ts + INTERVAL 12 HOURS AS DATE)"))
        .agg(
            *named(
                samples="count(1)",
                resting_hr=f"bround({exact.mean('heart_rate', places=settings.sensor_places)}, 1)",
            )
        )
        .filter(f"samples >= {MIN_NIGHT_SAMPLES}")
    )
    slope = exact.slope(
        "resting_hr", "night", windows.trailing_window(settings.rising_hr_rows)
    )
    return (
        nights.withColumns(named_exprs(night=windows.non_null_index_expr("resting_hr")))
        .withColumns(named_exprs(slope=f"coalesce({slope}, 0)"))
        .selectExpr(
            "user_id",
            "local_date AS night_date",
            "samples",
            "resting_hr",
            "bround(slope, 3) AS trend_slope",
            f"slope >= {settings.rising_hr_slope} AS rising",
        )
    )


def find_oxygen_desaturations(
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    gap_minutes: int = DESATURATION_GAP_MINUTES,
) -> DataFrame:
    """Find runs of low oxygen samples, with their length and minimum ``spo2``.

    Out-of-range values (sensor error codes) are treated as missing.
    """
    samples = (
        readings.filter(in_range("spo2", settings.spo2_range))
        .groupBy("user_id", "ts")
        .agg(*named(min_spo2="min(spo2)", low=f"min(spo2) < {settings.low_spo2}"))
    )
    desaturations = find_flagged_runs(
        samples, ["user_id"], "low", gap_minutes, lowest=["min_spo2"]
    )
    severity_cols = named_exprs(
        severity=severity(f"min_spo2 < {settings.critical_spo2}")
    )
    return desaturations.drop("next_ts").withColumns(severity_cols)


def find_spikes_with_context(
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    lookback_minutes: int = SPIKE_CONTEXT_MINUTES,
) -> DataFrame:
    """Return each minute of high heart rate, with trailing counts of steps and spike minutes."""
    is_spike = f"peak_hr >= {settings.spike_hr}"
    is_relevant = f"heart_rate >= {settings.spike_hr} OR steps <> 0 OR is_sleep = 1"
    lookback_window = f"OVER (PARTITION BY user_id ORDER BY minute RANGE {lookback_minutes} PRECEDING)"
    return (
        readings.filter(is_relevant)
        .groupBy("user_id", *named(minute=clock.slot("ts")))
        .agg(
            *named(
                peak_hr=f"max({null_if_out_of_range('heart_rate', settings.heart_rate_range)})",
                steps=f"max({null_if_out_of_range('steps', settings.steps_range)})",
                asleep="count_if(is_sleep = 1) > 0",
            )
        )
        .filter(f"{is_spike} OR steps <> 0")
        .selectExpr(
            "user_id",
            f"{clock.slot_start('minute')} AS minute_ts",
            "peak_hr",
            f"coalesce(sum(steps) {lookback_window}, 0) AS recent_steps",
            f"count_if({is_spike}) {lookback_window} AS recent_high_minutes",
            "asleep",
        )
        .filter(is_spike)
    )
