"""Data quality reports on raw readings and on the changes made by cleaning."""

from pyspark.sql import DataFrame

from vitalframe.functions import clock, named
from vitalframe.functions.values import in_range
from vitalframe.operators.runs import find_flagged_runs
from vitalframe.schemas import INPUT_SCHEMAS, USER_DAY_KEY, enforce_schema
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.tiers.cleaning import compute_cleaning_stages, with_calendar_columns

SENSORS = ("heart_rate", "spo2")

# A value counts as smoothed only if it changed by more than this amount.
SMOOTHING_TOLERANCE = 0.001


def count_faults_per_user(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each user's missing, out-of-range, duplicate, late and early readings."""
    validated_df = enforce_schema(readings, INPUT_SCHEMAS["readings"], "readings")
    return validated_df.groupBy("user_id").agg(
        *named(
            row_count="count(1)",
            hr_missing="count_if(heart_rate IS NULL)",
            spo2_missing="count_if(spo2 IS NULL)",
            steps_missing="count_if(steps IS NULL)",
            sleep_missing="count_if(is_sleep IS NULL)",
            hr_out_of_range=f"count_if(NOT {in_range('heart_rate', settings.heart_rate_range)})",
            spo2_out_of_range=f"count_if(NOT {in_range('spo2', settings.spo2_range)})",
            steps_out_of_range=f"count_if(NOT {in_range('steps', settings.steps_range)})",
            repeated_times="count(1) - count(DISTINCT ts)",
            late_rows=f"count_if({clock.LATE_ARRIVAL})",
            early_rows="count_if(received_at < ts)",
        )
    )


def audit_cleaning(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the values imputed or modified by each cleaning stage, per user, day and sensor.

    No stage removes values, so a stage's imputed count is the increase in non-null values.
    """

    def build_counts_expr(sensor: str) -> str:
        is_smoothed = (
            f"abs({sensor}_smoothed - {sensor}_filled) > {SMOOTHING_TOLERANCE}"
        )
        return f"""struct(
            '{sensor}' AS sensor,
            count({sensor}) AS measured,
            count({sensor}_forward) - count({sensor}) AS forward_filled,
            count({sensor}_filled) - count({sensor}_forward) AS backward_filled,
            count({sensor}_smoothed) - count({sensor}_filled) AS median_filled,
            count(1) - count({sensor}_smoothed) AS still_missing,
            count_if({is_smoothed}) AS smoothed,
            count_if({sensor}_clean <> {sensor}_smoothed) AS clamped
        )"""

    return (
        with_calendar_columns(compute_cleaning_stages(readings, settings))
        .groupBy(*USER_DAY_KEY)
        .agg(*named(tallies=f"array({', '.join(map(build_counts_expr, SENSORS))})"))
        .selectExpr(*USER_DAY_KEY, "inline(tallies)")
    )


def find_dropouts(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find runs of missing sensor values that are too long for forward and backward fill."""
    state_exprs = [
        f"struct('{sensor}' AS sensor, count({sensor}) = 0 AS missing)"
        for sensor in SENSORS
    ]
    samples = (
        readings.groupBy("user_id", "ts")
        .agg(*named(states=f"array({', '.join(state_exprs)})"))
        .selectExpr("user_id", "ts", "inline(states)")
    )
    return (
        find_flagged_runs(samples, ["user_id", "sensor"], "missing")
        .filter(f"samples > {2 * settings.fill_rows}")
        .withColumnRenamed("next_ts", "recovered_ts")
    )
