"""Rolling per-user baselines that compare each hour with the user's trailing week."""

from pyspark.sql import DataFrame

from vitalframe.functions import clock, named_exprs, named
from vitalframe.operators.moments import Moments, with_trailing_moments
from vitalframe.schemas import USER_DAY_KEY, USER_HOUR_KEY
from vitalframe.settings import DEFAULTS, Settings

# A user has at most 24 hourly rows per day, so the date range bounds the window partition size.
HOUR_ORDER = "local_date, local_hour"
HOURLY_WINDOW_SPEC = f"PARTITION BY user_id ORDER BY {HOUR_ORDER}"

CLOSING_BASELINE_EXPR = "max_by(hr_baseline, IF(hr_baseline IS NULL, NULL, local_hour))"


def with_baselines(hourly_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add rolling means of heart rate, SpO2 and steps, plus the heart rate stddev and z-score.

    The window frame covers the user's trailing hourly rows, including the current row.
    """
    hr_moments, spo2_moments, step_moments = (
        Moments(measure, settings.baseline_min_values)
        for measure in ("avg_hr", "avg_spo2", "total_steps")
    )
    moments_df = with_trailing_moments(
        hourly_df,
        "user_id",
        HOUR_ORDER,
        settings.baseline_rows,
        hr_moments,
        spo2_moments,
        step_moments,
    )
    return moments_df.select(
        *hourly_df.columns,
        *named(
            hr_baseline=hr_moments.mean,
            hr_std_baseline=hr_moments.deviation,
            spo2_baseline=spo2_moments.mean,
            step_baseline=step_moments.mean,
            hr_z=hr_moments.z_score,
        ),
    )


def get_closing_baselines(hourly_df: DataFrame) -> DataFrame:
    """Return the latest non-null ``hr_baseline`` for each user and day."""
    return hourly_df.groupBy(*USER_DAY_KEY).agg(
        *named(hr_baseline=CLOSING_BASELINE_EXPR)
    )


def compute_calendar_baselines(
    hourly_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute heart rate baselines over a time-based window, so old data expires during wear gaps."""
    hr_moments = Moments("avg_hr", settings.baseline_min_values)
    moments_df = with_trailing_moments(
        hourly_df.withColumns(named_exprs(hour_number=clock.HOUR_NUMBER)),
        "user_id",
        "hour_number",
        settings.baseline_rows,
        hr_moments,
        unit="RANGE",
    )
    return moments_df.select(
        *USER_HOUR_KEY,
        *named(
            hours_used=hr_moments.count,
            hr_baseline=hr_moments.mean,
            hr_std_baseline=hr_moments.deviation,
            hr_z=hr_moments.z_score,
        ),
    )
