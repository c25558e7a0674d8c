"""Per-user time series: as-of joins, decayed baselines, change points, imputation and cycles."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from vitalframe.functions import clock, named_exprs, named
from vitalframe.functions.values import clamp
from vitalframe.operators.as_of import as_of_join
from vitalframe.operators.change_points import detect_level_segments
from vitalframe.operators.decay import with_decayed_mean
from vitalframe.operators.periodogram import periodogram, select_dominant_periods
from vitalframe.operators.smoothing import SignalModel, estimate_gaps
from vitalframe.schemas import USER_DAY_KEY
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.folders import materialize
from vitalframe.tiers.cleaning import with_calendar_columns

CIRCADIAN_PERIOD_HOURS = tuple(
    quarter_hours / 4 for quarter_hours in range(20 * 4, 28 * 4 + 1)
)


def join_report_as_of(
    readings_df: DataFrame,
    daily_reports_df: DataFrame,
    *,
    block_rows: int | None = None,
) -> DataFrame:
    """Join each reading to the user's latest daily report received as of the reading's timestamp.

    Reports are ranked by date, then by ``report_id``. A correction therefore applies only from its
    arrival time, and a late report for an earlier date never supersedes a newer one. The join is
    point-in-time correct, so features built on it do not leak future data. The ``report_``
    columns are null until the first report arrives.
    """
    reports_df = daily_reports_df.selectExpr(
        "user_id",
        "received_at AS known_from",
        "report_id",
        "local_date AS report_date",
        "avg_hr AS report_avg_hr",
        "avg_spo2 AS report_avg_spo2",
    )
    order_cols = ("report_date", "report_id")
    return as_of_join(
        readings_df,
        reports_df,
        "user_id",
        "ts",
        "known_from",
        order_cols,
        block_rows=block_rows,
    ).drop("known_from")


def compute_decayed_baselines(
    readings_df: DataFrame,
    half_life: timedelta = timedelta(days=1),
    settings: Settings = DEFAULTS,
    *,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each reading's clamped heart rate with an exponentially time-decayed baseline.

    Unlike a row-based window, the decay does not depend on the device's sampling rate. The
    baseline is null until ``values_seen`` reaches ``settings.baseline_min_values``.
    """
    decayed_df = with_decayed_mean(
        _select_clamped_heart_rates(readings_df, settings),
        "user_id",
        "ts",
        "heart_rate",
        half_life,
        block_rows=block_rows,
    )
    baseline_expr = (
        f"IF(values_seen >= {settings.baseline_min_values}, decayed_mean, NULL)"
    )
    return decayed_df.withColumns(named_exprs(hr_baseline=baseline_expr)).drop(
        "decayed_mean"
    )


def segment_heart_rate_levels(
    daily_df: DataFrame, penalty: float = 50, min_days: int = 3
) -> DataFrame:
    """Split each user's days into segments at change points in the mean heart rate.

    A new segment must reduce the squared error by more than ``penalty``, in bpm squared. Days
    without a value are skipped, so a segment can span them.
    """
    return detect_level_segments(
        daily_df, "user_id", "local_date", "avg_hr", penalty, min_days
    ).selectExpr(
        "user_id",
        "segment_no",
        "first AS start_date",
        "last AS end_date",
        "length AS days",
        "mean AS mean_hr",
        "previous_mean AS previous_mean_hr",
    )


def impute_missing_hours(
    hourly_df: DataFrame,
    metrics: Sequence[str] = ("avg_hr", "avg_spo2"),
    model: SignalModel = SignalModel(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return an ``estimate`` and ``std_error`` for each missing hour within a user's history.

    In the middle of a long gap, they converge to the user's mean and standard deviation.
    """
    values_df = hourly_df.withColumns(named_exprs(hour=clock.HOUR_NUMBER))
    values_df = values_df.unpivot(["user_id", "hour"], list(metrics), "metric", "value")
    series_key = ["user_id", "metric"]
    gaps_df = estimate_gaps(
        values_df, series_key, "hour", "value", model, settings.baseline_min_values
    )
    return gaps_df.selectExpr(
        *series_key,
        "date_from_unix_date(int(floor(hour / 24))) AS local_date",
        "int(pmod(hour, 24)) AS local_hour",
        "gap_length AS gap_hours",
        "estimate",
        "std_error",
    )


def estimate_circadian_cycles(
    readings_df: DataFrame,
    period_hours: Sequence[float] = CIRCADIAN_PERIOD_HOURS,
    min_hours: int = 48,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the period, strength and peak time of each user's circadian heart-rate cycle.

    Excludes users with values in fewer than ``min_hours`` distinct hours or a constant heart rate.
    """
    heart_rates_df = _select_clamped_heart_rates(readings_df, settings).filter(
        "heart_rate IS NOT NULL"
    )
    daily_aggs = named(
        hours="bit_count(bit_or(shiftleft(1, local_hour)))",
        origin="min(ts)",
        lowest="min(heart_rate)",
        highest="max(heart_rate)",
        count="count(1)",
    )
    user_aggs = named(
        is_fit=f"sum(hours) >= {min_hours} AND min(lowest) < max(highest)",
        origin="min(origin)",
        centre="(min(lowest) + max(highest)) / 2",
        count="sum(count)",
    )
    user_stats_df = (
        with_calendar_columns(heart_rates_df)
        .groupBy(*USER_DAY_KEY)
        .agg(*daily_aggs)
        .groupBy("user_id")
        .agg(*user_aggs)
    )
    eligible_users_df = materialize(user_stats_df.filter("is_fit"))
    periodogram_df = periodogram(
        heart_rates_df, "user_id", "ts", "heart_rate", period_hours, eligible_users_df
    )
    return select_dominant_periods(periodogram_df, "user_id")


def _select_clamped_heart_rates(
    readings_df: DataFrame, settings: Settings
) -> DataFrame:
    clamped_cols = named(heart_rate=clamp("heart_rate", settings.heart_rate_range))
    return readings_df.select("user_id", "ts", *clamped_cols)
