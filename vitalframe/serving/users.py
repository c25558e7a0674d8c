"""Per-user views of the daily tier: user list, summaries, recent days, trends and profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalframe.alerts.listing import collect_by_priority_expr
from vitalframe.alerts.rules import daily_alerts, hourly_alerts
from vitalframe.functions import named_exprs, exact, named
from vitalframe.operators.numbering import with_position
from vitalframe.schemas import ALERT_FIELDS, SUMMARIES_SCHEMA, SUMMARY_FIELDS
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.tiers.days import get_latest_days, non_null_index_expr

SUMMARY_WINDOW_ROWS = 7
DEFAULT_RECENT_DAYS = 7
MAX_RECENT_DAYS = 30

DAY_FIELDS = (
    "local_date",
    "avg_hr",
    "max_hr",
    "min_spo2",
    "avg_spo2",
    "total_steps",
    "sleep_hrs",
)

# The daily column for each output metric, and the window size in rows for each slope.
METRICS = {
    "heart_rate": "avg_hr",
    "steps": "total_steps",
    "sleep_hrs": "sleep_hrs",
    "spo2": "avg_spo2",
}
TREND_WINDOW_ROWS = {"slope_7d": 7, "slope_30d": 30}


class UnknownUserError(LookupError):
    """Raised when the requested user has no daily rows."""


def get_known_users(daily_df: DataFrame) -> DataFrame:
    """Return the distinct users that have daily data."""
    return daily_df.select("user_id").distinct()


def build_user_list(daily_df: DataFrame) -> DataFrame:
    """Return the known users with their ``position`` in code-point order."""
    return with_position(get_known_users(daily_df), ["user_id"])


def build_snapshots(daily_df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return each user's latest day, weekly averages and ``extra_aggs`` over the same rows."""
    return (
        get_latest_days(daily_df, SUMMARY_WINDOW_ROWS)
        .groupBy("user_id")
        .agg(
            *named(
                last_updated="max(local_date)",
                avg_hr_today="max_by(avg_hr, local_date)",
                avg_spo2_today="max_by(avg_spo2, local_date)",
                total_steps_today="max_by(total_steps, local_date)",
                sleep_hrs_last_night="max_by(sleep_hrs, local_date)",
                seven_day_avg_steps=f"CAST({exact.mean('total_steps', places=0)} AS BIGINT)",
                seven_day_avg_sleep_hrs=f"bround({exact.mean('sleep_hrs')}, 2)",
                **extra_aggs,
            )
        )
    )


def summaries(daily_df: DataFrame, baselines_df: DataFrame | None = None) -> DataFrame:
    """Return each user's snapshot with the heart-rate baseline at the end of their latest day.

    ``baselines_df`` provides ``hr_baseline`` by user and date. The daily tier already includes it.
    """
    if baselines_df is None:
        snapshots_df = build_snapshots(
            daily_df, hr_baseline="max_by(hr_baseline, local_date)"
        )
    else:
        end_of_day_df = baselines_df.selectExpr(
            "user_id", "local_date AS last_updated", "hr_baseline"
        )
        snapshots_df = build_snapshots(daily_df).join(
            end_of_day_df, ["user_id", "last_updated"], "left"
        )
    rounded_df = snapshots_df.withColumns(
        named_exprs(hr_baseline="bround(hr_baseline, 1)")
    )
    return rounded_df.selectExpr(*SUMMARIES_SCHEMA.names)


def get_recent_days(
    daily_df: DataFrame, num_days: int = DEFAULT_RECENT_DAYS
) -> DataFrame:
    """Return each user's latest ``num_days`` days for display; ``recency`` 1 is the latest."""
    if not 1 <= num_days <= MAX_RECENT_DAYS:
        raise ValueError(
            f"the number of days must be from 1 to {MAX_RECENT_DAYS}, not {num_days}"
        )
    # The median can give daily-tier minimums and maximums a second decimal place.
    rounded_cols = named_exprs(
        max_hr="bround(max_hr, 1)", min_spo2="bround(min_spo2, 1)"
    )
    return (
        get_latest_days(daily_df, num_days)
        .withColumns(rounded_cols)
        .selectExpr("user_id", "recency", *DAY_FIELDS)
    )


def compute_trend_slopes(daily_df: DataFrame) -> DataFrame:
    """Return one row per user with a struct of slopes per metric, rounded to 4 decimal places."""

    def build_slopes_expr(column: str) -> str:
        slope_exprs = {
            name: exact.slope(
                column, f"{column}_index", f"FILTER (WHERE recency <= {window_rows})"
            )
            for name, window_rows in TREND_WINDOW_ROWS.items()
        }
        return f"struct({', '.join(f'bround({expr}, 4) AS {name}' for name, expr in slope_exprs.items())})"

    index_exprs = {
        f"{column}_index": non_null_index_expr(column) for column in METRICS.values()
    }
    return (
        get_latest_days(daily_df, max(TREND_WINDOW_ROWS.values()))
        .withColumns(named_exprs(**index_exprs))
        .groupBy("user_id")
        .agg(
            *named(
                **{
                    metric: build_slopes_expr(column)
                    for metric, column in METRICS.items()
                }
            )
        )
    )


def trends(daily_df: DataFrame) -> DataFrame:
    """Return per-day slopes for each user and metric; null with fewer than two values."""
    map_entries = ", ".join(f"'{metric}', {metric}" for metric in METRICS)
    unpivoted_df = compute_trend_slopes(daily_df).selectExpr(
        "user_id", f"explode(map({map_entries})) AS (metric, slopes)"
    )
    return unpivoted_df.select("user_id", "metric", "slopes.*")


def profiles(
    summaries_df: DataFrame,
    alerts_df: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    summary_fields: Sequence[str] = tuple(SUMMARY_FIELDS.names),
    alert_fields: Sequence[str] = tuple(ALERT_FIELDS.names),
) -> DataFrame:
    """Return each user's ``summary`` with all their ``alerts`` nested in priority order.

    The array size is bounded: a user has at most one alert per hour, plus four per day.
    """
    alerts_expr = collect_by_priority_expr(
        f"struct({', '.join(alert_fields)})", settings
    )
    user_alerts_df = alerts_df.groupBy("user_id").agg(
        *named(alert_count="count(1)", alerts=alerts_expr)
    )
    return summaries_df.join(user_alerts_df, "user_id", "left").select(
        "user_id",
        *named(
            summary=f"struct({', '.join(summary_fields)})",
            alert_count="coalesce(alert_count, 0)",
            alerts="coalesce(alerts, array())",
        ),
    )


def build_overviews(
    hourly_df: DataFrame, daily_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each user's summary with their alert counts and heart-rate trends.

    Every step is keyed by user only, so tiers bucketed by user are never shuffled.
    """

    def count_alerts(alerts_df: DataFrame, alias: str) -> DataFrame:
        return alerts_df.groupBy("user_id").agg(*named(**{alias: "count(1)"}))

    slope_exprs = (f"heart_rate.{name} AS hr_{name}" for name in TREND_WINDOW_ROWS)
    return (
        summaries(daily_df)
        .join(
            count_alerts(hourly_alerts(hourly_df, settings), "hourly_alerts"),
            "user_id",
            "left",
        )
        .join(
            count_alerts(daily_alerts(daily_df, settings), "daily_alerts"),
            "user_id",
            "left",
        )
        .join(
            compute_trend_slopes(daily_df).selectExpr("user_id", *slope_exprs),
            "user_id",
        )
        .fillna(0, ["hourly_alerts", "daily_alerts"])
    )
