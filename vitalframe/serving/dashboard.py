"""Dashboard panel tables: summary cards, charts, the daily log, alerts and trend directions."""

from pyspark.sql import DataFrame

from vitalframe.alerts.listing import priority_rank_expr
from vitalframe.functions import named_exprs, named, text
from vitalframe.serving.users import METRICS
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.tiers.days import FULL_HISTORY_WINDOW, get_latest_days

CHART_DAYS = 14
CHART_METRICS = ("heart_rate", "steps", "sleep_hrs")
CHART_LABEL_COUNT = 7
DAILY_LOG_DAYS = 10
MAX_LISTED_ALERTS = 12

# Multipliers applied to a series' minimum and maximum to pad the chart axis.
AXIS_LOW, AXIS_HIGH = 0.97, 1.03

# A weekly slope within this distance of zero is shown as flat, regardless of the metric.
FLAT_SLOPE_THRESHOLD = 0.05

NULL_PLACEHOLDER = "\N{EM DASH}"
CAPTION_SEPARATOR = " \N{MIDDLE DOT} "


def build_summary_cards(user_summaries: DataFrame) -> DataFrame:
    """Build four KPI cards per user, with comparison values where applicable."""

    def card_expr(
        name: str, value: str, unit: str, comparison: str, value_text: str | None = None
    ) -> str:
        value_text = (
            value_text
            or f"coalesce({text.format_fixed(value, 1)}, '{NULL_PLACEHOLDER}')"
        )
        return (
            f"struct('{name}' AS card, CAST({value} AS DOUBLE) AS value, '{unit}' AS unit, "
            f"CAST({comparison} AS DOUBLE) AS compare, {value_text} AS value_text)"
        )

    steps = "coalesce(total_steps_today, 0)"
    cards = [
        card_expr("heart_rate", "avg_hr_today", "bpm", "hr_baseline"),
        card_expr("spo2", "avg_spo2_today", "%", "NULL"),
        card_expr(
            "steps",
            steps,
            "",
            "coalesce(seven_day_avg_steps, 0)",
            text.format_thousands(steps),
        ),
        card_expr("sleep", "sleep_hrs_last_night", "hrs", "seven_day_avg_sleep_hrs"),
    ]
    return user_summaries.selectExpr("user_id", f"inline(array({', '.join(cards)}))")


def build_chart_series(days: DataFrame, num_days: int = CHART_DAYS) -> DataFrame:
    """Build scaled series per user and metric for the latest days, oldest first, with tick labels."""

    def series_expr(metric: str) -> str:
        value = f"CAST({METRICS[metric]} AS DOUBLE)"
        axis_min = f"{AXIS_LOW} * min({value}) {FULL_HISTORY_WINDOW}"
        axis_range = f"{AXIS_HIGH} * max({value}) {FULL_HISTORY_WINDOW} - {axis_min}"
        return f"struct('{metric}' AS metric, {value} AS value, {axis_min} AS low, {axis_range} AS span)"

    chart_days = get_latest_days(days, num_days).withColumns(
        named_exprs(
            points=f"count(1) {FULL_HISTORY_WINDOW}",
            series=f"array({', '.join(map(series_expr, CHART_METRICS))})",
        )
    )
    has_label = f"(points - recency) % ceil(points / {CHART_LABEL_COUNT}) = 0"
    return chart_days.selectExpr("*", "inline(series)").selectExpr(
        "user_id",
        "metric",
        "CAST(points - recency AS INT) AS point",
        "local_date",
        "value",
        "(value - low) / IF(span = 0, 1, span) AS scaled",
        f"IF({has_label}, {text.format_month_day('local_date')}, NULL) AS label",
    )


def build_daily_log(days: DataFrame, num_days: int = DAILY_LOG_DAYS) -> DataFrame:
    """Format each user's latest daily metrics for display. Missing values stay null."""
    return get_latest_days(days, num_days).select(
        "user_id",
        "recency",
        *named(
            date_text=text.format_iso_date("local_date"),
            avg_hr_text=text.format_fixed("avg_hr", 1),
            max_hr_text=text.format_fixed("max_hr", 1),
            spo2_text=text.format_fixed("avg_spo2", 2),
            steps_text=text.format_thousands("total_steps"),
            sleep_text=text.format_fixed("sleep_hrs", 1),
        ),
    )


def build_alert_list(
    alerts: DataFrame,
    users: DataFrame,
    limit: int = MAX_LISTED_ALERTS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top-priority alerts for each of ``users``, captioned with date, hour and value."""
    caption_parts = [
        text.format_iso_date("local_date"),
        text.format_hour("local_hour"),
        text.format_fixed("value", 1),
    ]
    caption = f"concat_ws('{CAPTION_SEPARATOR}', {', '.join(caption_parts)})"
    return (
        alerts.withColumns(
            named_exprs(list_position=priority_rank_expr("user_id", settings))
        )
        .filter(f"list_position <= {limit}")
        .join(users, "user_id")
        .selectExpr(
            "user_id", "list_position", "type", "severity", f"{caption} AS caption"
        )
    )


def classify_trends(user_trends: DataFrame) -> DataFrame:
    """Classify each trend as up, down or flat by its weekly slope, and format both slopes."""

    def format_slope(slope: str) -> str:
        sign = f"CASE WHEN {slope} > 0 THEN '+' WHEN {slope} < 0 THEN '-' ELSE '' END"
        return f"coalesce({sign} || {text.format_fixed(f'abs({slope})', 3)}, 'n/a')"

    direction = f"""
        CASE WHEN slope_7d > {FLAT_SLOPE_THRESHOLD} THEN 'up'
             WHEN slope_7d < -{FLAT_SLOPE_THRESHOLD} THEN 'down'
             ELSE 'flat' END"""
    return user_trends.select(
        "user_id",
        "metric",
        *named(
            direction=direction,
            slope_7d_text=format_slope("slope_7d"),
            slope_30d_text=format_slope("slope_30d"),
        ),
    )
