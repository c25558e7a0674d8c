"""Read API and dashboard queries over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from vitalframe.alerts.messages import with_messages
from vitalframe.figures import Figures
from vitalframe.schemas import ALERT_FIELDS
from vitalframe.serving import dashboard, requests, users
from vitalframe.sources.datasets import store
from vitalframe.sources.folders import create_work_folder
from vitalframe.sources.tables import read_table
from vitalframe.tiers.cleaning import clean
from vitalframe.tiers.feeds import read_daily_feed
from vitalframe.tiers.rollups import daily_tier, build_hourly_tier


def _read_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.get_known_users(read_table(spark, data_dir, "daily_feed"))


def list_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users with daily data, numbered in sorted order."""
    return users.build_user_list(read_table(spark, data_dir, "daily_feed"))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest day, with their heart-rate baseline and weekly averages."""
    return Figures.from_feeds(spark, data_dir).summaries()


def readings_to_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user summaries from the raw readings of minute-level devices."""
    return users.summaries(
        daily_tier(build_hourly_tier(clean(read_table(spark, data_dir, "readings"))))
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's summary with all their alerts nested in priority order."""
    figures = Figures.from_feeds(spark, data_dir).condensed()
    return users.profiles(figures.summaries(), figures.alerts())


def recent_days(
    spark: SparkSession, data_dir: str, days: int = users.DEFAULT_RECENT_DAYS
) -> DataFrame:
    """Return each user's metrics for their most recent days."""
    return users.get_recent_days(read_daily_feed(spark, data_dir), days)


def metric_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's weekly and monthly slopes for heart rate, steps, sleep and SpO2."""
    return users.trends(read_daily_feed(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status: unknown endpoint, limit out of range, unknown user or OK."""
    api_requests = read_table(spark, data_dir, "api_requests")
    return requests.check_requests(api_requests, _read_known_users(spark, data_dir))


def answer_alert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of alerts for each valid ``alerts`` request."""
    return requests.build_alert_responses(
        read_table(spark, data_dir, "api_requests"),
        Figures.from_feeds(spark, data_dir).alerts(),
        _read_known_users(spark, data_dir),
    )


def answer_users_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted user list once and serve all ``users`` requests from it."""
    user_list = store(
        list_users(spark, data_dir), f"{create_work_folder(spark, 'requests')}/users"
    )
    return requests.build_user_list_responses(
        read_table(spark, data_dir, "api_requests"), user_list
    )


def answer_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user summaries once and serve all ``summary`` requests from them."""
    summaries = store(
        user_summary(spark, data_dir),
        f"{create_work_folder(spark, 'requests')}/summaries",
    )
    return requests.build_summary_responses(
        read_table(spark, data_dir, "api_requests"), summaries
    )


def answer_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's latest daily metrics for each valid ``daily`` request."""
    api_requests = read_table(spark, data_dir, "api_requests")
    return requests.build_daily_responses(
        api_requests, read_daily_feed(spark, data_dir)
    )


def answer_profile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary and all alerts with messages for each valid ``profile`` request."""
    figures = Figures.from_feeds(spark, data_dir).condensed()
    fields = (*ALERT_FIELDS.names, "message")
    profiles = users.profiles(
        figures.summaries(), with_messages(figures.alerts()), alert_fields=fields
    )
    return requests.build_view_responses(
        read_table(spark, data_dir, "api_requests"), "profile", profiles
    )


def answer_trend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slopes of the four metrics for each valid ``trend`` request."""
    api_requests = read_table(spark, data_dir, "api_requests")
    return requests.build_view_responses(
        api_requests, "trend", metric_trends(spark, data_dir)
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's four KPI cards."""
    return dashboard.build_summary_cards(user_summary(spark, data_dir))


def dashboard_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's scaled two-week series of heart rate, steps and sleep."""
    return dashboard.build_chart_series(read_daily_feed(spark, data_dir))


def dashboard_daily_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most recent days, formatted for display."""
    return dashboard.build_daily_log(read_daily_feed(spark, data_dir))


def dashboard_alert_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's twelve highest-priority alerts with captions."""
    alerts = Figures.from_feeds(spark, data_dir).alerts()
    return dashboard.build_alert_list(alerts, _read_known_users(spark, data_dir))


def dashboard_trend_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's trend directions (up, down or flat) with formatted slopes."""
    return dashboard.classify_trends(metric_trends(spark, data_dir))
