"""Alert queries over the hourly and daily feeds in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from vitalframe.alerts import history
from vitalframe.alerts.listing import count_by_filter, get_first_page
from vitalframe.alerts.messages import MESSAGE_FIELDS, with_messages
from vitalframe.alerts.rules import daily_alerts, hourly_alerts
from vitalframe.figures import Figures
from vitalframe.schemas import ALERT_KEY
from vitalframe.tiers.baselines import with_baselines
from vitalframe.tiers.days import with_moving_averages
from vitalframe.tiers.feeds import read_daily_feed, read_hourly_feed

_COMMON_COLUMNS = ("user_id", "type", "severity", "local_date")


def _query_daily_alerts(
    spark: SparkSession, data_dir: str, alert_type: str, *metric_columns: str
) -> DataFrame:
    alerts = daily_alerts(read_daily_feed(spark, data_dir), types=[alert_type])
    return alerts.select(*_COMMON_COLUMNS, *metric_columns)


def alert_hr_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which heart rate is high or deviates from the user's baseline."""
    alerts = hourly_alerts(with_baselines(read_hourly_feed(spark, data_dir)))
    return alerts.select(*_COMMON_COLUMNS, "local_hour", "value", "hr_z")


def alert_low_spo2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a user's minimum blood oxygen is below the threshold."""
    return _query_daily_alerts(spark, data_dir, "low_spo2", "value")


def alert_low_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest days with a low weekly moving average of steps."""
    return _query_daily_alerts(spark, data_dir, "low_activity", "value")


def alert_sleep_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest days with a low moving average of sleep, and the current trend."""
    return _query_daily_alerts(
        spark, data_dir, "sleep_reduction", "value", "trend_slope"
    )


def alert_rising_resting_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose daily mean heart rate is rising by at least 1 bpm per day."""
    return _query_daily_alerts(spark, data_dir, "rhr_rising_trend", "trend_slope")


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notification message of every alert, along with its formatted fields."""
    alerts = with_messages(Figures.from_feeds(spark, data_dir).alerts())
    return alerts.select(*ALERT_KEY, *MESSAGE_FIELDS, "message")


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts overall and for every combination of user, type and severity filters."""
    return count_by_filter(Figures.from_feeds(spark, data_dir).alerts())


def alerts_page(spark: SparkSession, data_dir: str, **request: int | str) -> DataFrame:
    """Return the first page of alerts. ``request`` holds the page limit and filters."""
    return get_first_page(Figures.from_feeds(spark, data_dir).alerts(), **request).drop(
        "message"
    )


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge heart-rate alerts in consecutive hours to avoid duplicate notifications for an event."""
    return history.merge_spikes(alert_hr_spike(spark, data_dir))


def replay_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every past day on which the rising heart-rate rule would have fired."""
    return history.replay_rising_hr(read_daily_feed(spark, data_dir))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the periods and users each rule would flag at each candidate threshold."""
    metrics = Figures.from_feeds(spark, data_dir)
    hourly = history.backtest(metrics.hourly, history.HOURLY_SWEEPS)
    daily = history.backtest(with_moving_averages(metrics.daily), history.DAILY_SWEEPS)
    return hourly.unionByName(daily)
