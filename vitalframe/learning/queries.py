"""Entry points that train and apply models on the tables in ``data_dir``.

Each model is saved to ``folder``, or to a new work folder if none is given. The train/test
``cutoff`` defaults to a date in spring 2025.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitalframe.learning import anomalies, federated, forecasts, peers, shapes, sleep
from vitalframe.sources.folders import create_work_folder
from vitalframe.sources.tables import read_table
from vitalframe.tiers.feeds import read_daily_feed, read_hourly_feed

LAST_WEEK_START = date(2025, 3, 31)
LAST_TWO_WEEKS_START = date(2025, 3, 24)


def multivariate_anomaly_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute an unsupervised anomaly score across all metrics for each reported hour."""
    folder = folder or create_work_folder(spark, "unusual")
    hourly_df = read_hourly_feed(spark, data_dir)
    labels_df = read_table(spark, data_dir, "hour_labels")
    return anomalies.score_anomalous_hours(hourly_df, labels_df, folder).rows


def anomaly_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_TWO_WEEKS_START,
    folder: str | None = None,
) -> DataFrame:
    """Predict hourly health episode probability from ``cutoff`` on, training on earlier labels."""
    folder = folder or create_work_folder(spark, "episodes")
    hourly_df = read_hourly_feed(spark, data_dir)
    labels_df = read_table(spark, data_dir, "hour_labels")
    return anomalies.classify_hours(hourly_df, labels_df, cutoff, folder).rows


def sequence_anomaly_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute a heart rate sequence anomaly score for each half-hour window with enough data."""
    folder = folder or create_work_folder(spark, "shapes")
    return shapes.score_half_hours(read_table(spark, data_dir, "readings"), folder)


def sleep_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_WEEK_START,
    folder: str | None = None,
) -> DataFrame:
    """Predict sleep probability for readings that are unlabeled or on or after ``cutoff``."""
    folder = folder or create_work_folder(spark, "sleep")
    return sleep.detect_sleep(
        read_table(spark, data_dir, "readings"), cutoff, folder
    ).rows


def forecast_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_WEEK_START,
    folder: str | None = None,
) -> DataFrame:
    """Forecast each user's heart rate, oxygen, steps and sleep for the week starting at ``cutoff``."""
    folder = folder or create_work_folder(spark, "forecasts")
    return forecasts.forecast_week(
        read_daily_feed(spark, data_dir), cutoff, folder
    ).rows


def predict_low_activity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_TWO_WEEKS_START,
    folder: str | None = None,
) -> DataFrame:
    """Predict the risk of low activity in the coming week, per user and day from ``cutoff`` on."""
    folder = folder or create_work_folder(spark, "activity")
    return forecasts.predict_low_activity_risk(
        read_daily_feed(spark, data_dir), cutoff, folder
    ).rows


def wearer_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster users by heart rate, activity and sleep."""
    folder = folder or create_work_folder(spark, "peers")
    return peers.cluster_users(read_daily_feed(spark, data_dir), folder)


def federated_hr_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the global heart rate model and its error after each round of federated averaging."""
    folder = folder or create_work_folder(spark, "shared")
    return federated.train_federated_model(read_hourly_feed(spark, data_dir), folder)
