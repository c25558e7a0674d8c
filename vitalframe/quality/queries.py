"""Data quality reports and repair jobs for the readings in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from vitalframe.quality import checks, repairs
from vitalframe.sources.datasets import store
from vitalframe.sources.folders import create_work_folder
from vitalframe.sources.tables import read_table


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's incomplete, out-of-range, duplicate, late and early readings."""
    return checks.count_faults_per_user(read_table(spark, data_dir, "readings"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values imputed or modified by each cleaning stage, per user, day and sensor."""
    return checks.audit_cleaning(read_table(spark, data_dir, "readings"))


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing heart rate or SpO2 values that are too long for gap filling."""
    return checks.find_dropouts(read_table(spark, data_dir, "readings"))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one reading per user and timestamp, with a copy count and conflict flag."""
    deduplicated_df = repairs.deduplicate_readings(
        read_table(spark, data_dir, "readings")
    )
    return store(deduplicated_df, f"{create_work_folder(spark, 'dedupe')}/readings")


def resample_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each user's readings to a regular one-minute grid."""
    return repairs.resample_to_minutes(read_table(spark, data_dir, "readings"))


def cadence_adjusted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily wear time and sleep, adjusted for each device's sampling interval."""
    return repairs.compute_daily_wear(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "wearers"),
        read_table(spark, data_dir, "device_models"),
    )
