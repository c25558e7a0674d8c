"""Read and deduplicate hourly and daily device reports. Later reports supersede earlier ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.functions import named
from vitalframe.operators.joins import MAX_HOT_KEYS, ROWS_PER_SHARD
from vitalframe.operators.sizing import spread
from vitalframe.schemas import USER_DAY_KEY, USER_HOUR_KEY
from vitalframe.sources.tables import read_table
from vitalframe.tiers.rollups import with_sleep_hours


def get_latest_reports(reports_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate reports, keeping the full row with the highest ``report_id`` for each key.

    Uses an aggregation instead of a ranking window so that keys with very many reports are
    partially aggregated before the shuffle.
    """
    value_cols = [name for name in reports_df.columns if name not in key_cols]
    latest_exprs = {name: f"max_by({name}, report_id)" for name in value_cols}
    return reports_df.groupBy(*key_cols).agg(*named(**latest_exprs))


def repartition_reports_by_user(
    reports_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Repartition once for all per-user steps, preserving the result of ``get_latest_reports``.

    Only hot keys (users with very many reports, at most ``MAX_HOT_KEYS``) are deduplicated first.
    Other users have about one report per period, so partial aggregation would only widen the rows.
    """
    row_count = reports_df.count()
    is_hot_key = f"count > {max(ROWS_PER_SHARD, row_count // MAX_HOT_KEYS)}"
    hot_keys_df = F.broadcast(
        reports_df.groupBy("user_id").count().filter(is_hot_key).select("user_id")
    )
    deduped_hot_df = get_latest_reports(
        reports_df.join(hot_keys_df, "user_id", "left_semi"), key_cols
    )
    non_hot_df = reports_df.join(hot_keys_df, "user_id", "left_anti")
    return spread(non_hot_df.unionByName(deduped_hot_df), row_count, "user_id")


def get_latest_hourly_reports(reports_df: DataFrame) -> DataFrame:
    """Return the latest report for each user and hour."""
    return get_latest_reports(reports_df, USER_HOUR_KEY)


def get_latest_daily_reports(reports_df: DataFrame) -> DataFrame:
    """Return the latest report for each user and day, with ``sleep_hrs`` added."""
    return with_sleep_hours(get_latest_reports(reports_df, USER_DAY_KEY))


def read_hourly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``hourly_feed`` table, keeping the latest report for each user and hour."""
    return get_latest_hourly_reports(read_table(spark, data_dir, "hourly_feed"))


def read_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``daily_feed`` table, keeping the latest report for each user and day."""
    return get_latest_daily_reports(read_table(spark, data_dir, "daily_feed"))
