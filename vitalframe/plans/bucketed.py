"""Hourly and daily tiers bucketed by user, so views can be served without a shuffle."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vitalframe.figures import Figures
from vitalframe.schemas import (
    DAILY_TIER_SCHEMA,
    HOURLY_TIER_SCHEMA,
    INT,
    STRING,
    USER_DAY_KEY,
    build_schema,
)
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.batch_tables import AppendTable
from vitalframe.sources.bucketed import BucketedTable
from vitalframe.sources.folders import Folder
from vitalframe.tiers.baselines import get_closing_baselines


class BucketedTiers:
    """Versioned releases of both tiers under ``folder``, for example in the session's warehouse.

    Each release is written alongside earlier ones and becomes visible once it is committed to the
    release log with its bucket count. Readers therefore always see a consistent pair of tiers,
    interrupted writes are safe, and the bucket count can grow with the data. Earlier releases can
    be expired.

    A user has at most one hourly row per hour, so even a shared account cannot skew a bucket.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._root = Folder(spark, folder)
        self._list = AppendTable(
            *self._root.child("releases"), build_schema(name=STRING, buckets=INT)
        )

    def publish(self, figures: Figures, buckets: int | None = None) -> None:
        """Write a new release. ``buckets`` defaults to the session's shuffle partition count.

        If the daily tier has no closing baselines, they are derived from the hourly tier.
        """
        spark = self._root.spark
        release_name = uuid.uuid4().hex
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        hourly, daily = self._tables(release_name, buckets)
        hourly.write(figures.hourly)
        daily_df = figures.daily
        if "hr_baseline" not in daily_df.columns:
            daily_df = daily_df.join(
                get_closing_baselines(hourly.read()), list(USER_DAY_KEY), "left"
            )
        daily.write(daily_df)
        log_entry = spark.range(1).select(
            F.lit(release_name).alias("name"), F.lit(buckets).alias("buckets")
        )
        self._list.append((self._list.last_batch() or 0) + 1, log_entry)

    def figures(self, settings: Settings = DEFAULTS) -> Figures:
        """Read the latest committed release."""
        if (latest_batch := self._list.last_batch()) is None:
            raise ValueError(f"nothing has been published in {self._root.path}")
        hourly, daily = self._tables(*self._list.read([latest_batch]).first())
        return Figures(hourly.read(), daily.read(), settings)

    def _tables(
        self, release_name: str, buckets: int
    ) -> tuple[BucketedTable, BucketedTable]:
        release_folder = self._root.child(release_name).qualified()
        hourly_sort_cols = ["local_date", "local_hour"]
        return (
            BucketedTable(
                *release_folder.child("hourly"),
                HOURLY_TIER_SCHEMA,
                hourly_sort_cols,
                buckets,
            ),
            BucketedTable(
                *release_folder.child("daily"),
                DAILY_TIER_SCHEMA,
                ["local_date"],
                buckets,
            ),
        )
