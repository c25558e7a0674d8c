"""The hourly and daily DataFrames used to build alerts and summaries."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.alerts.rules import build_all_alerts, build_spike_rule
from vitalframe.functions import named_exprs
from vitalframe.schemas import USER_DAY_KEY, USER_HOUR_KEY
from vitalframe.serving.users import UnknownUserError, get_known_users, summaries
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.folders import materialize
from vitalframe.sources.tables import read_table, split_by_arrival
from vitalframe.tiers.baselines import (
    HOURLY_WINDOW_SPEC,
    get_closing_baselines,
    with_baselines,
)
from vitalframe.tiers.feeds import (
    get_latest_daily_reports,
    get_latest_hourly_reports,
    repartition_reports_by_user,
)


@dataclass(frozen=True)
class Figures:
    """Hourly rows with baselines and daily rows with sleep hours, loaded from tiers or feeds."""

    hourly: DataFrame
    daily: DataFrame
    settings: Settings = DEFAULTS

    @classmethod
    def from_feeds(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        received_before: date | None = None,
        whole_rows: bool = False,
    ) -> "Figures":
        """Load the hourly and daily feeds, optionally as of the start of ``received_before``.

        Set ``whole_rows`` for jobs that read every column; it saves a shuffle at the cost of a count.
        """

        def read_reports(table_name: str, key_cols: tuple[str, ...]) -> DataFrame:
            reports_df = read_table(spark, data_dir, table_name)
            reports_df = (
                split_by_arrival(reports_df, [received_before])[0]
                if received_before
                else reports_df
            )
            return (
                repartition_reports_by_user(reports_df, key_cols)
                if whole_rows
                else reports_df
            )

        hourly_df = with_baselines(
            get_latest_hourly_reports(read_reports("hourly_feed", USER_HOUR_KEY)),
            settings,
        )
        return cls(
            hourly_df,
            get_latest_daily_reports(read_reports("daily_feed", USER_DAY_KEY)),
            settings,
        )

    def of_user(self, user_id: str | None) -> "Figures":
        """Filter to one known user, or keep all users if ``user_id`` is None or empty.

        The predicate is pushed down to the scans through every per-user window and aggregation.
        """
        if not user_id:
            return self
        user_filter = F.col("user_id") == user_id
        if self.daily.filter(user_filter).isEmpty():
            raise UnknownUserError(f"no daily data for user {user_id!r}")
        return replace(
            self,
            hourly=self.hourly.filter(user_filter),
            daily=self.daily.filter(user_filter),
        )

    def condensed(self) -> "Figures":
        """Prune the hourly rows so a job can build both alerts and summaries in a single pass.

        Checkpoints only the hours that either output needs: spikes, and candidates for each day's
        closing baseline. This is a no-op for stored tiers, whose daily rows include the baseline.
        """
        if "hr_baseline" in self.daily.columns:
            return self
        next_date_expr = f"lead(IF(hr_baseline IS NULL, NULL, local_date)) OVER ({HOURLY_WINDOW_SPEC})"
        pruned_df = (
            self.hourly.withColumns(
                named_exprs(closes=f"{next_date_expr} IS DISTINCT FROM local_date")
            )
            .filter(
                f"closes AND hr_baseline IS NOT NULL OR {build_spike_rule(self.settings).fires}"
            )
            .selectExpr(*USER_HOUR_KEY, "max_hr", "hr_z", "hr_baseline")
        )
        return replace(self, hourly=materialize(pruned_df))

    def alerts(self) -> DataFrame:
        """Return the alerts from all five rules, in no particular order."""
        return build_all_alerts(self.hourly, self.daily, self.settings)

    def summaries(self) -> DataFrame:
        """Return one summary per user, using hourly baselines if the daily rows have none."""
        if "hr_baseline" in self.daily.columns:
            return summaries(self.daily)
        return summaries(self.daily, get_closing_baselines(self.hourly))

    def users(self) -> DataFrame:
        """Return the users known to the serving layer, i.e. those with daily rows."""
        return get_known_users(self.daily)
