"""Streaming jobs that consume hourly and daily reports, including corrections to earlier ones."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from vitalframe.alerts.rules import (
    TREND_TYPES,
    build_alerts_from_averages,
    moving_average_conditions,
    hourly_alerts,
)
from vitalframe.functions import named_exprs
from vitalframe.operators.changes import compare
from vitalframe.plans.day_index import DayIndex
from vitalframe.plans.merges import ReportStore
from vitalframe.schemas import (
    ALERT_KEY,
    ALERTS_SCHEMA,
    DAILY_REPORTS_SCHEMA,
    DAYS_SCHEMA,
    DOUBLE,
    HOURLY_REPORTS_SCHEMA,
    SUMMARIES_SCHEMA,
    USER_DAY_KEY,
    build_schema,
    without,
)
from vitalframe.serving.users import build_snapshots
from vitalframe.sources.batch_tables import UpsertTable, ScanFilter, make_key_filter
from vitalframe.sources.folders import materialize
from vitalframe.sources.tails import IS_FINALIZED, RetainedHistory
from vitalframe.streaming.live import TableStreamingJob
from vitalframe.tiers.baselines import with_baselines
from vitalframe.tiers.days import LATEST_FIRST_WINDOW_SPEC, with_moving_averages
from vitalframe.tiers.feeds import get_latest_daily_reports, get_latest_hourly_reports
from vitalframe.tiers.rollups import roll_up_to_daily


class LiveDailyRollup(TableStreamingJob):
    """Maintains daily aggregates of hourly reports.

    Each day is stored with its current reports (at most 24) and recomputed from them, so a
    superseded report no longer affects any aggregate, including minimums and maximums.
    """

    input_table = "hourly_feed"
    _REPORT = without(HOURLY_REPORTS_SCHEMA, *USER_DAY_KEY)

    @cached_property
    def table(self) -> UpsertTable:
        """The daily aggregates table."""
        schema = build_schema(DAYS_SCHEMA, reports=ArrayType(self._REPORT))
        return UpsertTable(self.spark, f"{self.folder}/days", schema, USER_DAY_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the rollup for the days affected by the batch."""
        existing_df = self.table.read(make_key_filter(batch_df, *USER_DAY_KEY))
        existing_reports_df = existing_df.selectExpr(*USER_DAY_KEY, "inline(reports)")
        hourly_df = get_latest_hourly_reports(
            batch_df.selectExpr(*existing_reports_df.columns).unionByName(
                existing_reports_df
            )
        )
        self.table.upsert(
            batch_id,
            roll_up_to_daily(hourly_df, reports=_collect_reports_expr(self._REPORT)),
        )

    def result(self) -> DataFrame:
        """Return the six measures and hours of sleep per user and day."""
        return self.table.read().drop("reports")


class LiveSummaries(TableStreamingJob):
    """Maintains each user's snapshot.

    A snapshot is stored with the latest reports it was built from. Days are never deleted, so a
    day that has aged out of that window is never needed again.
    """

    input_table = "daily_feed"
    _REPORT = without(DAILY_REPORTS_SCHEMA, "user_id")

    @cached_property
    def table(self) -> UpsertTable:
        """The user snapshots table."""
        schema = build_schema(
            without(SUMMARIES_SCHEMA, "hr_baseline"), reports=ArrayType(self._REPORT)
        )
        return UpsertTable(self.spark, f"{self.folder}/summaries", schema, ["user_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Rebuild the snapshots of the users in the batch."""
        existing_reports_df = self.table.read(
            make_key_filter(batch_df, "user_id")
        ).selectExpr("user_id", "inline(reports)")
        daily_df = get_latest_daily_reports(
            batch_df.selectExpr(*existing_reports_df.columns).unionByName(
                existing_reports_df
            )
        )
        self.table.upsert(
            batch_id,
            build_snapshots(daily_df, reports=_collect_reports_expr(self._REPORT)),
        )

    def result(self) -> DataFrame:
        """Return each user's latest day and weekly averages."""
        return self.table.read().drop("reports")


class _StreamingAlertJob(TableStreamingJob):
    """Base class for jobs that re-evaluate the alerts a batch may affect and store the changes."""

    @cached_property
    def table(self) -> UpsertTable:
        """The active alerts table."""
        return UpsertTable(
            self.spark, f"{self.folder}/alerts", ALERTS_SCHEMA, ALERT_KEY
        )

    def _replace(
        self, scan_filter: ScanFilter, active_alerts_df: DataFrame, batch_id: int
    ) -> None:
        self.table.apply_changes(
            batch_id, compare(self.table.read(scan_filter), active_alerts_df, ALERT_KEY)
        )


class LiveSpikeAlerts(_StreamingAlertJob):
    """Maintains heart-rate spike alerts. A late report changes the baselines of later hours."""

    input_table = "hourly_feed"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Raise, update and retract alerts for the days whose baselines the batch affects."""
        report_store = ReportStore.hourly(self.spark, self.folder)
        report_store.merge(batch_df, batch_id)
        day_index = DayIndex(
            self.spark, f"{self.folder}/days", self.settings.baseline_rows - 1
        )
        days_df = day_index.days_around(
            report_store.table.written_by(batch_id), batch_id
        )
        hourly_df = with_baselines(
            report_store.table.read(make_key_filter(days_df, *USER_DAY_KEY)),
            self.settings,
        )
        affected_days_df = days_df.filter("affected")
        active_alerts_df = hourly_alerts(hourly_df, self.settings).join(
            affected_days_df, list(USER_DAY_KEY), "left_semi"
        )
        self._replace(
            make_key_filter(affected_days_df, *USER_DAY_KEY), active_alerts_df, batch_id
        )

    def result(self) -> DataFrame:
        """Return the active spike alerts."""
        return self.table.read().drop("trend_slope")


class LiveTrendAlerts(_StreamingAlertJob):
    """Maintains low-activity, short-sleep and rising-heart-rate alerts, which newer days supersede.

    A correction can reactivate the alert for a day of any age. Each user's retained history
    therefore includes the latest finalized days matching each rule, with their ``final`` averages.
    Only a correction to an old day requires reading the full history.
    """

    input_table = "daily_feed"
    _AVERAGES = build_schema(steps_average=DOUBLE, sleep_average=DOUBLE)

    @cached_property
    def _tails(self) -> RetainedHistory:
        day_schema = build_schema(
            without(DAILY_REPORTS_SCHEMA, "user_id"), final=self._AVERAGES
        )
        return RetainedHistory(self.spark, f"{self.folder}/tails", day_schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Raise, update and retract alerts for the users whose reports the batch changes."""
        report_store = ReportStore.daily(self.spark, self.folder)
        report_store.merge(batch_df, batch_id)
        changed_df = report_store.table.written_by(batch_id)
        history_df = self._tails.around(changed_df, report_store.table)
        daily_df = get_latest_daily_reports(
            history_df.unionByName(changed_df, allowMissingColumns=True)
        )
        avg_exprs = {
            name: f"IF(final IS NULL, {name}, final.{name})"
            for name in self._AVERAGES.names
        }
        daily_df = with_moving_averages(daily_df, self.settings).withColumns(
            named_exprs(**avg_exprs)
        )
        retained_df = materialize(self._still_telling(daily_df))
        active_alerts_df = build_alerts_from_averages(
            retained_df, self.settings, TREND_TYPES
        )
        self._replace(
            make_key_filter(changed_df, "user_id"), active_alerts_df, batch_id
        )
        self._tails.replace(batch_id, retained_df)

    def result(self) -> DataFrame:
        """Return the active trend alerts."""
        return self.table.read().drop("local_hour", "hr_z")

    def _still_telling(self, daily_df: DataFrame) -> DataFrame:
        """Retain open days, enough lookback for any window, and the latest finalized rule matches."""
        settings, (is_low_activity, is_short_sleep) = (
            self.settings,
            moving_average_conditions(self.settings),
        )
        window_sizes = (
            settings.activity_rows,
            settings.sleep_rows,
            settings.sleep_trend_rows,
            settings.rising_hr_rows,
        )
        running_window = f"OVER ({LATEST_FIRST_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
        retention_limits = {
            "true": max(window_sizes),
            is_low_activity: settings.activity_alerts,
            is_short_sleep: settings.sleep_alerts,
        }
        should_retain = " OR ".join(
            f"{condition} AND count_if(settled AND {condition}) {running_window} <= {limit}"
            for condition, limit in retention_limits.items()
        )
        final_averages_expr = (
            f"IF(settled, struct({', '.join(self._AVERAGES.names)}), NULL)"
        )
        flagged_df = daily_df.withColumns(named_exprs(settled=IS_FINALIZED))
        return flagged_df.withColumns(
            named_exprs(telling=should_retain, final=final_averages_expr)
        ).filter("telling")


def _collect_reports_expr(report_schema: StructType) -> str:
    return f"collect_list(struct({', '.join(report_schema.names)}))"
