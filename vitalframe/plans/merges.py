"""Merge late-arriving and corrected reports into stored results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitalframe.functions import named
from vitalframe.operators.changes import compare
from vitalframe.schemas import (
    ALERT_KEY,
    ALERTS_SCHEMA,
    DAILY_REPORTS_SCHEMA,
    HOURLY_BASELINES_SCHEMA,
    HOURLY_REPORTS_SCHEMA,
    STRING,
    USER_DAY_KEY,
    USER_HOUR_KEY,
    enforce_schema,
    build_schema,
    without,
)
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.batch_tables import AppendTable, UpsertTable, make_key_filter
from vitalframe.sources.datasets import Dataset
from vitalframe.tiers.baselines import with_baselines
from vitalframe.tiers.feeds import get_latest_hourly_reports, get_latest_reports

_ALERT_VALUES_SCHEMA = without(ALERTS_SCHEMA, *ALERT_KEY)
_ALERT_CHANGES_SCHEMA = build_schema(
    [ALERTS_SCHEMA[name] for name in ALERT_KEY],
    change=STRING,
    old=_ALERT_VALUES_SCHEMA,
    new=_ALERT_VALUES_SCHEMA,
)
_ALERT_STATUS_EXPR = """
    CASE change WHEN 'inserted' THEN 'raised'
                WHEN 'deleted' THEN 'withdrawn'
                WHEN 'updated' THEN 'changed'
                ELSE change END
"""


class ReportStore:
    """The latest report for each user and period, updated incrementally with each load."""

    def __init__(self, table: UpsertTable) -> None:
        self.table = table

    @classmethod
    def daily(cls, spark: SparkSession, folder: str) -> "ReportStore":
        """Return the daily report store under ``folder``."""
        return cls(
            UpsertTable(
                spark, f"{folder}/daily_reports", DAILY_REPORTS_SCHEMA, USER_DAY_KEY
            )
        )

    @classmethod
    def hourly(cls, spark: SparkSession, folder: str) -> "ReportStore":
        """Return the hourly report store under ``folder``."""
        return cls(
            UpsertTable(
                spark, f"{folder}/hourly_reports", HOURLY_REPORTS_SCHEMA, USER_HOUR_KEY
            )
        )

    def merge(self, reports: DataFrame, load_id: int) -> None:
        """Upsert reports that are new or have a higher ``report_id``, and ignore the rest."""
        key_cols = self.table.key
        reports = enforce_schema(reports, self.table.schema, "reports")
        existing_df = self.table.read(make_key_filter(reports, *USER_DAY_KEY))
        existing_ids = existing_df.selectExpr(*key_cols, "report_id AS held")
        incoming_df = get_latest_reports(reports, key_cols).join(
            existing_ids, key_cols, "left"
        )
        self.table.upsert(
            load_id, incoming_df.filter("held IS NULL OR report_id > held")
        )

    def read(self) -> DataFrame:
        """Return the current reports, with each report's load ID as ``stored_in_load``."""
        return self.table.read(with_batch=True).withColumnRenamed(
            "batch", "stored_in_load"
        )


class AlertStore:
    """The active alerts and a change log of each refresh."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = UpsertTable(spark, f"{folder}/alerts", ALERTS_SCHEMA, ALERT_KEY)
        self._record = AppendTable(spark, f"{folder}/refreshes", _ALERT_CHANGES_SCHEMA)

    def refresh(self, alerts: DataFrame, refresh_id: int) -> None:
        """Apply inserts, updates and deletes so that the store matches ``alerts``.

        The change log is written first, so a failure between the two writes loses no notifications.
        """
        self._record.append(refresh_id, compare(self.table.read(), alerts, ALERT_KEY))
        self.table.apply_changes(refresh_id, self._record.read([refresh_id]))

    def outcome(self, refresh_id: int) -> DataFrame:
        """Return each alert's status for a refresh: raised, changed, withdrawn or unchanged."""
        return self._record.read([refresh_id]).select(
            *ALERT_KEY,
            *named(
                status=_ALERT_STATUS_EXPR,
                old_severity="old.severity",
                old_value="old.value",
                new_severity="new.severity",
                new_value="new.value",
            ),
        )

    def notifications(self, refresh_id: int) -> DataFrame:
        """Return the alerts to notify users about after a refresh, excluding unchanged ones."""
        return self.outcome(refresh_id).filter("status <> 'unchanged'")


class BaselineStore:
    """The hourly baselines of a report feed, partitioned by date."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.dataset = Dataset(spark, f"{folder}/baselines", HOURLY_BASELINES_SCHEMA)
        self.settings = settings

    def rebuild(self, reports: DataFrame) -> None:
        """Recompute the baselines and overwrite all date partitions."""
        baselines = self._baselines(reports)
        self.dataset.write(baselines.hint("rebalance", "local_date"), ["local_date"])

    def backfill(self, reports: DataFrame, start_date: date, end_date: date) -> None:
        """Overwrite only the partitions from ``start_date`` to ``end_date``, inclusive.

        Later reports are not read. All earlier ones are, because a row-based window frame can
        span a gap of any length.
        """
        if start_date > end_date:
            raise ValueError(
                f"the first date {start_date} lies after the last date {end_date}"
            )
        history = self._baselines(
            reports.filter(f"local_date <= DATE '{end_date.isoformat()}'")
        )
        baselines = history.filter(f"local_date >= DATE '{start_date.isoformat()}'")
        self.dataset.replace_partitions(
            baselines.hint("rebalance", "local_date"), ["local_date"]
        )

    def _baselines(self, reports: DataFrame) -> DataFrame:
        latest_reports = get_latest_hourly_reports(
            enforce_schema(reports, HOURLY_REPORTS_SCHEMA, "hourly reports")
        )
        return with_baselines(latest_reports, self.settings)
