"""Streaming jobs that consume raw readings."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from vitalframe.functions import clock, named_exprs, exact, named
from vitalframe.functions.values import clamp, severity
from vitalframe.operators.changes import compare
from vitalframe.operators.runs import merge_spans, to_spans
from vitalframe.operators.sizing import spread
from vitalframe.plans.refresh import IncrementalMinuteTier
from vitalframe.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    MEASURES_SCHEMA,
    SAMPLES_SCHEMA,
    STRING,
    USER_DAY_KEY,
    USER_HOUR_KEY,
    TIMESTAMP_NTZ,
    build_schema,
)
from vitalframe.sources.batch_tables import (
    AppendTable,
    CompactingAppendTable,
    UpsertTable,
    make_start_date_filter,
    make_key_filter,
)
from vitalframe.sources.folders import materialize
from vitalframe.streaming.live import TableStreamingJob
from vitalframe.tiers.cleaning import with_calendar_columns

WEAR_GAP_MINUTES = 30


class LiveDeduplication(TableStreamingJob):
    """Stores each distinct reading once, no matter how late a duplicate arrives."""

    input_table = "readings"

    @cached_property
    def table(self) -> CompactingAppendTable:
        """The deduplicated readings table."""
        schema = build_schema(SAMPLES_SCHEMA, local_date=DATE, local_hour=INT)
        return CompactingAppendTable(self.spark, f"{self.folder}/readings", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's readings that are not already stored for their user and hour.

        A single sort groups duplicates, stored rows first, and also yields the table's sort order.
        """
        if self.table.has(batch_id):
            return
        hourly_counts_df = materialize(
            with_calendar_columns(batch_df).groupBy(*USER_HOUR_KEY).count()
        )
        (row_count,) = hourly_counts_df.selectExpr("coalesce(sum(count), 0)").first()
        existing_hours_df = self.table.read(
            make_key_filter(hourly_counts_df, *USER_DAY_KEY, exactly=False)
        ).select(*USER_HOUR_KEY)
        overlapping_hours_df = materialize(
            existing_hours_df.distinct().join(
                hourly_counts_df, list(USER_HOUR_KEY), "left_semi"
            )
        )
        existing_df = self.table.read(
            make_key_filter(overlapping_hours_df, *USER_HOUR_KEY)
        )
        combined_df = batch_df.selectExpr(
            *SAMPLES_SCHEMA.names, "true AS is_new"
        ).union(existing_df.selectExpr(*SAMPLES_SCHEMA.names, "false"))

        partition_cols = ("bucket", "local_date", "user_id", "ts")
        dedup_key = ", ".join(dict.fromkeys([*partition_cols, *SAMPLES_SCHEMA.names]))
        bucketed_df = self.table.with_bucket(combined_df).withColumns(
            named_exprs(local_date="date(ts)")
        )
        flagged_df = spread(
            bucketed_df, row_count, *partition_cols, by_range=True
        ).withColumns(
            named_exprs(
                is_first=f"lag(is_new) OVER (PARTITION BY {dedup_key} ORDER BY is_new) IS NULL"
            )
        )
        self.table.append(
            batch_id,
            with_calendar_columns(flagged_df.filter("is_new AND is_first")),
            gather=False,
        )

    def result(self) -> DataFrame:
        """Return the deduplicated readings, without cleaning."""
        return self.table.read().select(*SAMPLES_SCHEMA.names)


class LiveMinuteTier(TableStreamingJob):
    """Maintains the cleaned minute tier, updating rows when adjacent readings arrive later."""

    input_table = "readings"

    @cached_property
    def tier(self) -> IncrementalMinuteTier:
        """The stored minute tier and its underlying raw readings."""
        return IncrementalMinuteTier(self.spark, self.folder, self.settings)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Clean the hours affected by the batch and their adjacent hours."""
        self.tier.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return one cleaned row per reading."""
        return self.tier.minute.read().select(*SAMPLES_SCHEMA.names)


class LiveHourlyRollup(TableStreamingJob):
    """Maintains hourly aggregates of clamped readings.

    No values are imputed or smoothed, so the aggregates can be merged incrementally.
    """

    input_table = "readings"

    # The aggregate function that merges each stored hourly column with values from new readings.
    _MERGES = {
        "samples": "sum",
        "late_samples": "sum",
        "hr_units": "sum",
        "hr_values": "sum",
        "max_hr": "max",
        "min_spo2": "min",
        "spo2_units": "sum",
        "spo2_values": "sum",
        "total_steps": "sum",
        "sleep_mins": "sum",
    }

    @cached_property
    def table(self) -> UpsertTable:
        """Partial aggregates per user and hour, from which the final measures are derived."""
        double_cols = ("hr_units", "max_hr", "min_spo2", "spo2_units")
        agg_types = {
            name: DOUBLE if name in double_cols else LONG for name in self._MERGES
        }
        schema = build_schema(
            user_id=STRING, local_date=DATE, local_hour=INT, **agg_types
        )
        return UpsertTable(self.spark, f"{self.folder}/hours", schema, USER_HOUR_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch into the aggregates of the affected hours."""
        heart_rate = clamp("heart_rate", self.settings.heart_rate_range)
        spo2 = clamp("spo2", self.settings.spo2_range)
        steps = clamp("steps", self.settings.steps_range)
        partials_df = with_calendar_columns(batch_df).select(
            *USER_HOUR_KEY,
            *named(
                samples="1L",
                late_samples=f"CAST({clock.LATE_ARRIVAL} AS BIGINT)",
                hr_units=exact.units(heart_rate, self.settings.sensor_places),
                hr_values="CAST(heart_rate IS NOT NULL AS BIGINT)",
                max_hr=heart_rate,
                min_spo2=spo2,
                spo2_units=exact.units(spo2, self.settings.sensor_places),
                spo2_values="CAST(spo2 IS NOT NULL AS BIGINT)",
                total_steps=f"coalesce(CAST({steps} AS BIGINT), 0)",
                sleep_mins="coalesce(is_sleep, 0L)",
            ),
        )
        agg_exprs = {
            name: f"{agg_func}({name})" for name, agg_func in self._MERGES.items()
        }
        self.table.upsert(
            batch_id, _merge_aggregates(partials_df, self.table, **agg_exprs)
        )

    def result(self) -> DataFrame:
        """Return the sample count, late sample count and six measures per user and hour."""
        scale = f"1e{self.settings.sensor_places}"
        avg_exprs = named_exprs(
            avg_hr=f"bround(try_divide(hr_units, hr_values * {scale}), 1)",
            avg_spo2=f"bround(try_divide(spo2_units, spo2_values * {scale}), 2)",
        )
        hourly_df = self.table.read().withColumns(avg_exprs)
        return hourly_df.selectExpr(
            *USER_HOUR_KEY, "samples", "late_samples", *MEASURES_SCHEMA.names
        )


class LiveOxygenAlerts(TableStreamingJob):
    """Raises an alert on a user's first low-oxygen reading each day, escalating it if critical."""

    input_table = "readings"

    @cached_property
    def table(self) -> UpsertTable:
        """The low-oxygen alerts table."""
        schema = build_schema(
            user_id=STRING,
            local_date=DATE,
            value=DOUBLE,
            first_low_ts=TIMESTAMP_NTZ,
            first_critical_ts=TIMESTAMP_NTZ,
            event=STRING,
        )
        return UpsertTable(self.spark, f"{self.folder}/alerts", schema, USER_DAY_KEY)

    @cached_property
    def notifications(self) -> AppendTable:
        """One ``raised`` event per alert, plus an ``escalated`` event if it later turns critical."""
        schema = build_schema(
            user_id=STRING, local_date=DATE, event=STRING, severity=STRING, value=DOUBLE
        )
        return AppendTable(self.spark, f"{self.folder}/notifications", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's low readings into the alerts and append any new notifications."""
        low_readings_df = (
            with_calendar_columns(batch_df)
            .withColumns(named_exprs(value=clamp("spo2", self.settings.spo2_range)))
            .filter(f"value < {self.settings.low_spo2}")
            .selectExpr(
                *USER_DAY_KEY,
                "value",
                "ts AS first_low_ts",
                f"IF(value < {self.settings.critical_spo2}, ts, NULL) AS first_critical_ts",
            )
        )
        event_expr = """
            CASE WHEN count_if(stored) = 0 THEN 'raised'
                 WHEN count(first_critical_ts) FILTER (WHERE stored) = 0
                  AND count(first_critical_ts) > 0 THEN 'escalated' END"""
        merged_df = _merge_aggregates(
            low_readings_df,
            self.table,
            value="min(value)",
            first_low_ts="min(first_low_ts)",
            first_critical_ts="min(first_critical_ts)",
            event=event_expr,
        )
        self.table.upsert(batch_id, merged_df)
        events_df = self.table.written_by(batch_id).filter("event IS NOT NULL")
        self.notifications.append(batch_id, self._graded(events_df))

    def result(self) -> DataFrame:
        """Return the minimum SpO2 and the first low and critical timestamps per user and day."""
        return self._graded(self.table.read()).selectExpr(
            "user_id",
            "'low_spo2' AS type",
            "severity",
            "local_date",
            "value",
            "first_low_ts",
            "first_critical_ts",
        )

    @staticmethod
    def _graded(alerts_df: DataFrame) -> DataFrame:
        return alerts_df.withColumns(
            named_exprs(severity=severity("first_critical_ts IS NOT NULL"))
        )


class LiveWearSessions(TableStreamingJob):
    """Tracks each user's device wear sessions. A late reading can merge two stored sessions."""

    input_table = "readings"

    @cached_property
    def table(self) -> UpsertTable:
        """The sessions table, where ``local_date`` is the session's end date."""
        schema = build_schema(
            user_id=STRING,
            start_ts=TIMESTAMP_NTZ,
            end_ts=TIMESTAMP_NTZ,
            samples=LONG,
            local_date=DATE,
        )
        return UpsertTable(
            self.spark, f"{self.folder}/sessions", schema, [*USER_DAY_KEY, "start_ts"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch into its users' sessions, deleting any session merged into another.

        The scan skips sessions whose end date is too early for them to merge with the batch.
        """
        (start_date,) = batch_df.selectExpr(
            f"date(min(ts) - INTERVAL {WEAR_GAP_MINUTES} MINUTES)"
        ).first()
        existing_df = self.table.read(
            make_start_date_filter(start_date or date.max),
            make_key_filter(batch_df, "user_id"),
        )
        spans_df = to_spans(batch_df, ["user_id"], WEAR_GAP_MINUTES).unionByName(
            existing_df.drop("local_date")
        )
        sessions_df = merge_spans(spans_df, ["user_id"], WEAR_GAP_MINUTES)
        dated_sessions_df = sessions_df.withColumns(
            named_exprs(local_date="date(end_ts)")
        )
        self.table.apply_changes(
            batch_id, compare(existing_df, dated_sessions_df, self.table.key)
        )

    def result(self) -> DataFrame:
        """Return every session with the start time of the user's next session."""
        next_start_expr = "lead(start_ts) OVER (PARTITION BY user_id ORDER BY start_ts)"
        return (
            self.table.read()
            .drop("local_date")
            .withColumns(named_exprs(next_start_ts=next_start_expr))
        )


def _merge_aggregates(
    incoming_df: DataFrame, table: UpsertTable, **agg_exprs: str
) -> DataFrame:
    """Aggregate incoming and existing rows by key. The ``stored`` column flags existing rows."""
    existing_df = table.read(make_key_filter(incoming_df, *table.key))
    flagged_existing_df = existing_df.selectExpr(*incoming_df.columns, "true AS stored")
    combined_df = incoming_df.withColumns(named_exprs(stored="false")).unionByName(
        flagged_existing_df
    )
    return combined_df.groupBy(*table.key).agg(*named(**agg_exprs))
