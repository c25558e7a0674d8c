"""Incremental tier refresh that matches a full rebuild while rewriting only the affected rows.

A new reading affects the cleaned rows within a few rows of it, which affect their hourly
aggregates, which in turn affect the baselines of the following week of hours. Each step commits
its batch before the next starts, so an interrupted load resumes where it stopped. Each reading is
shuffled only once, for cleaning: the raw table and minute tier are written without repartitioning.
"""

from pyspark.sql import DataFrame, SparkSession

from vitalframe.functions import named_exprs, named
from vitalframe.operators.joins import salted_join
from vitalframe.plans.day_index import DayIndex
from vitalframe.schemas import (
    BOOLEAN,
    DAILY_TIER_SCHEMA,
    HOURLY_TIER_SCHEMA,
    LONG,
    MEASURES_SCHEMA,
    MINUTE_TIER_SCHEMA,
    SAMPLES_SCHEMA,
    USER_DAY_KEY,
    USER_HOUR_KEY,
    enforce_schema,
    build_schema,
    without,
)
from vitalframe.session import preferring
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.batch_tables import (
    GroupedUpsertTable,
    CompactingAppendTable,
    UpsertTable,
    make_key_filter,
)
from vitalframe.sources.folders import materialize
from vitalframe.tiers.baselines import HOURLY_WINDOW_SPEC, with_baselines
from vitalframe.tiers.cleaning import clean, with_calendar_columns
from vitalframe.tiers.rollups import daily_tier, roll_up_to_hourly

_HOUR_INDEX_SCHEMA = build_schema(
    [HOURLY_TIER_SCHEMA[name] for name in USER_HOUR_KEY],
    samples=LONG,
    first_load=LONG,
    last_load=LONG,
    rewritten=BOOLEAN,
)

_NARROW_ROW_CONF = {
    # Input splits of a few million readings maintain parallelism, even when a load or a very large
    # account is concentrated in a small part of the files.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
    # Use delta encoding for timestamps, which is cheaper than dictionary encoding.
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#ts": "false",
    "parquet.size.statistics.enabled": "false",
    # Arrow batches are already capped by row count. A lower byte limit makes Spark size every row.
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1,
}


class IncrementalMinuteTier:
    """Maintains the raw readings, an ``index`` of counts per user and hour, and the minute tier."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self._spark, self.settings = spark, settings
        self.raw = CompactingAppendTable(
            spark, f"{folder}/raw", without(MINUTE_TIER_SCHEMA, "weekday")
        )
        self.index = UpsertTable(
            spark, f"{folder}/index", _HOUR_INDEX_SCHEMA, USER_HOUR_KEY
        )
        self.minute = GroupedUpsertTable(
            spark, f"{folder}/minute", MINUTE_TIER_SCHEMA, USER_HOUR_KEY
        )
        # Each indexed hour has at least one reading, so this covers rewritten rows and their context.
        self._reading_days = DayIndex(
            spark, f"{folder}/reading_days", 2 * settings.cleaning_reach
        )
        self._written_last: UpsertTable = self.minute

    def applied_loads(self) -> list[int]:
        """Return the IDs of the fully applied loads."""
        return self._written_last.batches()

    def apply(self, readings: DataFrame, load_id: int) -> None:
        """Ingest a load of readings, after first completing any interrupted load.

        Load IDs must be increasing. Applying the same load again is a no-op.
        """
        self._finish_pending()
        raw_df = with_calendar_columns(
            enforce_schema(readings, SAMPLES_SCHEMA, "readings")
        )
        with preferring(raw_df.sparkSession, _NARROW_ROW_CONF):
            self.raw.append(load_id, raw_df, gather=False)
        self._finish_pending()

    def _finish_pending(self) -> None:
        latest_load_id = self.raw.last_batch()
        if latest_load_id != self._written_last.last_batch():
            with preferring(self._spark, _NARROW_ROW_CONF):
                self._propagate(latest_load_id)

    def _propagate(self, load_id: int) -> None:
        self.index.upsert(load_id, self._hours_to_read(load_id))
        new_readings = self.raw.written_by(load_id).selectExpr(
            *SAMPLES_SCHEMA.names, "true AS rewritten"
        )
        readings_with_context = new_readings.unionByName(
            self._earlier_readings_near(load_id)
        )
        counts_per_user = (
            self.index.written_by(load_id)
            .groupBy("user_id")
            .agg(*named(count="sum(samples)"))
        )
        num_buckets = self.minute.bucket_count()

        # Non-adjacent hour ranges are cleaned as if they were contiguous. This only affects
        # their boundary rows, which are read as context and are not rewritten.
        cleaned_df = clean(
            readings_with_context,
            self.settings,
            keep=["rewritten"],
            counts=counts_per_user,
            buckets=num_buckets,
        )
        self.minute.upsert(load_id, cleaned_df.filter("rewritten"), gather=False)

    def _earlier_readings_near(self, load_id: int) -> DataFrame:
        """Return earlier loads' readings for the hours this load rewrites or needs as context."""
        hours = self.index.written_by(load_id).filter(f"first_load < {load_id}")
        hours = hours.selectExpr(*USER_HOUR_KEY, "rewritten", "samples AS count")
        stored_df = self.raw.read(
            make_key_filter(hours, *USER_HOUR_KEY), with_batch=True
        )
        earlier_readings = salted_join(
            stored_df.filter(f"batch < {load_id}"), hours, USER_HOUR_KEY, counts=hours
        )
        return materialize(
            earlier_readings.selectExpr(*SAMPLES_SCHEMA.names, "rewritten")
        )

    def _hours_to_read(self, load_id: int) -> DataFrame:
        """Return the hours a load affects, flagged ``rewritten``, plus those needed as context."""
        new_hours = (
            self.raw.written_by(load_id)
            .groupBy(*USER_HOUR_KEY)
            .agg(
                *named(
                    samples="count(1)",
                    first_load=f"{load_id}L",
                    last_load=f"{load_id}L",
                )
            )
        )
        new_hours = materialize(new_hours)
        hours = (
            self.index.read(
                make_key_filter(
                    self._reading_days.days_around(new_hours, load_id), *USER_DAY_KEY
                )
            )
            .drop("rewritten")
            .unionByName(new_hours)
            .repartition("user_id")
            .groupBy(*USER_HOUR_KEY)
            .agg(
                *named(
                    samples="sum(samples)",
                    first_load="min(first_load)",
                    last_load="max(last_load)",
                )
            )
            .withColumns(
                named_exprs(
                    end_row=f"sum(samples) OVER ({HOURLY_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
                )
            )
        )
        return (
            hours.withColumns(
                named_exprs(rewritten=self._within_reach_of(f"last_load = {load_id}"))
            )
            .withColumns(named_exprs(needed=self._within_reach_of("rewritten")))
            .filter("needed")
        )

    def _within_reach_of(self, condition: str) -> str:
        """Build a SQL predicate for matching hours and hours within ``cleaning_reach`` rows of one."""
        reach = self.settings.cleaning_reach
        preceding_window = f"OVER ({HOURLY_WINDOW_SPEC} ROWS {reach} PRECEDING)"
        following_window = f"OVER ({HOURLY_WINDOW_SPEC} ROWS BETWEEN CURRENT ROW AND {reach} FOLLOWING)"
        rows_since = f"end_row - samples - max(IF({condition}, end_row, NULL)) {preceding_window}"
        rows_until = f"min(IF({condition}, end_row - samples, NULL)) {following_window} - end_row"
        return f"({rows_since} < {reach} OR {rows_until} < {reach}) IS TRUE"


class IncrementalTiers(IncrementalMinuteTier):
    """Maintains all three tiers incrementally, one load at a time."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.hourly = UpsertTable(
            spark, f"{folder}/hourly", HOURLY_TIER_SCHEMA, USER_HOUR_KEY
        )
        self.daily = UpsertTable(
            spark, f"{folder}/daily", DAILY_TIER_SCHEMA, USER_DAY_KEY
        )
        self._baseline_days = DayIndex(
            spark, f"{folder}/baseline_days", settings.baseline_rows - 1
        )
        self._written_last = self.daily

    def days_with_loads(self) -> DataFrame:
        """Return the daily tier with the first and last load that added readings to each day."""
        index_by_day = self.index.read().groupBy(*USER_DAY_KEY)
        load_ranges = index_by_day.agg(
            *named(first_load="min(first_load)", last_load="max(last_load)")
        )
        return self.daily.read().join(load_ranges, list(USER_DAY_KEY))

    def _propagate(self, load_id: int) -> None:
        super()._propagate(load_id)
        self.hourly.upsert(load_id, self._hours_of_changed_days(load_id))
        self.daily.upsert(load_id, daily_tier(self.hourly.written_by(load_id)))

    def _hours_of_changed_days(self, load_id: int) -> DataFrame:
        """Return all hourly rows for the days on which a measure or baseline may have changed."""
        recomputed_df = roll_up_to_hourly(
            self.minute.written_by(load_id), self.settings, fresh="true"
        )
        days_to_read = self._baseline_days.days_around(
            self.index.written_by(load_id).filter("rewritten"), load_id
        )
        stored_df = self.hourly.read(make_key_filter(days_to_read, *USER_DAY_KEY))
        latest_value_exprs = {
            name: f"max_by({name}, fresh)" for name in MEASURES_SCHEMA.names
        }
        merged_df = (
            stored_df.selectExpr(
                *USER_HOUR_KEY, *MEASURES_SCHEMA.names, "false AS fresh"
            )
            .unionByName(recomputed_df)
            .repartition("user_id")
            .groupBy(*USER_HOUR_KEY)
            .agg(*named(fresh="max(fresh)", **latest_value_exprs))
        )
        window_prefix = f"{HOURLY_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        running_count = f"count_if(fresh) OVER ({window_prefix} CURRENT ROW)"
        count_before_window = f"count_if(fresh) OVER ({window_prefix} {self.settings.baseline_rows} PRECEDING)"
        return (
            with_baselines(merged_df, self.settings)
            .withColumns(
                named_exprs(changed=f"{running_count} > {count_before_window}")
            )
            .withColumns(
                named_exprs(
                    changed="max(changed) OVER (PARTITION BY user_id, local_date)"
                )
            )
            .filter("changed")
        )
