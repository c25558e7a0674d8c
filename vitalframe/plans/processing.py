"""The main batch job, which builds the minute, hourly and daily tiers from raw readings."""

import logging
import uuid
from collections.abc import Callable, Collection
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vitalframe.ingest.loading import LoadResult, load_csv_folder
from vitalframe.operators.series import ObserveFunction
from vitalframe.schemas import (
    DAILY_TIER_SCHEMA,
    HOURLY_TIER_SCHEMA,
    MINUTE_TIER_SCHEMA,
    SAMPLES_SCHEMA,
    enforce_schema,
)
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.datasets import Dataset
from vitalframe.tiers.cleaning import clean
from vitalframe.tiers.rollups import daily_tier, build_hourly_tier

log = logging.getLogger(__name__)


class Tiers(NamedTuple):
    """The three tier datasets. Their storage layout does not depend on data volume.

    In Parquet, the minute tier is partitioned by date to allow partition pruning. The other two
    are queried by user across all dates, so they are clustered by user.
    """

    minute: Dataset
    hourly: Dataset
    daily: Dataset

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> "Tiers":
        """Return the tiers under ``folder``, stored as ``parquet`` or as ``csv`` with a header."""
        return cls(
            Dataset(spark, f"{folder}/minute", MINUTE_TIER_SCHEMA, file_format),
            Dataset(spark, f"{folder}/hourly", HOURLY_TIER_SCHEMA, file_format),
            Dataset(spark, f"{folder}/daily", DAILY_TIER_SCHEMA, file_format),
        )

    def unfinished(self) -> list[str]:
        """Return the names of the tiers that must still be written to complete the daily tier.

        Each tier inherits the run ID of its upstream tier. If the daily tier is complete, nothing
        is pending unless an upstream run ID shows that a later run started and was interrupted.
        """
        complete_indices = [
            index for index, tier in enumerate(self) if tier.is_complete()
        ]
        current_indices = [
            index
            for index in complete_indices
            if self[index].run() == self[complete_indices[0]].run()
        ]
        return list(self._fields[max(current_indices, default=-1) + 1 :])

    def totals(self) -> DataFrame:
        """Return row, user and step totals per tier. Users and steps must match across tiers."""
        step_columns = {
            "minute": "steps",
            "hourly": "total_steps",
            "daily": "total_steps",
        }
        tier_totals = [
            tier.read().selectExpr(
                f"'{name}' AS tier",
                "count(1) AS row_count",
                "count(DISTINCT user_id) AS user_count",
                f"coalesce(sum({step_columns[name]}), 0) AS total_steps",
            )
            for name, tier in self._asdict().items()
        ]
        return reduce(DataFrame.unionByName, tier_totals)


def build_tiers(
    readings: DataFrame,
    tiers: Tiers,
    settings: Settings = DEFAULTS,
    *,
    only: Collection[str] = Tiers._fields,
    row_count: int | None = None,
    run: str | None = None,
    watch: Callable[[str, DataFrame], DataFrame] = lambda tier, rows: rows,
) -> int:
    """Overwrite all tiers, or those named in ``only``, and return the number of readings loaded.

    Each tier is computed from its stored upstream tier, so executor loss or a restart never
    repeats the cleaning. Writing the minute tier starts a new ``run``, with a random ID by default.
    ``watch`` is a hook for observing the ``raw`` rows on read and each tier's rows on write.
    """
    readings = enforce_schema(readings, SAMPLES_SCHEMA, "readings")
    row_count = readings.count() if row_count is None else row_count
    log.info("Loaded %d readings.", row_count)
    if "minute" in only:
        minute_df = clean(
            readings, settings, row_count=row_count, watch=partial(watch, "raw")
        )
        _write_partitioned_by_date(
            tiers.minute, minute_df, run or uuid.uuid4().hex, partial(watch, "minute")
        )
    if "hourly" in only:
        hourly_df = watch("hourly", build_hourly_tier(tiers.minute.read(), settings))
        tiers.hourly.write(hourly_df, run=tiers.minute.run())
    if "daily" in only:
        tiers.daily.write(
            watch("daily", daily_tier(tiers.hourly.read())), run=tiers.hourly.run()
        )
    log.info("Wrote the tiers: %s.", ", ".join(only))
    return row_count


def ensure_tiers(
    readings: DataFrame, tiers: Tiers, settings: Settings = DEFAULTS
) -> list[str]:
    """Write only the tiers that an earlier run did not finish, and return their names.

    Complete tiers are not revalidated. Use ``audit_tiers`` to check whether the readings have
    changed, and ``build_tiers`` to rebuild if they have.
    """
    pending_tiers = tiers.unfinished()
    if pending_tiers:
        build_tiers(readings, tiers, settings, only=pending_tiers)
    return pending_tiers


def process_csv_folder(
    spark: SparkSession,
    raw_folder: str,
    folder: str,
    settings: Settings = DEFAULTS,
    file_format: str = "csv",
    by_name: bool = False,
) -> tuple[Tiers, LoadResult]:
    """Load all CSV files in ``raw_folder``, quarantine bad records, and build the tiers."""
    load_result = load_csv_folder(spark, raw_folder, folder, by_name)
    tiers = Tiers.at(spark, folder, file_format)
    build_tiers(load_result.readings, tiers, settings, row_count=load_result.loaded)
    return tiers, load_result


def _write_partitioned_by_date(
    tier: Dataset, rows: DataFrame, run: str | None, watch: ObserveFunction
) -> None:
    """Write a tier, partitioned by date if it is stored as Parquet.

    Rebalancing by date avoids small files and lets Spark split a skewed date across tasks.
    """
    if tier.file_format == "parquet":
        tier.write(watch(rows.hint("rebalance", "local_date")), ["local_date"], run)
    else:
        tier.write(watch(rows), run=run)
