"""The minute tier: fill short sensor gaps, smooth heart rate, then clamp to plausible ranges."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalframe.functions import named_exprs, named
from vitalframe.functions.values import clamp
from vitalframe.operators.series import (
    ArrayFunction,
    ObserveFunction,
    apply_series_windows,
)
from vitalframe.schemas import DOUBLE, SAMPLES_SCHEMA, enforce_schema, build_schema
from vitalframe.settings import DEFAULTS, Settings

# Break timestamp ties by value so that results do not depend on input order.
READING_ORDER = ("ts", "heart_rate", "spo2", "steps", "is_sleep")

# Hours classified as sleep or active periods based only on the time of day.
SLEEP_PERIOD_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
ACTIVE_PERIOD_HOURS = (7, 8, 9, 17, 18, 19)

_STAGES_SCHEMA = build_schema(
    heart_rate_forward=DOUBLE,
    heart_rate_filled=DOUBLE,
    spo2_forward=DOUBLE,
    spo2_filled=DOUBLE,
    heart_rate_smoothed=DOUBLE,
)


def _make_fill_and_smooth_func(fill_rows: int, median_rows: int) -> ArrayFunction:
    """Build a function that computes the ``_STAGES_SCHEMA`` columns, using NaN for null internally."""

    def fill_gaps(
        values: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> list[np.ndarray]:
        """Forward-fill, then backfill, by up to ``fill_rows`` rows each. Return both stages."""
        row_idx = np.arange(len(values))
        is_missing = np.isnan(values)
        prev_idx = np.maximum.accumulate(np.where(is_missing, -1, row_idx))
        next_idx = np.minimum.accumulate(
            np.where(is_missing, len(values), row_idx)[::-1]
        )[::-1]
        ffilled = np.where(
            prev_idx >= np.maximum(first_idx, row_idx - fill_rows),
            values[prev_idx],
            np.nan,
        )
        bfill_mask = np.isnan(ffilled) & (
            next_idx <= np.minimum(last_idx, row_idx + fill_rows)
        )
        return [
            ffilled,
            np.where(bfill_mask, values.take(next_idx, mode="clip"), ffilled),
        ]

    def rolling_median(
        values: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> pa.Array:
        """Compute a centred rolling median over ``median_rows`` rows, ignoring missing values."""
        row_idx = np.arange(len(values))
        frames = np.empty((len(values), median_rows))
        valid_counts = np.zeros_like(row_idx)
        for col_idx in range(median_rows):
            source_idx = row_idx + col_idx - median_rows // 2
            in_bounds = (first_idx <= source_idx) & (source_idx <= last_idx)
            frames[:, col_idx] = shifted = np.where(
                in_bounds, values.take(source_idx, mode="clip"), np.nan
            )
            valid_counts += ~np.isnan(shifted)
        frames.sort()
        medians = (
            frames[row_idx, (valid_counts - 1) // 2]
            + frames[row_idx, valid_counts // 2]
        ) / 2
        return pa.array(medians, mask=valid_counts == 0)

    def fill_and_smooth(
        batch: pa.RecordBatch, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> list[pa.Array]:
        hr_stages, spo2_stages = (
            fill_gaps(batch[sensor].to_numpy(zero_copy_only=False), first_idx, last_idx)
            for sensor in ("heart_rate", "spo2")
        )
        filled = [
            pa.array(stage, mask=np.isnan(stage)) for stage in hr_stages + spo2_stages
        ]
        return [*filled, rolling_median(hr_stages[-1], first_idx, last_idx)]

    return fill_and_smooth


def with_calendar_columns(readings_df: DataFrame) -> DataFrame:
    """Add ``local_date``, ``local_hour`` and ``weekday`` (Monday is 0) from ``ts``."""
    return readings_df.withColumns(
        named_exprs(
            local_date="CAST(ts AS DATE)", local_hour="hour(ts)", weekday="weekday(ts)"
        )
    )


def compute_cleaning_stages(
    readings_df: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    keep: Sequence[str] = (),
    row_count: int | None = None,
    counts: DataFrame | None = None,
    block_rows: int | None = None,
    buckets: int = 1,
    watch: ObserveFunction | None = None,
) -> DataFrame:
    """Return each reading with its raw values and the output of every cleaning stage.

    Each sensor gets the columns ``<sensor>_forward``, ``_filled``, ``_smoothed`` and ``_clean``.
    Only heart rate is actually smoothed, because a single low SpO2 sample warrants an alert.
    ``keep`` lists passthrough columns; later arguments are forwarded to ``apply_series_windows``.
    """
    fill_and_smooth = _make_fill_and_smooth_func(
        settings.fill_rows, settings.median_rows
    )
    smoothed_df = apply_series_windows(
        enforce_schema(
            readings_df,
            build_schema(SAMPLES_SCHEMA, (readings_df.schema[name] for name in keep)),
            "readings",
        ),
        "user_id",
        [*READING_ORDER, *keep],
        settings.cleaning_reach,
        lambda df, series: series.with_arrays(df, fill_and_smooth, _STAGES_SCHEMA),
        row_count=row_count,
        counts=counts,
        block_rows=block_rows,
        buckets=buckets,
        watch=watch,
    )
    return smoothed_df.withColumns(
        named_exprs(
            spo2_smoothed="spo2_filled",
            heart_rate_clean=clamp("heart_rate_smoothed", settings.heart_rate_range),
            spo2_clean=clamp("spo2_filled", settings.spo2_range),
            steps_clean=f"CAST({clamp('steps', settings.steps_range)} AS BIGINT)",
        )
    )


def clean(
    readings_df: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    keep: Sequence[str] = (),
    row_count: int | None = None,
    counts: DataFrame | None = None,
    block_rows: int | None = None,
    buckets: int = 1,
    watch: ObserveFunction | None = None,
) -> DataFrame:
    """Build the minute tier: one cleaned row per reading, with calendar columns. Keeps duplicates."""
    stages_df = compute_cleaning_stages(
        readings_df,
        settings,
        keep=keep,
        row_count=row_count,
        counts=counts,
        block_rows=block_rows,
        buckets=buckets,
        watch=watch,
    )
    clean_cols = named(
        heart_rate="heart_rate_clean", spo2="spo2_clean", steps="steps_clean"
    )
    return with_calendar_columns(
        stages_df.select("user_id", "ts", *clean_cols, "is_sleep", *keep)
    )


def with_day_periods(readings_df: DataFrame) -> DataFrame:
    """Flag sleep and active periods by hour, and impute null ``is_sleep`` from the sleep period."""
    sleep_period_expr = f"CAST(hour(ts) IN {SLEEP_PERIOD_HOURS} AS INT)"
    return readings_df.withColumns(
        named_exprs(
            sleep_period=sleep_period_expr,
            active_period=f"CAST(hour(ts) IN {ACTIVE_PERIOD_HOURS} AS INT)",
            is_sleep=f"coalesce(is_sleep, {sleep_period_expr})",
            inferred="is_sleep IS NULL",
        )
    )
