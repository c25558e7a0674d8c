"""Tests for gap filling, smoothing and clamping, including series split into blocks."""

import math
import random
import statistics
from itertools import groupby

import pytest

from tests.support import (
    collect_column,
    minute,
    get_physical_plan,
    make_reading_rows,
    readings,
    collect_tuples,
)
from vitalframe import Range, Settings
from vitalframe.functions import named_exprs
from vitalframe.operators.series import apply_series_windows
from vitalframe.schemas import SAMPLES_SCHEMA, SchemaError
from vitalframe.tiers.cleaning import READING_ORDER, clean, with_day_periods

GAP = [None]

# (raw, expected) pairs. SpO2 isolates gap filling; heart rate also covers the rolling median.
SPO2_CASES = {
    "short gap": ([90] + GAP * 7 + [98], [90] * 6 + [98] * 3),
    "longest closed gap": ([90] + GAP * 10 + [98], [90] * 6 + [98] * 6),
    "long gap": ([90] + GAP * 12 + [98], [90] * 6 + GAP * 2 + [98] * 6),
    "open ends": (GAP * 7 + [95] + GAP * 7, GAP * 2 + [95] * 11 + GAP * 2),
    "never measured": (GAP * 3, GAP * 3),
    "nan is missing": ([96, math.nan], [96, 96]),
    "error codes": ([0, 70, 100, 127], [70, 70, 100, 100]),
}
HEART_RATE_CASES = {
    "spike": ([60, 62, 180, 64, 66], [62, 63, 64, 65, 66]),
    "even count": ([60.1, 60.2], [60.15, 60.15]),
    "median closes more": ([60] + GAP * 14 + [80], [60] * 8 + [80] * 8),
    "too long for the median": ([60] + GAP * 15 + [80], [60] * 8 + GAP + [80] * 8),
    "clamped after smoothing": ([0, 100], [50, 50]),
    "stuck error code": ([255] * 3, [220] * 3),
}


@pytest.mark.parametrize(
    "sensor, cases", [("spo2", SPO2_CASES), ("heart_rate", HEART_RATE_CASES)]
)
def test_clean_matches_hand_computed_values(spark, sensor, cases):
    rows = [
        row
        for name, (raw, _) in cases.items()
        for row in make_reading_rows(name, **{sensor: raw})
    ]
    cleaned = collect_tuples(clean(readings(spark, *rows)), "user_id", "ts", sensor)
    for name, (_, expected) in cases.items():
        values = [value for user, _, value in cleaned if user == name]
        assert values == pytest.approx(expected), name


def reference_clean(rows, settings):
    """Clean the rows with a brute-force, pure-Python reference implementation."""

    def fill_gaps(values):
        distances = range(1, settings.fill_rows + 1)
        offsets = [0, *(-distance for distance in distances), *distances]
        windows = (
            [values[i + k] for k in offsets if 0 <= i + k < len(values)]
            for i in indices
        )
        return [
            next((value for value in window if value is not None), None)
            for window in windows
        ]

    def rolling_median(values):
        radius = settings.median_rows // 2
        windows = (values[max(0, i - radius) : i + radius + 1] for i in indices)
        non_null = (
            [value for value in window if value is not None] for window in windows
        )
        return [statistics.median(window) if window else None for window in non_null]

    def clamp(values, bounds):
        return [
            value if value is None else sorted([value, *bounds])[1] for value in values
        ]

    result = []
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row.values()]
    )
    for _, series in groupby(sorted_rows, lambda row: row["user_id"]):
        users, timestamps, heart_rates, spo2, steps, sleep_flags = zip(
            *(row.values() for row in series)
        )
        indices = range(len(users))
        heart_rates = clamp(
            rolling_median(fill_gaps(heart_rates)), settings.heart_rate_range
        )
        spo2 = clamp(fill_gaps(spo2), settings.spo2_range)
        result += zip(
            users,
            timestamps,
            heart_rates,
            spo2,
            clamp(steps, settings.steps_range),
            sleep_flags,
        )
    return sorted(result, key=lambda row: [(value is not None, value) for value in row])


def make_skewed_rows(seed, num_timestamps, copies=0):
    """Generate readings skewed toward one user, drawn from ``num_timestamps`` distinct times."""
    rng = random.Random(seed)
    rows = [
        {
            "user_id": rng.choice(["shared"] * 8 + ["ann", "bob"]),
            "ts": minute(rng.randrange(num_timestamps)),
            "heart_rate": rng.choice(GAP * 6 + [float(rng.randrange(20, 240))]),
            "spo2": rng.choice(GAP * 4 + [float(rng.randrange(60, 110))]),
            "steps": rng.choice([None, rng.randrange(-5, 400)]),
            "is_sleep": rng.choice([None, 0, 1]),
        }
        for _ in range(6000)
    ]
    return rows + [rows[0] | {"user_id": "shared", "heart_rate": None}] * copies


@pytest.mark.parametrize(
    "rows, block_rows, settings",
    [
        pytest.param(make_skewed_rows(1, 5000), None, Settings(), id="not split"),
        pytest.param(make_skewed_rows(2, 5000), 400, Settings(), id="sampled cuts"),
        pytest.param(
            make_skewed_rows(3, 5000), 3, Settings(), id="blocks as short as the reach"
        ),
        pytest.param(
            make_skewed_rows(4, 1), 400, Settings(), id="all rows of one moment"
        ),
        pytest.param(
            make_skewed_rows(5, 300, copies=4000), 300, Settings(), id="exact copies"
        ),
        pytest.param(
            make_skewed_rows(6, 900),
            200,
            Settings(fill_rows=2, median_rows=7, spo2_range=Range(80, 99)),
            id="other settings",
        ),
    ],
)
def test_clean_matches_reference_for_any_block_size(spark, rows, block_rows, settings):
    cleaned_df = clean(
        readings(spark, *rows).repartition(5), settings, block_rows=block_rows
    )
    assert collect_tuples(cleaned_df, *SAMPLES_SCHEMA.names) == reference_clean(
        rows, settings
    )


def test_window_partitions_stay_bounded_with_hot_key_and_duplicates(spark):
    def add_partition_size(df, window_spec):
        full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        return df.withColumns(
            named_exprs(window_rows=f"count(1) OVER ({window_spec} {full_frame})")
        )

    df = readings(spark, *make_skewed_rows(7, 3, copies=6000))
    result_df = apply_series_windows(
        df, "user_id", READING_ORDER, 7, add_partition_size, block_rows=500
    )
    sizes = collect_column(result_df, "window_rows")
    assert len(sizes) == 12_000
    assert max(sizes) < 1500


def test_split_series_are_shuffled_and_sorted_once(spark):
    plan = get_physical_plan(
        clean(readings(spark, *make_skewed_rows(8, 5000)), block_rows=400)
    )
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1


def test_schema_error_lists_invalid_columns(spark):
    invalid_df = (
        readings(spark)
        .drop("spo2")
        .withColumns(named_exprs(steps="CAST(steps AS STRING)"))
    )
    with pytest.raises(
        SchemaError, match="spo2 is missing; steps is string, expected bigint"
    ):
        clean(invalid_df)


def test_sleep_flag_takes_precedence_over_time_of_day(spark):
    flags = {5 * 60 + 59: None, 6 * 60: None, 7 * 60: 1, 10 * 60: 0, 22 * 60: 0}
    rows = [
        {"user_id": "ann", "ts": minute(offset), "is_sleep": flag}
        for offset, flag in flags.items()
    ]
    labelled_df = with_day_periods(readings(spark, *rows))
    assert collect_column(labelled_df, "sleep_period", "ts") == [1, 0, 0, 0, 1]
    assert collect_column(labelled_df, "active_period", "ts") == [0, 0, 1, 0, 0]
    assert collect_column(labelled_df, "is_sleep", "ts") == [1, 0, 1, 0, 0]
    assert collect_column(labelled_df, "inferred", "ts") == [
        True,
        True,
        False,
        False,
        False,
    ]
