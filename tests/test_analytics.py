"""Compare sketch estimates with exact counts, and sigma clipping with a Python reference."""

import statistics
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import (
    make_hourly_rows,
    hours,
    minute,
    make_reading_rows,
    readings,
    collect_tuples,
)
from vitalframe.analytics import episodes, personal, population


def test_active_user_estimates_are_within_five_percent(spark):
    activity_df = spark.range(120_000).selectExpr(
        "CAST(id * 7 % 50021 AS STRING) AS user_id",
        "date_add(DATE '2025-01-01', CAST(sqrt(id) / 15 AS INT) * 2) AS local_date",
    )
    activity_rows = collect_tuples(activity_df, "local_date", "user_id")
    estimates = population.estimate_active_users(activity_df.union(activity_df))
    estimates = collect_tuples(
        estimates, "local_date", *population.ACTIVITY_WINDOW_DAYS
    )

    assert [row[0] for row in estimates] == sorted({day for day, _ in activity_rows})
    for window_end, *counts in estimates:
        for window_days, estimate in zip(
            population.ACTIVITY_WINDOW_DAYS.values(), counts
        ):
            window_start = window_end - timedelta(days=window_days)
            exact_count = len(
                {
                    user
                    for day, user in activity_rows
                    if window_start < day <= window_end
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = """
        CASE WHEN id % 1000 < 333 THEN 'shared'
             WHEN id % 1000 < 343 THEN 'exactly one percent'
             WHEN id % 1000 < 350 THEN 'well below'
             ELSE CAST(id AS STRING) END AS user_id"""
    df = spark.range(0, 400_000, numPartitions=16).selectExpr(user_id_expr)
    actual = collect_tuples(
        population.find_heavy_hitters(df), "user_id", "estimated_rows", "total_rows"
    )
    assert actual == [
        ("exactly one percent", pytest.approx(4000, abs=800), 400_000),
        ("shared", pytest.approx(133_200, abs=800), 400_000),
    ]


def test_empty_input_has_no_heavy_hitters(spark):
    assert population.find_heavy_hitters(readings(spark)).isEmpty()


def reference_sigma_clip(values):
    iterations = 0
    while True:
        mean, stddev = statistics.mean(values), statistics.stdev(values)
        inliers = [
            value for value in values if abs(value - mean) < 3 * stddev or not stddev
        ]
        if Counter(inliers) == Counter(values):
            return len(values), iterations, pytest.approx(mean), pytest.approx(stddev)
        values, iterations = inliers, iterations + 1


def test_sigma_clipping_iterates_until_convergence(spark):
    rates_by_user = {
        "all equal": [70.1] * 24,
        "ends up equal": [70.1] * 30 + [200],
        "one at a time": [69.5, 70.5] * 20
        + [70 + 4.0**power for power in range(1, 13)],
    }
    rows = [
        row
        for user, rates in rates_by_user.items()
        for row in make_hourly_rows(user, avg_hr=rates)
    ]
    clipped_df = personal.compute_sigma_clipped_baselines(
        hours(spark, *rows, avg_hr=[70] * 23 + [None])
    )
    actual = collect_tuples(
        clipped_df, "user_id", "kept_hours", "rounds", "robust_mean", "robust_std"
    )
    assert actual == [
        (user, *reference_sigma_clip(rates)) for user, rates in rates_by_user.items()
    ]
    assert actual[-1][2] == 12


def test_sleep_session_is_not_split_at_midnight(spark):
    timestamps = [minute(offset) for offset in (-30, -30, 0, 10, 30, 61)]
    rows = make_reading_rows(ts=timestamps, is_sleep=[1, 1, 1, 0, 1, 1])
    sessions_df = episodes.sessionize_sleep(readings(spark, *rows))
    assert collect_tuples(
        sessions_df, "start_ts", "samples", "span_hrs", "is_main"
    ) == [
        (minute(-30), 3, 1.0, True),
        (minute(61), 1, 0.0, False),
    ]


def test_desaturation_ends_on_normal_sample_but_not_on_error_code(spark):
    desaturations_df = episodes.find_oxygen_desaturations(
        readings(spark, spo2=[92, 0, None, 89, 93, 92.9])
    )
    assert collect_tuples(desaturations_df, "start_ts", "samples", "severity") == [
        (minute(0), 2, "critical"),
        (minute(5), 1, "warning"),
    ]
