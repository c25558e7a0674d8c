"""Tests for hourly and daily aggregates and baselines against hand-computed values."""

import math
import statistics

import pytest

from tests.support import (
    collect_column,
    day,
    make_hourly_rows,
    hours,
    get_physical_plan,
    readings,
    records,
    collect_tuples,
)
from vitalframe.analytics.personal import find_outlier_hours
from vitalframe.tiers.baselines import compute_calendar_baselines, with_baselines
from vitalframe.tiers.cleaning import with_calendar_columns
from vitalframe.tiers.queries import daily_rollup
from vitalframe.tiers.rollups import daily_tier, roll_up_to_daily, roll_up_to_hourly


def test_all_null_hour_has_null_means_and_zero_sums(spark):
    hourly_df = roll_up_to_hourly(
        with_calendar_columns(readings(spark, heart_rate=[None, None]))
    )
    assert collect_tuples(
        hourly_df, "avg_hr", "min_spo2", "total_steps", "sleep_mins"
    ) == [(None, None, 0, 0)]


def test_daily_mean_weights_hours_equally(spark):
    minute_df = with_calendar_columns(
        readings(spark, heart_rate=[60] * 60 + [120], is_sleep=[1] * 61)
    )
    assert collect_tuples(
        roll_up_to_daily(roll_up_to_hourly(minute_df)), "avg_hr", "sleep_hrs"
    ) == [(90.0, 1.02)]


def test_means_round_half_to_even(spark):
    tenths = range(300, 2200)
    rows = [
        row
        for n in tenths
        for row in make_hourly_rows(f"{n:04}", avg_hr=[n / 10, (n + 1) / 10])
    ]
    means = collect_column(roll_up_to_daily(hours(spark, *rows)), "avg_hr", "user_id")
    assert means == [(n + n % 2) / 10 for n in tenths]


def test_baseline_requires_24_non_null_values(spark):
    df = with_baselines(hours(spark, avg_hr=[70] * 23 + [None, 94, None]))
    baselines = collect_tuples(
        df, "report_id", "hr_baseline", "hr_std_baseline", "hr_z"
    )
    assert baselines[:24] == [(n, None, None, None) for n in range(24)]
    assert baselines[24] == (24, 71.0, pytest.approx(math.sqrt(24)), 4.69)
    assert baselines[25] == (25, 71.0, pytest.approx(math.sqrt(24)), None)


def test_constant_week_has_zero_stddev_after_outlier_leaves_window(spark):
    df = with_baselines(hours(spark, avg_hr=[4294967295.1] + [70.1] * 168))
    *_, with_outlier, without_outlier = collect_tuples(
        df, "report_id", "hr_baseline", "hr_std_baseline", "hr_z"
    )
    assert with_outlier[2] == pytest.approx(
        statistics.stdev([4294967295.1] + [70.1] * 167)
    )
    assert without_outlier == (168, 70.1, 0.0, None)


def test_max_long_step_count_does_not_affect_other_users_or_later_windows(spark):
    steps = [10, 20] * 15 + [2**63 - 1] + [10, 20] * 84
    df = hours(spark, *make_hourly_rows("bob", total_steps=[7] * 24), total_steps=steps)
    *ann_baselines, bob_baseline = filter(
        None,
        collect_column(with_baselines(df), "step_baseline", "user_id", "report_id"),
    )
    assert ann_baselines[7] == pytest.approx(statistics.mean(steps[:31]))
    assert ann_baselines[-2] == pytest.approx(statistics.mean(steps[-169:-1]))
    assert (ann_baselines[-1], bob_baseline) == (15.0, 7.0)
    assert collect_column(find_outlier_hours(df), "steps_z") == [
        round(30 / math.sqrt(31), 2)
    ]
    totals = collect_column(
        roll_up_to_daily(df), "total_steps", "user_id", "local_date"
    )
    assert totals[:3] == [360, None, 360]


def test_constant_error_code_has_zero_stddev_and_large_doubles_do_not_overflow(spark):
    df = hours(
        spark,
        *make_hourly_rows("bob", avg_hr=[70] * 23 + [1e300]),
        avg_hr=[4294967295.1] * 24,
    )
    baselines_df = with_baselines(df).filter("report_id = 23")
    assert collect_tuples(baselines_df, "user_id", "hr_std_baseline", "hr_z")[0] == (
        "ann",
        0.0,
        None,
    )
    assert collect_column(baselines_df, "hr_baseline") == pytest.approx(
        [4294967295.1, 1e300 / 24]
    )


def test_persistent_error_codes_are_retained_for_at_most_one_week(spark):
    heart_rates = [70.0] * 200 + [4e9 + n % 7 for n in range(400)] + [70.0, 72.0] * 100
    df = with_baselines(
        hours(spark, avg_hr=heart_rates, total_steps=[2**31 - 1] * len(heart_rates))
    )
    assert "collect_list" not in get_physical_plan(df)
    baselines = collect_tuples(
        df, "report_id", "hr_baseline", "hr_std_baseline", "step_baseline"
    )
    for report_id, *actual in baselines[23:]:
        window = heart_rates[max(report_id - 167, 0) : report_id + 1]
        assert actual == pytest.approx(
            [statistics.mean(window), statistics.stdev(window), 2**31 - 1]
        )


def test_daily_tier_uses_last_non_null_baseline_of_each_day(spark):
    daily_df = daily_tier(
        with_baselines(hours(spark, avg_hr=[94] + [70] * 24 + [None] * 170))
    )
    assert collect_column(daily_df, "hr_baseline", "local_date") == [71.0] + [
        70.96
    ] * 6 + [70.0, None]


def test_only_calendar_baseline_resets_after_gap(spark):
    rows_after_gap = make_hourly_rows(avg_hr=[95], local_date=[day(30)], report_id=[99])
    df = hours(spark, *rows_after_gap, avg_hr=[70] * 24)
    assert collect_column(with_baselines(df), "hr_baseline", "local_date")[-1] == 71.0
    calendar_baselines = collect_tuples(
        compute_calendar_baselines(df), "local_date", "hours_used", "hr_baseline"
    )
    assert calendar_baselines[-1] == (day(30), 1, None)


def test_correction_replaces_entire_report(spark):
    reports = make_hourly_rows(
        report_id=[2, 1, 2], local_hour=[0] * 3, avg_hr=[None, 80, None]
    )
    (latest_report,) = records(hours(spark, *reports))
    assert (latest_report["report_id"], latest_report["avg_hr"]) == (2, None)


def test_reports_are_partially_aggregated_before_shuffle_by_user(spark, small_tables):
    plan = get_physical_plan(daily_rollup(spark, small_tables))
    scan_stage_plan = plan[plan.rindex("Exchange") :]
    assert plan.count("Exchange") == 2
    assert "partial_max_by" in scan_stage_plan
    assert "received_at" not in scan_stage_plan
