"""Tests for summaries, trends and dashboard formatting against hand-calculated results."""

import pytest

from tests.support import (
    collect_column,
    day,
    make_daily_rows,
    days,
    create_df,
    hours,
    get_physical_plan,
    collect_tuples,
)
from vitalframe.figures import Figures
from vitalframe.schemas import DOUBLE, STRING, build_schema
from vitalframe.serving import dashboard, users
from vitalframe.tiers.baselines import with_baselines


def test_snapshot_truncates_avg_steps_and_does_not_fall_back_to_older_days(spark):
    daily_df = days(
        spark, total_steps=[900] + [1, 2, 2, 2, 2, 2, None], avg_hr=[70] * 7 + [None]
    )
    snapshot = collect_tuples(
        users.build_snapshots(daily_df),
        "last_updated",
        "avg_hr_today",
        "seven_day_avg_steps",
    )
    assert snapshot == [(day(8), None, 1)]


def test_summary_uses_baseline_from_latest_day(spark):
    hourly_df = with_baselines(hours(spark, avg_hr=[70.3, 70.4] * 12))
    for figures in (
        Figures(hourly_df, days(spark, avg_hr=[70] * num_days)) for num_days in (1, 2)
    ):
        expected = [70.4] if figures.daily.count() == 1 else [None]
        assert collect_column(figures.summaries(), "hr_baseline") == expected
        assert (
            collect_column(figures.condensed().summaries(), "hr_baseline") == expected
        )


def test_profile_without_alerts_has_empty_alert_list(spark):
    figures = Figures(with_baselines(hours(spark)), days(spark, avg_hr=[70]))
    profiles_df = users.profiles(figures.summaries(), figures.alerts())
    assert collect_tuples(profiles_df, "alert_count", "alerts") == [(0, [])]


def test_trends_index_each_metric_independently(spark):
    daily_df = days(
        spark,
        avg_hr=[0, 60, None, None, None, None, None, 63],
        total_steps=[10, 20, 30, 40, 50, 60, 70, 80],
        avg_spo2=[96, None, None, None, None, None, None, 97],
    )
    assert collect_tuples(
        users.trends(daily_df), "metric", "slope_7d", "slope_30d"
    ) == [
        ("heart_rate", 3.0, 31.5),
        ("sleep_hrs", None, None),
        ("spo2", None, 1.0),
        ("steps", 10.0, 10.0),
    ]


@pytest.mark.parametrize("count", [0, 31])
def test_get_recent_days_rejects_out_of_range_count(spark, count):
    with pytest.raises(ValueError, match="from 1 to 30"):
        users.get_recent_days(days(spark), count)


def test_classify_trends_sets_direction_and_keeps_sign_of_small_slopes(spark):
    schema = build_schema(
        user_id=STRING, metric=STRING, slope_7d=DOUBLE, slope_30d=DOUBLE
    )
    slopes = [0.05, 0.0501, -0.05, -0.0505, -0.0004, 0, None]
    trends_df = create_df(
        spark, schema, [{"metric": str(n), "slope_7d": s} for n, s in enumerate(slopes)]
    )
    actual = collect_tuples(
        dashboard.classify_trends(trends_df), "metric", "direction", "slope_7d_text"
    )
    assert [row[1:] for row in actual] == [
        ("flat", "+0.050"),
        ("up", "+0.050"),
        ("flat", "-0.050"),
        ("down", "-0.050"),
        ("flat", "-0.000"),
        ("flat", "0.000"),
        ("flat", "n/a"),
    ]


def test_daily_log_rounds_half_even_and_adds_thousands_separators_only_to_steps(spark):
    log_df = dashboard.build_daily_log(
        days(spark, max_hr=[1255], total_steps=[1234567], sleep_mins=[375])
    )
    cells = collect_tuples(
        log_df, "avg_hr_text", "max_hr_text", "steps_text", "sleep_text"
    )
    assert cells == [(None, "1255.0", "1,234,567", "6.2")]


def test_all_zero_chart_series_scales_to_zero_and_labels_alternate_days(spark):
    daily_df = days(spark, *make_daily_rows(total_steps=[0] * 8))
    steps_df = dashboard.build_chart_series(daily_df).filter("metric = 'steps'")
    assert collect_column(steps_df, "scaled") == [0.0] * 8
    assert collect_column(steps_df, "label", "point")[:4] == [
        "03-09",
        None,
        "03-11",
        None,
    ]


def test_user_filter_is_pushed_down_to_scans(spark, odd_tables):
    figures = Figures.from_feeds(spark, odd_tables)
    assert (
        get_physical_plan(figures.of_user("ann").alerts()).count("EqualTo(user_id,ann)")
        == 2
    )
    assert figures.of_user("") is figures
    with pytest.raises(users.UnknownUserError):
        figures.of_user("ANN")
