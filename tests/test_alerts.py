"""Tests for alert rule thresholds, ordering, pagination and message formatting."""

import pytest

from tests.support import (
    collect_column,
    day,
    make_daily_rows,
    days,
    hours,
    get_physical_plan,
    collect_tuples,
)
from vitalframe import Range, Settings
from vitalframe.alerts import queries
from vitalframe.alerts.listing import count_by_filter, get_first_page, prioritise
from vitalframe.alerts.messages import with_messages
from vitalframe.alerts.rules import build_all_alerts, daily_alerts, hourly_alerts
from vitalframe.tiers.baselines import with_baselines
from vitalframe.tiers.feeds import read_daily_feed


def test_hr_spike_fires_at_150_and_is_critical_at_160(spark):
    alerts = hourly_alerts(
        with_baselines(hours(spark, max_hr=[149.9, 150, 159.9, 160, None]))
    )
    assert collect_tuples(alerts, "local_hour", "severity") == [
        (1, "warning"),
        (2, "warning"),
        (3, "critical"),
    ]


def test_hr_drop_fires_when_max_hr_is_null(spark):
    alerts = with_messages(
        hourly_alerts(with_baselines(hours(spark, avg_hr=[70] * 23 + [46])))
    )
    assert collect_tuples(
        alerts, "severity", "value", "hr_z", "value_text", "when_text"
    ) == [("warning", None, -4.69, "n/a", "23:00 on 2025-03-09")]


def test_low_spo2_fires_below_93_and_is_critical_below_90(spark):
    alerts = daily_alerts(days(spark, min_spo2=[93, 92.9, 90, 89.9, None]))
    assert collect_tuples(alerts, "local_date", "severity") == [
        (day(2), "warning"),
        (day(3), "warning"),
        (day(4), "critical"),
    ]


def test_latest_low_activity_days_are_reported_regardless_of_age(spark):
    alerts = daily_alerts(days(spark, total_steps=[1000] * 6 + [30000] * 2))
    assert collect_tuples(alerts, "local_date", "value") == [
        (day(n), 1000.0) for n in (4, 5, 6)
    ]


def test_short_sleep_fires_regardless_of_trend_direction(spark):
    falling_rows = make_daily_rows("falling", sleep_mins=[480, 420, 360, 300, 240, 180])
    improving_rows = make_daily_rows("improving", sleep_mins=[180, 240, 300])
    alerts = with_messages(daily_alerts(days(spark, *falling_rows, *improving_rows)))
    assert collect_tuples(
        alerts, "user_id", "local_date", "value", "trend_slope", "slope_text"
    ) == [
        ("falling", day(6), 5.0, -1.0, "-1.000"),
        ("improving", day(3), 4.0, 1.0, "+1.000"),
    ]


def test_trend_slope_skips_null_days(spark):
    alerts = daily_alerts(
        days(spark, *make_daily_rows("new", avg_hr=[99]), avg_hr=[60, None, 62, None])
    )
    assert collect_tuples(alerts, "user_id", "local_date", "trend_slope") == [
        ("ann", day(4), 2.0)
    ]


def test_slope_of_exactly_one_always_fires(spark):
    start_rates = [tenths / 10 for tenths in range(500, 800)]
    rows = [
        row
        for rate in start_rates
        for row in make_daily_rows(str(rate), avg_hr=[rate + n for n in range(7)])
    ]
    assert collect_column(daily_alerts(days(spark, *rows)), "trend_slope") == [
        1.0
    ] * len(start_rates)


def test_messages_avoid_double_rounding(spark):
    # Mean sleep is 5.3467 hours: the alert value is 5.35, but the message must show 5.3, not 5.4.
    alerts = build_all_alerts(
        with_baselines(hours(spark, max_hr=[162.5])),
        days(spark, sleep_mins=[319, 322, 321]),
    )
    assert collect_tuples(with_messages(alerts), "value", "value_text") == [
        (5.35, "5.3"),
        (162.5, "162"),
    ]


def test_settings_override_thresholds_windows_and_messages(spark):
    settings = Settings(low_steps=5000, activity_rows=3, activity_alerts=1)
    alerts = daily_alerts(
        days(spark, total_steps=[90000, 4000, 4000, 4000, 4003]), settings
    )
    (message,) = collect_column(with_messages(alerts, settings), "message")
    assert message.startswith("Steps averaged 4001 a day over 3 days, short of 5,000")


@pytest.mark.parametrize(
    "change",
    [
        {"median_rows": 4},
        {"fill_rows": 0},
        {"spike_hr": "1 OR true"},
        {"spo2_range": Range(9, 1)},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        Settings(**change)


def test_alerts_sort_critical_first_then_oldest(spark):
    alerts = daily_alerts(days(spark, min_spo2=[92, 85, 80]))
    assert collect_column(prioritise(alerts), "local_date", "position") == [
        day(2),
        day(3),
        day(1),
    ]
    newest_first = prioritise(alerts, Settings(newest_alerts_first=True))
    assert collect_column(newest_first, "local_date", "position") == [
        day(3),
        day(2),
        day(1),
    ]


def test_page_total_counts_matches_before_limit(spark):
    alerts = daily_alerts(
        days(spark, *make_daily_rows("o'hara", min_spo2=[70]), min_spo2=[92, 85, 80])
    )

    def collect_page(**params):
        return collect_tuples(
            get_first_page(alerts, **params), "position", "value", "total"
        )

    assert collect_page(limit=2, user_id="ann", severity="") == [
        (1, 85.0, 3),
        (2, 80.0, 3),
    ]
    assert collect_page(user_id="o'hara", alert_type="low_spo2") == [(1, 70.0, 1)]
    assert collect_page(severity="Critical") == []
    for limit in (0, 501):
        with pytest.raises(ValueError, match="from 1 to 500"):
            collect_page(limit=limit)


def test_grand_total_row_is_present_without_alerts(spark):
    counts = count_by_filter(daily_alerts(days(spark, min_spo2=[99])))
    assert collect_tuples(counts, *counts.columns) == [
        (None, None, None, 0, 0, None, None)
    ]


def test_daily_rules_share_one_scan_and_one_sort(spark, small_tables):
    plan = get_physical_plan(daily_alerts(read_daily_feed(spark, small_tables)))
    assert plan.count("FileScan") == plan.count("Sort [") == 1


def test_single_rule_prunes_unused_columns_and_windows(spark, small_tables):
    plan = get_physical_plan(queries.alert_low_spo2(spark, small_tables))
    assert "Window" not in plan
    assert "total_steps" not in plan
