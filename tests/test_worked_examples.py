"""Tests for named queries on small inputs, with results calculated by hand from their specs."""

import math
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    collect_column,
    day,
    make_daily_rows,
    make_hourly_rows,
    minute,
    make_reading_rows,
    records,
    table,
    collect_tuples,
)
from vitalframe.alerts import queries as alerts
from vitalframe.analytics import queries as analytics
from vitalframe.ingest import queries as ingest
from vitalframe.plans import queries as plans
from vitalframe.quality import queries as quality
from vitalframe.schemas import INPUT_SCHEMAS
from vitalframe.serving import queries as serving
from vitalframe.tiers import queries as tiers


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given input tables, leaving the rest empty."""

    def run_query(query, **rows_by_table):
        for name, schema in INPUT_SCHEMAS.items():
            pq.write_table(
                table(schema, rows_by_table.get(name, [])), tmp_path / f"{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def whole(df):
    return collect_tuples(df, *df.columns)


def make_requests(endpoint, *request_params):
    return [
        {"request_id": n, "endpoint": endpoint} | params
        for n, params in enumerate(request_params)
    ]


def test_first_matching_validation_rule_sets_request_status(run):
    cases = [
        ({"endpoint": "Alerts", "max_alerts": 0}, 404, "unknown_endpoint"),
        ({"user_id": "nobody", "max_alerts": 501}, 422, "bad_range"),
        ({"endpoint": "daily", "max_days": 31}, 422, "bad_range"),
        ({"endpoint": "daily", "max_days": 30}, 404, "unknown_user"),
        ({"endpoint": "trend", "user_id": ""}, 404, "unknown_user"),
        ({"endpoint": "summary", "user_id": "ann "}, 404, "unknown_user"),
        ({"user_id": "", "max_alerts": 500, "max_days": 0, "severity": "?"}, 200, "ok"),
        ({"endpoint": "users", "user_id": "nobody"}, 200, "ok"),
        ({"endpoint": "profile", "user_id": "ann", "max_alerts": -1}, 200, "ok"),
    ]
    requests = make_requests("alerts", *(case[0] for case in cases))
    result_df = run(
        serving.validate_requests,
        api_requests=requests,
        daily_feed=make_daily_rows(avg_hr=[70]),
    )
    assert whole(result_df) == [(n, *case[1:]) for n, case in enumerate(cases)]


def test_alert_pages_are_filtered_sorted_and_counted_before_limit(run):
    requests = make_requests(
        "alerts",
        {"max_alerts": 2},
        {"user_id": "ann", "severity": "warning", "alert_type": ""},
        {"alert_type": "hr_spike"},
        {"severity": "Critical"},
        {"user_id": "hourly only"},
        {"max_alerts": 0},
        {"max_alerts": 1},
    )
    result_df = run(
        serving.answer_alert_requests,
        api_requests=requests,
        daily_feed=make_daily_rows(min_spo2=[92, 89])
        + make_daily_rows("bob", min_spo2=[85]),
        hourly_feed=make_hourly_rows("hourly only", max_hr=[150]),
    )
    assert collect_tuples(
        result_df, "request_id", "page_position", "total", "user_id", "value"
    ) == [
        (0, 1, 4, "bob", 85),
        (0, 2, 4, "ann", 89),
        (1, 1, 1, "ann", 92),
        (2, 1, 1, "hourly only", 150),
        (3, 0, 0, None, None),
        (6, 1, 4, "bob", 85),
    ]


def test_summary_requests_handle_single_user_all_users_and_unknown_user(run):
    result_df = run(
        serving.answer_summary_requests,
        api_requests=make_requests(
            "summary", {"user_id": "ann"}, {"user_id": ""}, {"user_id": "Ann"}
        ),
        daily_feed=make_daily_rows(total_steps=[1, 4])
        + make_daily_rows("bob", total_steps=[9]),
    )
    columns = ("status", "users_returned", "total_steps_today", "seven_day_avg_steps")
    assert collect_tuples(result_df, "request_id", *columns) == [
        (0, 200, 1, 4, 2),
        (1, 200, 2, None, None),
        (2, 404, 0, None, None),
    ]


def test_daily_requests_apply_max_days_per_request(run):
    requests = make_requests(
        "daily", *({"user_id": "ann", "max_days": n} for n in (1, None, 31)), {}
    )
    feed = make_daily_rows(sleep_mins=[400, None], local_date=[day(1), day(40)])
    result_df = run(
        serving.answer_daily_requests, api_requests=requests, daily_feed=feed
    )
    assert collect_tuples(
        result_df, "request_id", "recency", "days_returned", "sleep_hrs"
    ) == [
        (0, 1, 1, None),
        (1, 1, 2, None),
        (1, 2, 2, 6.67),
    ]


def test_profile_response_includes_alert_messages(run):
    requests = make_requests("profile", {"user_id": "ann"}, {"user_id": "nobody"})
    feed = make_daily_rows(min_spo2=[92, 85])
    (response,) = records(
        run(serving.answer_profile_requests, api_requests=requests, daily_feed=feed)
    )
    assert [alert["value"] for alert in response["alerts"]] == [85, 92]
    assert "85.0% on 2025-03-10" in response["alerts"][0]["message"]


def test_trend_response_has_one_row_per_metric(run):
    requests = make_requests("trend", {"user_id": "ann"}, {})
    feed = make_daily_rows(avg_hr=[60, 61, 65])
    result_df = run(
        serving.answer_trend_requests, api_requests=requests, daily_feed=feed
    )
    assert collect_column(result_df, "slope_7d", "metric") == [2.5, None, None, None]


@pytest.mark.parametrize(
    "users, answer",
    [(["ann", "Zoe", "ann", "åsa"], (3, "Zoe", "åsa")), ([], (0, None, None))],
)
def test_users_requests_all_get_same_response(run, users, answer):
    requests = make_requests(
        "users", {}, {"user_id": "nobody", "max_days": -1}, {"endpoint": "users "}
    )
    feed = [row for user in users for row in make_daily_rows(user, avg_hr=[None])]
    result_df = run(
        serving.answer_users_requests, api_requests=requests, daily_feed=feed
    )
    assert whole(result_df) == [(0, 200, *answer), (1, 200, *answer)]


def test_kpi_cards_show_latest_day_only(run):
    feed = make_daily_rows(
        avg_spo2=[99, 97.25], total_steps=[2400, None], avg_hr=[70, None]
    )
    cards_df = run(serving.dashboard_kpis, daily_feed=feed)
    assert collect_tuples(
        cards_df, "card", "value", "unit", "compare", "value_text"
    ) == [
        ("heart_rate", None, "bpm", None, "—"),
        ("sleep", None, "hrs", None, "—"),
        ("spo2", 97.25, "%", None, "97.2"),
        ("steps", 0, "", 2400, "0"),
    ]


def test_alert_list_is_limited_to_twelve_with_critical_first(run):
    hr_spikes = make_hourly_rows(max_hr=[150.5] * 13) + make_hourly_rows(
        "hourly only", max_hr=[170]
    )
    spo2_dips = make_daily_rows(min_spo2=[89])
    result_df = run(
        serving.dashboard_alert_list, hourly_feed=hr_spikes, daily_feed=spo2_dips
    )
    assert collect_column(result_df, "caption", "list_position") == [
        "2025-03-09 · 89.0",
        *(f"2025-03-09 · {hour:02}:00 · 150.5" for hour in range(11)),
    ]


def test_unify_daily_sources_takes_each_day_from_most_granular_source(run):
    result_df = run(
        tiers.unify_daily_sources,
        readings=make_reading_rows(steps=[400]),
        hourly_feed=make_hourly_rows(total_steps=[2] * 26, avg_hr=[60] * 26),
        daily_feed=make_daily_rows(total_steps=[9] * 3, avg_hr=[80] * 3),
    )
    assert collect_tuples(
        result_df, "local_date", "source", "source_count", "total_steps", "avg_hr"
    ) == [
        (day(1), "minute", 3, 300, None),
        (day(2), "hourly", 2, 4, 60),
        (day(3), "daily", 1, 9, 80),
    ]


def test_spike_episode_spans_midnight_and_ends_at_first_non_spike_hour(run):
    feed = make_hourly_rows(max_hr=[90] * 23 + [150, 161, 90, 155])
    assert whole(run(alerts.spike_episodes, hourly_feed=feed)) == [
        ("ann", minute(23 * 60), minute(25 * 60), 2, 161, None, "critical"),
        ("ann", minute(26 * 60), minute(27 * 60), 1, 155, None, "warning"),
    ]


def test_trend_alert_replay_flags_onset_of_each_upward_trend(run):
    result_df = run(
        alerts.replay_trend_alerts,
        daily_feed=make_daily_rows(avg_hr=[60, 61, None, 50, 90]),
    )
    assert whole(result_df) == [
        ("ann", day(2), 1.0, 2, True),
        ("ann", day(3), 1.0, 2, False),
        ("ann", day(5), 7.9, 4, True),
    ]


def test_backtest_counts_rows_and_users_per_threshold(run):
    actual = whole(
        run(
            alerts.threshold_backtest,
            hourly_feed=make_hourly_rows(max_hr=[150, 160, None])
            + make_hourly_rows("bob", max_hr=[159.9]),
            daily_feed=make_daily_rows(
                total_steps=[3000] * 4, min_spo2=[90, 89.9, None, None]
            ),
        )
    )
    assert len(actual) == 21
    assert {
        ("hr_max", 150, 3, 3, 2),
        ("hr_max", 160, 3, 1, 1),
        ("hr_z", 2, 0, 0, 0),
        ("low_spo2", 90, 2, 1, 1),
        ("low_activity", 3000, 2, 0, 0),
        ("low_activity", 5000, 2, 2, 1),
    } <= set(actual)


def test_upload_validation_report_counts_each_data_line_once(run):
    # Synthetic uploads that are deliberately malformed.
    timestamp = "2025-03-09T02:30:00"
    files = [
        [
            "steps,timestamp,user_id",
            "",
            "1,2",
            f"x,{timestamp},",
            f"x,{timestamp},ann",
            f",{timestamp},ann",
        ],
        ["user_id,spo2", "", "ann,97"],
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in enumerate(files)
        for line_no, text in enumerate(file_lines, start=1)
    ]
    assert whole(run(ingest.upload_validation_report, upload_lines=lines)) == [
        (0, "heart_rate,spo2,is_sleep", True, 5, 0, 1, 1, 1, 1, 1),
        (1, "timestamp,heart_rate,steps,is_sleep", False, 2, 2, 0, 0, 0, 0, 0),
    ]


def test_validate_readings_counts_violations_using_inclusive_bounds(run):
    rows = make_reading_rows(
        ts=[minute(0)] * 3 + [minute(1)],
        received_at=[minute(1440), minute(1441), minute(-1), minute(1)],
        heart_rate=[30, 220.1, math.nan, None],
        spo2=[0, 127, 100, None],
        steps=[-1, 301, 65535, 300],
        is_sleep=[None, None, None, 0],
    )
    result_df = run(quality.validate_readings, readings=rows)
    assert whole(result_df) == [("ann", 4, 2, 1, 0, 3, 1, 2, 3, 2, 1, 1)]


def test_cleaning_audit_attributes_each_reading_to_one_stage(run):
    rows = make_reading_rows(
        heart_rate=[90, 60] + [None] * 15 + [255], spo2=[None] * 17 + [97]
    )
    assert whole(run(quality.cleaning_audit, readings=rows)) == [
        ("ann", day(1), "heart_rate", 3, 5, 5, 4, 1, 1, 8),
        ("ann", day(1), "spo2", 1, 0, 5, 0, 12, 0, 0),
    ]


def test_dedupe_keeps_latest_received_row_and_breaks_ties_by_lowest_value(run):
    rows = make_reading_rows(
        ts=[minute(n) for n in (0, 0, 1, 1, 1, 2, 2)],
        received_at=[minute(n) for n in (5, 9, 5, 5, 5, 5, 6)],
        heart_rate=[70, None, None, 80, 75, math.nan, None],
    )
    result_df = run(quality.dedupe_readings, readings=rows)
    assert collect_tuples(result_df, "ts", "heart_rate", "copies", "conflict") == [
        (minute(0), None, 2, True),
        (minute(1), 75, 3, True),
        (minute(2), None, 2, False),
    ]


def test_minute_grid_forward_fills_then_backfills_up_to_five_minutes(run):
    rows = make_reading_rows(
        ts=[minute(n) for n in (0, 0.5, 6, 12)], heart_rate=[60, 61, 255, 80]
    )
    grid_df = run(quality.resample_minute_grid, readings=rows)
    assert (
        collect_column(grid_df, "heart_rate", "minute_ts")
        == [60.5] * 6 + [None] + [80] * 6
    )
    assert collect_column(grid_df, "samples", "minute_ts") == [2] + [0] * 5 + [1] + [
        0
    ] * 5 + [1]


def test_wear_and_sleep_time_scale_with_sampling_interval(run):
    result_df = run(
        quality.cadence_adjusted_days,
        readings=make_reading_rows(is_sleep=[1, 1, 0]) * 2
        + make_reading_rows("bob", is_sleep=[None]),
        wearers=[{"user_id": "ann", "model_id": 7}],
        device_models=[{"model_id": 7, "sample_minutes": 5}],
    )
    assert whole(result_df) == [
        ("ann", day(1), 5, 3, 15 / 1440, 10),
        ("bob", day(1), 1, 1, 1 / 1440, None),
    ]


def test_resting_hr_requires_thirty_sleep_readings_and_uses_wake_date(run):
    def make_night_rows(day_offset, heart_rate, count):
        timestamps = [
            minute(1430 + n) + timedelta(days=day_offset) for n in range(count)
        ]
        return make_reading_rows(
            ts=timestamps, heart_rate=[heart_rate] * count, is_sleep=[1] * count
        )

    rows = (
        make_night_rows(0, 50, 30)
        + make_night_rows(0, 0, 5)
        + make_night_rows(1, 90, 29)
        + make_night_rows(4, 51, 30)
    )
    assert whole(run(analytics.sleeping_resting_hr, readings=rows)) == [
        ("ann", day(2), 30, 50, 0, False),
        ("ann", day(6), 30, 51, 1, True),
    ]


def test_spike_context_uses_ten_minute_time_window(run):
    rows = make_reading_rows(
        ts=[minute(n) for n in (0, 1, 1.5, 11, 11.5)],
        heart_rate=[255, 150, 70, 160, None],
        steps=[100, 20, 30, 65535, 4],
        is_sleep=[1, 0, None, 0, 1],
    )
    assert whole(run(analytics.spike_activity_context, readings=rows)) == [
        ("ann", minute(1), 150, 130, 1, False),
        ("ann", minute(11), 160, 34, 2, True),
    ]


def test_deviations_are_two_sided_and_skip_constant_metrics(run):
    feed = make_hourly_rows(
        avg_hr=[60] * 24 + [90], avg_spo2=[97] * 24 + [90], total_steps=[5] * 25
    )
    result_df = run(analytics.multi_metric_deviations, hourly_feed=feed)
    assert whole(result_df) == [("ann", day(2), 0, 4.8, -4.8, None, 2)]


def test_backfill_and_publish_handle_max_long_step_count(run):
    hourly_rows = make_hourly_rows(
        total_steps=[2**63 - 1] + [0] * 23, local_date=[day(20)] * 24
    )
    daily_rows = make_daily_rows(total_steps=[2**63 - 1], local_date=[day(25)])
    baselines = collect_column(
        run(plans.backfill_baselines, hourly_feed=hourly_rows), "step_baseline"
    )
    assert baselines == [None] * 23 + [pytest.approx(2**63 / 24)]
    assert (
        run(
            plans.publish_serving_store, hourly_feed=hourly_rows, daily_feed=daily_rows
        ).count()
        == 26
    )


def test_weekly_rhythm_ignores_nulls(run):
    feed = make_hourly_rows(
        local_date=[day(1 + 7 * n) for n in range(5)],
        local_hour=[8] * 5,
        avg_hr=[60, 62, 64, 90, None],
        total_steps=[1, 2, None, None, None],
    )
    result_df = run(analytics.weekly_rhythm, hourly_feed=feed)
    assert whole(result_df) == [("ann", 6, 8, 5, 69, 63, 1.5, None)]


def test_cohort_totals_count_distinct_users_across_weeks(run):
    feed = make_daily_rows(total_steps=[8000, 1000])
    feed += make_daily_rows("bob", total_steps=[2000], sleep_mins=[359])
    wearers = [{"user_id": "ann", "cohort": "athlete"}]
    result_df = run(analytics.cohort_weekly_report, daily_feed=feed, wearers=wearers)
    metric_columns = (
        "users",
        "user_days",
        "median_steps",
        "goal_days",
        "short_sleep_days",
    )
    assert collect_tuples(result_df, "cohort", "week_start", *metric_columns) == [
        (None, None, 2, 3, 2000, 1, 1),
        (None, day(-5), 2, 2, 5000, 1, 1),
        (None, day(2), 1, 1, 1000, 0, 0),
        ("athlete", None, 1, 2, 4500, 1, 0),
        ("athlete", day(-5), 1, 1, 8000, 1, 0),
        ("athlete", day(2), 1, 1, 1000, 0, 0),
        ("unknown", None, 1, 1, 2000, 0, 1),
        ("unknown", day(-5), 1, 1, 2000, 0, 1),
    ]


def test_personal_only_outliers_are_counted_separately_from_population_outliers(run):
    feed = make_hourly_rows(avg_hr=[50] * 24 + [65]) + make_hourly_rows(
        "bob", avg_hr=[80] * 24 + [200]
    )
    wearers = [{"user_id": "ann", "cohort": "athlete"}]
    result_df = run(analytics.personal_vs_population, hourly_feed=feed, wearers=wearers)
    assert whole(result_df) == [("athlete", 1, 1, 1, 0, 0), ("unknown", 1, 1, 0, 0, 1)]


def test_evaluation_scores_each_non_null_label_with_matching_hour(run):
    feed = make_hourly_rows(avg_hr=[60] * 24 + [90], max_hr=[150] + [None] * 24)
    labeled_hours = [
        (feed[0], 0),
        (feed[0], 0),
        (feed[0], 1),
        (feed[1], None),
        (feed[24], 1),
    ]
    labeled_hours.append((feed[2] | {"user_id": "unreported"}, 1))
    labels = [
        hour | {"label_id": n, "is_anomaly": label}
        for n, (hour, label) in enumerate(labeled_hours)
    ]
    result_df = run(
        analytics.evaluate_spike_alerts, hourly_feed=feed, hour_labels=labels
    )
    expected_scores = {
        "hr_max": (1, 2, 1, 0, 1 / 3, 0.5),
        "hr_spike": (2, 2, 0, 0, 0.5, 1),
        "hr_z": (1, 0, 1, 2, 1, 0.5),
    }
    assert whole(result_df) == [
        (rule, cohort, *scores)
        for rule, scores in expected_scores.items()
        for cohort in (None, "unknown")
    ]


def test_evaluation_returns_total_rows_for_empty_input(run):
    actual = whole(run(analytics.evaluate_spike_alerts))
    assert [row[1:] for row in actual] == [(None, 0, 0, 0, 0, None, None)] * 3


def test_dropout_requires_eleven_consecutive_timestamps_without_sensor_value(run):
    heart_rates = [70] + [None] * 10 + [255] + [math.nan] * 11 + [None] * 2
    rows = make_reading_rows(heart_rate=heart_rates) + make_reading_rows(
        ts=[minute(23)], heart_rate=[0]
    )
    assert whole(run(quality.sensor_dropouts, readings=rows)) == [
        ("ann", "heart_rate", minute(12), minute(22), 11, minute(23)),
        ("ann", "spo2", minute(0), minute(24), 25, None),
    ]


def test_readings_to_summaries_cleans_input_and_truncates_avg_steps(run):
    rows = make_reading_rows(
        ts=[minute(0), minute(1440), minute(1441)],
        heart_rate=[60, 70, 200],
        spo2=[96, None, 127],
        steps=[1, 65535, -1],
        is_sleep=[0, 1, 1],
    )
    # Heart rate medians 70 and 70, SpO2 96 and 100, steps (1 + 300) / 2, sleep (0 + 0.03) / 2.
    assert whole(run(serving.readings_to_summaries, readings=rows)) == [
        ("ann", day(2), 70, 98, 300, 0.03, None, 150, 0.02)
    ]


def test_percentiles_exclude_error_codes_and_include_duplicates(run):
    heart_rates = [0, 255, None] + [50] * 3 + [60] * 5 + [70] * 84 + [80] * 5 + [90] * 3
    rows = make_reading_rows(
        ts=[minute(0)] * 103, heart_rate=heart_rates, is_sleep=[1] * 103
    )
    rows += make_reading_rows(ts=[minute(60)], heart_rate=[220], spo2=[70])
    assert whole(run(analytics.approx_personal_ranges, readings=rows)) == [
        ("ann", "asleep", 100, 60, 70, 80),
        ("ann", "unknown", 1, 220, 220, 220),
    ]
    assert whole(run(analytics.approx_vital_percentiles, readings=rows)) == [
        ("heart_rate", 0, 100, 50, 60, 70, 80, 90),
        ("heart_rate", 1, 1, *[220] * 5),
        ("spo2", 1, 1, *[70] * 5),
    ]


def test_quarantine_reports_first_rejection_reason_per_line(run):
    noon = "2025-03-09T12:00:00"
    valid_header_file = [
        "timestamp,user_id,steps",
        f"{noon},ann,1",
        "",
        "x,,y,z",
        f"{noon},,x",
        f"{noon},a,x",
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in enumerate([valid_header_file, ["user_id", ""]])
        for line_no, text in enumerate(file_lines, 1)
    ]
    assert whole(run(ingest.upload_quarantine, upload_lines=lines)) == [
        (0, 3, "", "blank"),
        (0, 4, "x,,y,z", "wrong_width"),
        (0, 5, f"{noon},,x", "bad_key"),
        (0, 6, f"{noon},a,x", "bad_value"),
        (1, 1, "user_id", "bad_header"),
        (1, 2, "", "bad_header"),
    ]
