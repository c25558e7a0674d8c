"""Tests for streaming jobs with late data, corrections and restarts.

Their final results are checked against the reference SQL in ``test_queries_match_sql``.
"""

import os
import random
import time
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    collect_column,
    counting_input,
    day,
    make_daily_rows,
    days,
    create_df,
    make_hourly_rows,
    hours,
    minute,
    make_reading_rows,
    make_constant_readings,
    stopped_inside,
    table,
    collect_tuples,
)
from vitalframe.alerts.rules import TREND_TYPES, daily_alerts, hourly_alerts
from vitalframe.plans.day_index import DayIndex
from vitalframe.schemas import INPUT_SCHEMAS
from vitalframe.streaming import readings, reports
from vitalframe.tiers.baselines import with_baselines


@pytest.fixture
def deliver(tmp_path):
    """Write one file to the landing directory and run the job, optionally failing and restarting it."""
    landing_dir = tmp_path / "landing"
    file_ids = count()
    landing_dir.mkdir()

    def write_and_run(job, rows, fail_at=None, days_old=0):
        path = landing_dir / f"{next(file_ids)}"
        pq.write_table(table(INPUT_SCHEMAS[job.input_table], rows), path)
        os.utime(path, (time.time() - days_old * 86400,) * 2)
        if fail_at:
            with stopped_inside(fail_at), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                job.catch_up(str(landing_dir))
        job.catch_up(str(landing_dir))

    return write_and_run


def test_batch_replay_after_write_is_idempotent(spark, tmp_path, deliver):
    job = readings.LiveHourlyRollup(spark, str(tmp_path))
    deliver(job, make_reading_rows(heart_rate=[60, 255], steps=[5, 5]))
    # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    deliver(job, make_reading_rows(heart_rate=[80], received_at=[minute(1441)]))
    aggregates = collect_tuples(
        job.result(), "samples", "late_samples", "avg_hr", "total_steps"
    )
    assert aggregates == [(3, 1, 120.0, 10)]


def test_oxygen_alert_notifies_once_when_raised_and_once_when_escalated(
    spark, folder, deliver
):
    job = readings.LiveOxygenAlerts(spark, folder)
    deliver(job, make_reading_rows(spo2=[97, 92, 91]), fail_at="/notifications")
    assert collect_tuples(job.result(), "severity", "first_low_ts") == [
        ("warning", minute(1))
    ]
    deliver(job, make_reading_rows(spo2=[92, 85]), fail_at="/alerts")
    deliver(job, make_reading_rows(spo2=[0]))

    assert collect_tuples(job.notifications.read(), "event", "severity", "value") == [
        ("escalated", "critical", 85.0),
        ("raised", "warning", 91.0),
    ]
    assert collect_tuples(job.result(), "value", "first_critical_ts") == [
        (70.0, minute(0))
    ]


def test_late_reading_merges_two_wear_sessions(spark, folder, deliver):
    job = readings.LiveWearSessions(spark, folder)
    deliver(job, make_reading_rows(ts=[minute(0), minute(60), minute(91)]))
    deliver(job, make_reading_rows(ts=[minute(30)]), fail_at="/sessions")
    assert collect_tuples(job.result(), "start_ts", "samples", "next_start_ts") == [
        (minute(0), 3, minute(91)),
        (minute(91), 1, None),
    ]


def test_late_reading_updates_cleaned_rows_of_another_day(spark, folder, deliver):
    job = readings.LiveMinuteTier(spark, folder)
    deliver(job, make_reading_rows(spo2=[None, None]))
    deliver(job, make_reading_rows(ts=[minute(-3000)], spo2=[95]), fail_at="/minute")
    assert collect_column(job.result(), "spo2") == [95, 95, 95]


def test_correction_retracts_spike_alert(spark, folder, deliver):
    job = reports.LiveSpikeAlerts(spark, folder)
    deliver(job, make_hourly_rows(report_id=[5, 6], max_hr=[170, 155]))
    deliver(
        job, make_hourly_rows(report_id=[7, 1], max_hr=[None, 90]), fail_at="/alerts"
    )
    assert collect_column(job.result(), "value") == [155]


def test_selects_latest_day_by_date_not_arrival_order(spark, folder, deliver):
    job = reports.LiveSummaries(spark, folder)
    daily_rows = make_daily_rows(total_steps=list(range(10)))
    deliver(job, daily_rows[5:])
    deliver(job, daily_rows[:5])
    assert collect_tuples(job.result(), "last_updated", "seven_day_avg_steps") == [
        (day(10), 6)
    ]


def test_loads_month_old_file_exactly_once(spark, folder, deliver):
    job = readings.LiveHourlyRollup(spark, folder)
    deliver(job, make_reading_rows(spo2=[97]))
    deliver(job, make_reading_rows(spo2=[80]), days_old=31)
    deliver(job, [])
    assert collect_tuples(job.result(), "samples", "min_spo2") == [(2, 80.0)]


def test_deduplication_recovers_from_mid_batch_failure(spark, folder, deliver):
    job = readings.LiveDeduplication(spark, folder)
    deliver(job, make_reading_rows(steps=[1, None]))
    deliver(job, make_reading_rows(steps=[2, None, 3]) * 2, fail_at="/readings")
    assert collect_column(job.result(), "steps", "ts") == [1, 2, None, 3]


def test_deduplication_shuffles_each_reading_once(spark, folder):
    job = readings.LiveDeduplication(spark, folder)
    df = make_constant_readings(spark, 5000)
    job.apply(make_constant_readings(spark, 90), 0)
    with counting_input(spark) as io_metrics:
        job.apply(df, 1)
    assert io_metrics.shuffled < 1.2 * df.count()
    assert_same_rows(job.result(), df.drop("received_at"))


def test_daily_rollup_recovers_from_failure_during_correction(spark, folder, deliver):
    job = reports.LiveDailyRollup(spark, folder)
    deliver(job, make_hourly_rows(total_steps=[10, 20], max_hr=[180, 90]))
    deliver(
        job,
        make_hourly_rows(report_id=[9], total_steps=[5], max_hr=[70]),
        fail_at="/days",
    )
    assert collect_tuples(job.result(), "total_steps", "max_hr") == [(25, 90.0)]


def test_trend_alerts_recover_from_failure_between_report_and_alert_writes(
    spark, folder, deliver
):
    job = reports.LiveTrendAlerts(spark, folder)
    low_activity_rows = make_daily_rows(total_steps=[100] * 6)
    deliver(job, low_activity_rows[:5])
    deliver(job, low_activity_rows[5:], fail_at="/alerts")
    assert collect_column(job.result(), "local_date") == [day(4), day(5), day(6)]


def test_late_hour_recomputes_only_affected_spikes_across_long_gap(
    spark, folder, deliver
):
    rows = make_hourly_rows(avg_hr=[60 + n % 7 for n in range(720)], max_hr=[155] * 720)
    for row in rows[300:]:
        row["local_date"] += day(101) - day(1)
    late_row = rows.pop(290) | {"avg_hr": 190}
    job = reports.LiveSpikeAlerts(spark, folder)
    deliver(job, rows)
    deliver(job, [late_row], fail_at="/days")

    expected_df = hourly_alerts(with_baselines(hours(spark, *rows, late_row)))
    assert_same_rows(job.result(), expected_df.select(job.result().columns))
    days_read_df = DayIndex(spark, f"{folder}/days", 167).days_around(
        hours(spark), batch=1
    )
    assert (
        collect_column(days_read_df, "affected", "local_date")
        == [False] * 7 + [True] * 9
    )


def test_incremental_trend_alerts_match_full_recompute(spark, folder):
    rng = random.Random(2)
    job = reports.LiveTrendAlerts(spark, folder)
    all_rows = []
    for batch_id, day_numbers in enumerate(
        [range(1, 70), range(58, 72), range(72, 99), [5, 95], [99]]
    ):
        batch_rows = [
            {
                "user_id": str(user),
                "report_id": batch_id,
                "local_date": day(day_number),
                "avg_hr": rng.choice([None, 60, 70]),
                "total_steps": rng.choice([None, 100, 3000 + 200 * user, 3500]),
                "sleep_mins": rng.choice([None, 300, 360 + 5 * user, 370]),
            }
            for user in range(40)
            for day_number in day_numbers
            if rng.random() < 0.8
        ]
        job.apply(create_df(spark, INPUT_SCHEMAS["daily_feed"], batch_rows), batch_id)
        all_rows += batch_rows
        expected_df = daily_alerts(days(spark, *all_rows), types=TREND_TYPES)
        assert_same_rows(job.result(), expected_df.select(job.result().columns))


@pytest.mark.parametrize(
    "kind",
    [reports.LiveTrendAlerts, reports.LiveSpikeAlerts, readings.LiveWearSessions],
)
def test_rows_read_per_batch_do_not_grow_with_history(spark, folder, monkeypatch, kind):
    # Use a single bucket, since this many users would touch every bucket anyway.
    monkeypatch.setattr("vitalframe.sources.batch_tables.DEFAULT_USER_BUCKETS", 1)

    def make_batch(start_day, end_day):
        """Generate one row every six hours for 200 users over days [start_day, end_day)."""
        ts_expr = "TIMESTAMP_NTZ '2025-03-09' + floor(id / 200) * INTERVAL 6 HOURS"
        df = spark.range(800 * start_day, 800 * end_day).selectExpr(
            *(
                "string(pmod(id, 200)) AS user_id",
                f"{ts_expr} AS ts",
                "ts AS received_at",
            ),
            *("id AS report_id", "date(ts) AS local_date", "hour(ts) AS local_hour"),
        )
        return df.to(INPUT_SCHEMAS[kind.input_table])

    rows_read = []
    for history_days in (63, 630):
        job = kind(spark, f"{folder}/{history_days}")
        job.apply(make_batch(-history_days, 0), 0)
        with counting_input(spark) as io_metrics:
            job.apply(make_batch(0, 1), 1)
        rows_read.append(io_metrics.rows)
    assert 0 < rows_read[1] < 1.1 * rows_read[0]
