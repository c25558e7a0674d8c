"""Tests for report reconciliation: streaming interval join, late data, state and batch parity."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    day,
    make_daily_rows,
    create_df,
    make_hourly_rows,
    write_landing_file,
    minute,
    make_reading_rows,
    run_sql,
    stopped_inside,
    collect_tuples,
)
from vitalframe.quality.conflicts import reconcile_reports
from vitalframe.quality.duckdb_sql import REPORT_VERDICTS
from vitalframe.schemas import INPUT_SCHEMAS
from vitalframe.settings import DEFAULTS
from vitalframe.sources.tables import read_table
from vitalframe.streaming.conflicts import LiveReportConflicts

INPUT_TABLE_NAMES = LiveReportConflicts.input_tables


@pytest.fixture
def deliver(spark, folder):
    """Return a helper that lands rows and runs a new job, optionally after an injected failure."""

    def run_job(settings=DEFAULTS, fail_at=None, **tables):
        for name, rows in tables.items():
            write_landing_file(f"{folder}/landing/{name}", name, rows)
        if fail_at:
            with stopped_inside(fail_at), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                LiveReportConflicts(spark, folder, settings).catch_up(
                    f"{folder}/landing"
                )
        job = LiveReportConflicts(spark, folder, settings)
        job.catch_up(f"{folder}/landing")
        return job

    return run_job


def collect_ann_statuses(job):
    return collect_tuples(
        job.result().filter("user_id = 'ann'"),
        "feed",
        "samples",
        "sampled_hr",
        "status",
    )


def test_join_handles_either_arrival_order_and_late_rows_after_state_eviction(deliver):
    report = make_hourly_rows(report_id=[5], avg_hr=[80.2])
    job = deliver(hourly_feed=report)
    assert collect_ann_statuses(job) == [("hourly", 0, None, "unmatched")]

    # The last sample falls in the 24th hour of a day that DST shortens in the session time zone.
    samples = make_reading_rows(
        ts=[minute(0), minute(60), minute(1439)], heart_rate=[70.2, 0, None]
    )
    job = deliver(readings=samples, hourly_feed=report, fail_at="/verdicts")
    assert collect_ann_statuses(job) == [("hourly", 1, 70.2, "agreed")]

    job = deliver(
        daily_feed=make_daily_rows(avg_hr=[60.2])
        + make_daily_rows("bob", local_date=[day(20)]),
        readings=make_reading_rows("bob", ts=[minute(19 * 1440)]),
    )
    assert collect_ann_statuses(job) == [
        ("daily", 3, 50.1, "conflict"),
        ("hourly", 1, 70.2, "agreed"),
    ]
    assert job.state_rows == (8, 2)

    revisions = make_hourly_rows(report_id=[6, 4], local_hour=[0, 0], avg_hr=[None, 99])
    job = deliver(
        readings=make_reading_rows(heart_rate=[80.4]),
        hourly_feed=revisions,
        fail_at="/log",
    )
    assert collect_ann_statuses(job) == [
        ("daily", 4, 60.2, "agreed"),
        ("hourly", 2, 75.3, "unknown"),
    ]
    assert job.state_rows[-1] == 2


def test_streaming_result_matches_batch_join_after_each_delivery(spark, deliver):
    rng = random.Random(5)
    delivered = {name: [] for name in INPUT_TABLE_NAMES}
    settings = replace(DEFAULTS, join_horizon_hours=47)

    def make_row(hour):
        report_id = rng.randrange(6)
        return {
            "user_id": rng.choice("ab"),
            "ts": minute(60 * hour + rng.randrange(60)),
            "heart_rate": rng.choice([None, 60.1, 70.2, 255]),
            "local_date": day(hour // 24 + 1),
            "local_hour": hour % 24,
            "report_id": report_id,
            "avg_hr": [None, 50.1, 60.2, 70.1, 80.2, 116.8][report_id],
        }

    # End each delivery on the last hour of a day so the watermark falls exactly on midnight.
    for num_days in (3, 4, 4, 6):
        hours = [*rng.choices(range(24 * num_days), k=120), 24 * num_days - 1]
        tables = {
            name: [*map(make_row, hours[-size:])]
            for name, size in zip(INPUT_TABLE_NAMES, (121, 60, 6))
        }
        job = deliver(settings, **tables)
        for name in INPUT_TABLE_NAMES:
            delivered[name] += tables[name]
        input_dfs = (
            create_df(spark, INPUT_SCHEMAS[name], delivered[name])
            for name in INPUT_TABLE_NAMES
        )
        assert_same_rows(job.result(), reconcile_reports(*input_dfs))
    assert len(set(collect_tuples(job.result(), "status"))) == 4


def test_backlog_adds_only_open_days_to_state(spark, deliver, monkeypatch):
    monkeypatch.setattr("vitalframe.streaming.conflicts.BACKLOG_PERIODS", 100)
    reports = make_hourly_rows(avg_hr=[70] * 480)
    samples = make_reading_rows(
        ts=[minute(60 * n) for n in range(480)], heart_rate=[65, 85] * 240
    )
    deliver(hourly_feed=reports[:2], readings=samples[1:3])
    job = deliver(hourly_feed=reports[2:], readings=samples)
    assert max(job.state_rows) == 4 + 2 * 72

    late_samples = [samples[0], samples[-1]]
    job = deliver(readings=late_samples)
    delivered = zip(
        INPUT_TABLE_NAMES, (samples[1:3] + samples + late_samples, reports, [])
    )
    input_dfs = (
        create_df(spark, INPUT_SCHEMAS[name], rows) for name, rows in delivered
    )
    assert_same_rows(job.result(), reconcile_reports(*input_dfs))


def test_batch_reconciliation_matches_reference_sql(spark, odd_tables):
    input_dfs = (read_table(spark, odd_tables, name) for name in INPUT_TABLE_NAMES)
    assert_same_rows(
        reconcile_reports(*input_dfs), run_sql(odd_tables, REPORT_VERDICTS)
    )
