"""Tests for batch job outputs, failure recovery and idempotency."""

import csv
import json
import os
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import HEADER, USERS
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_column,
    counting_input,
    day,
    make_daily_rows,
    days,
    get_file_mtimes,
    create_df,
    make_hourly_rows,
    hours,
    minute,
    make_reading_rows,
    readings,
    records,
    run_sql,
    make_constant_readings,
    stopped_inside,
    collect_tuples,
)
from vitalframe import Range, Settings
from vitalframe.alerts.rules import daily_alerts
from vitalframe.figures import Figures
from vitalframe.plans import queries
from vitalframe.plans.audit import audit_tiers
from vitalframe.plans.exports import export_readings
from vitalframe.plans.insights import run_end_to_end
from vitalframe.plans.merges import AlertStore, BaselineStore, ReportStore
from vitalframe.plans.processing import Tiers, build_tiers, ensure_tiers
from vitalframe.plans.publishing import ServingStore
from vitalframe.plans.refresh import IncrementalTiers
from vitalframe.schemas import (
    DAILY_REPORTS_SCHEMA,
    DAILY_TIER_SCHEMA,
    HOURLY_REPORTS_SCHEMA,
)
from vitalframe.serving import duckdb_sql as serving_sql
from vitalframe.serving.documents import JSON_KEYS
from vitalframe.tiers.baselines import with_baselines
from vitalframe.tiers.cleaning import clean
from vitalframe.tiers.rollups import daily_tier, build_hourly_tier


def test_ensure_tiers_resumes_interrupted_run_and_is_idempotent(spark, folder):
    readings_df = readings(spark, steps=[5] * 100)
    tiers = Tiers.at(spark, folder)
    with stopped_inside("/daily"), pytest.raises(Stopped):
        ensure_tiers(readings_df, tiers)
    assert ensure_tiers(readings_df, tiers) == ["daily"]

    mtimes_before = get_file_mtimes(folder)
    assert ensure_tiers(readings_df, tiers) == []
    assert get_file_mtimes(folder) == mtimes_before
    assert collect_tuples(tiers.totals(), "row_count", "total_steps") == [
        (1, 500),
        (2, 500),
        (100, 500),
    ]


def test_stale_tiers_from_previous_run_are_rebuilt(spark, folder):
    tiers = Tiers.at(spark, folder)
    newer_df = readings(spark, steps=[7])
    assert build_tiers(readings(spark, steps=[1, 1]), tiers) == 2
    build_tiers(newer_df, tiers, only=["minute"])
    assert ensure_tiers(newer_df, tiers) == ["hourly", "daily"]
    assert collect_column(tiers.daily.read(), "total_steps") == [7]


def test_copied_tiers_are_complete_regardless_of_mtimes(spark, tmp_path):
    readings_df = readings(spark, steps=[5])
    build_tiers(readings_df, Tiers.at(spark, str(tmp_path / "first")))
    for copy_name, tier_names in (
        ("whole", Tiers._fields),
        ("coarse", ("hourly", "daily")),
    ):
        for age, tier_name in enumerate(tier_names):
            shutil.copytree(
                tmp_path / "first" / tier_name, tmp_path / copy_name / tier_name
            )
            os.utime(tmp_path / copy_name / tier_name / "_SUCCESS", (0, 1000 - age))
        mtimes_before = get_file_mtimes(tmp_path / copy_name)
        assert (
            ensure_tiers(readings_df, Tiers.at(spark, str(tmp_path / copy_name))) == []
        )
        assert get_file_mtimes(tmp_path / copy_name) == mtimes_before


def test_changed_input_invalidates_stored_alerts(spark, folder):
    assert (
        run_end_to_end(readings(spark, spo2=[98, 97]), folder).alerts.read().isEmpty()
    )
    low_spo2_df = readings(spark, spo2=[98, 80])
    assert collect_column(
        run_end_to_end(low_spo2_df, folder).alerts.read(), "value"
    ) == [80]

    mtimes_before = get_file_mtimes(folder)
    run_end_to_end(low_spo2_df.repartition(2), folder)
    assert get_file_mtimes(folder) == mtimes_before


def test_audit_detects_missing_days_and_days_made_stale_by_another_day(spark, folder):
    initial_rows = make_reading_rows(spo2=[None]) + make_reading_rows(
        "bob", spo2=[97, 97], ts=[minute(0)] * 2
    )
    late_rows = make_reading_rows(spo2=[95], ts=[minute(1440)])
    tiers = Tiers.at(spark, folder)
    build_tiers(readings(spark, *initial_rows), tiers, only=["minute", "hourly"])
    mtimes_before = get_file_mtimes(folder)
    audit_df = audit_tiers(readings(spark, *initial_rows, *late_rows), tiers)
    assert collect_tuples(audit_df, *audit_df.columns) == [
        ("daily", "ann", day(1), 0, 1, "missing"),
        ("daily", "ann", day(2), 0, 1, "missing"),
        ("daily", "bob", day(1), 0, 1, "missing"),
        ("hourly", "ann", day(1), 1, 1, "stale"),
        ("hourly", "ann", day(2), 0, 1, "missing"),
        ("hourly", "bob", day(1), 1, 1, "current"),
        ("minute", "ann", day(1), 1, 1, "stale"),
        ("minute", "ann", day(2), 0, 1, "missing"),
        ("minute", "bob", day(1), 2, 2, "current"),
    ]
    assert get_file_mtimes(folder) == mtimes_before


def test_audit_compares_rows_only_for_days_with_mismatched_digests(spark, folder):
    readings_df = make_constant_readings(spark, 10 * 1440)
    tiers = Tiers.at(spark, folder)
    error_expr = "CASE string(ts) WHEN '2025-03-10 01:00:00' THEN 1e-10"
    error_expr += " WHEN '2025-03-11 01:00:00' THEN 3e-9 ELSE 0 END"
    cleaned_df = clean(readings_df).withColumnRenamed("spo2", "exact")
    tiers.minute.write(cleaned_df.selectExpr("*", f"exact + {error_expr} AS spo2"))
    with counting_input(spark) as metrics:
        audit_df = audit_tiers(readings_df, tiers).filter("tier = 'minute'")
        statuses = collect_column(audit_df, "status", "user_id", "local_date")
    assert statuses == (["current"] * 2 + ["stale"] + ["current"] * 7) * 2
    assert metrics.shuffled < 2 * readings_df.count()


def test_minute_tier_writes_one_file_per_small_date_partition(spark, folder):
    tiers = Tiers.at(spark, folder)
    build_tiers(readings(spark, steps=[1] * 1500), tiers)
    file_partitions = sorted(
        file.parts[-3:-1] for file in Path(folder).glob("*/local_date=*/part-*")
    )
    assert file_partitions == [("minute", f"local_date={day(n)}") for n in (1, 2)]
    assert collect_tuples(tiers.daily.read(), "local_date", "total_steps") == [
        (day(1), 1440),
        (day(2), 60),
    ]
    assert tiers.unfinished() == []


def test_restart_reuses_completed_stages_unless_settings_change(spark, folder):
    readings_df = readings(spark, heart_rate=[155] * 60 + [170] * 60, spo2=[92] * 120)
    with stopped_inside("/alerts"), pytest.raises(Stopped):
        run_end_to_end(readings_df, folder)
    mtimes_before = get_file_mtimes(f"{folder}/daily")
    insights = run_end_to_end(readings_df, folder)

    assert get_file_mtimes(f"{folder}/daily") == mtimes_before
    assert pq.read_table(f"{folder}/alerts")["value"].to_pylist() == [170, 155, 92]
    assert collect_column(insights.summaries.read(), "avg_hr_today") == [162.5]

    run_end_to_end(readings_df, folder, Settings(heart_rate_range=Range(30, 140)))
    assert collect_column(insights.alerts.read(), "value") == [92]


def test_exports_are_partitioned_by_user_and_sorted_by_time(spark, folder):
    export_readings(readings(spark, *make_reading_rows("gone", steps=[1])), folder)
    rows = [
        row
        for user in USERS
        for row in make_reading_rows(user, ts=[minute(1.01), minute(0)])
    ]
    export_readings(readings(spark, *rows), folder)

    timestamps_by_user = {}
    for user_dir in Path(folder, "per_user").glob("user=*"):
        lines = []
        for part_file in sorted(user_dir.glob("*.csv")):
            with part_file.open(newline="", encoding="utf-8") as file:
                header, *body = csv.reader(file)
            assert ",".join(header) == HEADER
            lines += body
        (user,) = {line[0] for line in lines}
        timestamps_by_user[user] = [line[1] for line in lines]
    assert timestamps_by_user == dict.fromkeys(
        USERS, ["2025-03-09T00:00:00", "2025-03-09T00:01:00.6"]
    )


def to_json_value(value):
    if isinstance(value, dict):
        return {
            JSON_KEYS.get(key, key): to_json_value(item) for key, item in value.items()
        }
    if isinstance(value, list):
        return [to_json_value(item) for item in value]
    return value.isoformat() if isinstance(value, date) else value


def test_exported_documents_match_reference_sql(spark, odd_tables):
    exported = records(queries.export_user_documents(spark, odd_tables))
    documents = {
        (row["user_id"], row["kind"]): json.loads(row["document"]) for row in exported
    }
    entry_counts = {(row["user_id"], row["kind"]): row["entries"] for row in exported}

    profiles = to_json_value(run_sql(odd_tables, serving_sql.PROFILES).to_pylist())
    assert len(exported) == 3 * len(profiles)
    for profile in profiles:
        user = profile["user_id"]
        document = documents[user, "profile"]
        assert document["summary"].pop("user_id") == user
        for alert in document["alerts"]:
            assert alert.pop("message")
            assert alert.pop("user_id") == user
        assert document == profile
        assert entry_counts[user, "profile"] == profile["alert_count"]
        assert entry_counts[user, "daily"] == documents[user, "daily"]["days"]
        assert entry_counts[user, "trend"] == 4
    for row in to_json_value(run_sql(odd_tables, serving_sql.RECENT_DAYS).to_pylist()):
        assert (
            documents[row.pop("user_id"), "daily"]["data"][row.pop("recency") - 1]
            == row
        )
    for row in to_json_value(run_sql(odd_tables, serving_sql.TRENDS).to_pylist()):
        assert (
            documents[row.pop("user_id"), "trend"]["trends"][row.pop("metric")] == row
        )


def test_publish_upserts_changed_documents_and_expires_stale_ones(spark, folder):
    store = ServingStore(spark, folder)
    hourly_df = with_baselines(hours(spark, max_hr=[100]))
    idle_rows = make_daily_rows("idle", min_spo2=[99])
    store.publish(Figures(hourly_df, days(spark, *idle_rows, min_spo2=[80])), 1, day(2))
    assert store.read().filter("collection IN ('alerts', 'summaries')").count() == 3

    corrected = Figures(hourly_df, days(spark, *idle_rows, min_spo2=[99, 98]))
    store.publish(corrected, 2, day(15))
    assert collect_tuples(
        store.read(), "collection", "user_id", "entry", "release"
    ) == [
        ("daily", "ann", "2025-03-09", 2),
        ("daily", "ann", "2025-03-10", 2),
        ("daily", "idle", "2025-03-09", 1),
        ("hourly", "ann", "2025-03-09/0", 1),
        ("summaries", "ann", "latest", 2),
    ]


def test_store_read_shuffles_only_documents_with_updated_keys(spark, folder):
    store = ServingStore(spark, folder)
    hourly_df = with_baselines(hours(spark))
    unchanged_rows = [
        row
        for user in range(200)
        for row in make_daily_rows(str(user), min_spo2=[99] * 30)
    ]
    for release, spo2 in enumerate((98, 97), start=1):
        store.publish(
            Figures(hourly_df, days(spark, *unchanged_rows, min_spo2=[spo2, 99])),
            release,
            day(99),
        )
    with counting_input(spark) as metrics:
        entries = collect_tuples(store.read(), "release", "user_id", "entry")
    assert len(entries) == len(unchanged_rows) + 2
    assert entries[-2:] == [(1, "ann", "2025-03-10"), (2, "ann", "2025-03-09")]
    assert metrics.shuffled < len(unchanged_rows) / 4


def test_whole_rows_mode_matches_default_when_hot_keys_are_sharded(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr("vitalframe.tiers.feeds.ROWS_PER_SHARD", 50)
    expected, actual = (
        Figures.from_feeds(spark, odd_tables, whole_rows=enabled)
        for enabled in (False, True)
    )
    assert_same_rows(actual.hourly, expected.hourly)
    assert_same_rows(actual.daily, expected.daily)


def test_incremental_refresh_matches_full_rebuild_and_limits_rewrites(spark, folder):
    def make_20_minute_rows(user_id, rates):
        return make_reading_rows(
            user_id, ts=[minute(20 * n) for n in range(900)], heart_rate=rates
        )

    rates_with_gaps = [None if n % 40 > 20 else 60 + n % 17 for n in range(900)]
    initial_rows = make_20_minute_rows("ann", rates_with_gaps) + make_20_minute_rows(
        "bob", rates_with_gaps
    )
    late_rows = make_reading_rows(ts=[minute(20 * 109 + 1)], heart_rate=[200])
    tiers = IncrementalTiers(spark, folder)
    tiers.apply(readings(spark, *initial_rows), 1)
    with stopped_inside("/hourly"), pytest.raises(Stopped):
        tiers.apply(readings(spark, *late_rows), 2)
    assert tiers.applied_loads() == [1]

    tiers.apply(readings(spark), 3)
    mtimes_before = get_file_mtimes(folder)
    tiers.apply(readings(spark, *late_rows), 2)
    assert get_file_mtimes(folder) == mtimes_before
    assert tiers.applied_loads() == [1, 2, 3]

    minute_df = clean(readings(spark, *initial_rows, *late_rows))
    assert_same_rows(tiers.minute.read(), minute_df)
    assert_same_rows(tiers.hourly.read(), build_hourly_tier(minute_df))
    assert_same_rows(
        tiers.daily.read(),
        daily_tier(build_hourly_tier(minute_df)).select(DAILY_TIER_SCHEMA.names),
    )
    assert collect_column(tiers.minute.written_by(2), "user_id") == ["ann"] * 22
    assert collect_column(tiers.daily.written_by(2), "local_date") == [
        day(n) for n in range(2, 10)
    ]


def test_merge_ignores_stale_and_duplicate_reports(spark, folder):
    def make_batch(report_ids, steps):
        return create_df(
            spark,
            DAILY_REPORTS_SCHEMA,
            make_daily_rows(report_id=report_ids, total_steps=steps),
        )

    store = ReportStore.daily(spark, folder)
    store.merge(make_batch([5, 6, 7], [50, 60, 70]), 1)
    store.merge(make_batch([4, 6, 8, 9], [40, 60, None, 90]), 2)
    assert collect_tuples(
        store.read(), "report_id", "total_steps", "stored_in_load"
    ) == [
        (5, 50, 1),
        (6, 60, 1),
        (8, None, 2),
        (9, 90, 2),
    ]


def test_refresh_raises_updates_and_withdraws_alerts(spark, folder):
    store = AlertStore(spark, folder)
    store.refresh(daily_alerts(days(spark, min_spo2=[92, 92, 92, 99])), 1)
    for refresh_id in (2, 3):
        store.refresh(daily_alerts(days(spark, min_spo2=[92, 80, 99, 91])), refresh_id)

    statuses = collect_column(store.outcome(2), "status", "local_date")
    assert statuses == ["unchanged", "changed", "withdrawn", "raised"]
    assert collect_column(store.table.read(), "value", "local_date") == [92, 80, 91]
    assert collect_column(store.outcome(3), "status") == ["unchanged"] * 3
    assert [store.notifications(refresh_id).count() for refresh_id in (2, 3)] == [3, 0]
    assert store.table.written_by(3).isEmpty()


def test_backfill_overwrites_only_partitions_in_date_range(spark, folder):
    def make_reports(heart_rate):
        return create_df(
            spark, HOURLY_REPORTS_SCHEMA, make_hourly_rows(avg_hr=[heart_rate] * 72)
        )

    store = BaselineStore(spark, folder)
    store.rebuild(make_reports(60))
    last_partition_path = f"{store.dataset.path}/local_date={day(3)}"
    mtimes_before = get_file_mtimes(last_partition_path)
    for _ in range(2):
        store.backfill(make_reports(80), day(2), day(2))

    assert get_file_mtimes(last_partition_path) == mtimes_before
    baselines = collect_column(
        store.dataset.read(), "hr_baseline", "local_date", "local_hour"
    )
    assert baselines == [None] * 23 + [60] + [80] * 24 + [60] * 24
    with pytest.raises(ValueError, match="lies after"):
        store.backfill(make_reports(80), day(2), day(1))
