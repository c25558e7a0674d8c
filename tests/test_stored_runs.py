"""Tests for persisted bucketed releases, control totals and extra upload fields."""

import re
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    Stopped,
    assert_same_rows,
    counting_input,
    day,
    create_df,
    losing_shuffle_output,
    minute,
    get_physical_plan,
    readings,
    records,
    stopped_inside,
    collect_tuples,
)
from vitalframe.cli import main
from vitalframe.figures import Figures
from vitalframe.ingest.extras import ExtraFields
from vitalframe.operators import series
from vitalframe.plans import control_totals, processing
from vitalframe.plans.bucketed import BucketedTiers
from vitalframe.plans.control_totals import (
    ControlTotalsError,
    build_checked_tiers,
    recompute_totals,
)
from vitalframe.plans.processing import Tiers, build_tiers
from vitalframe.schemas import INPUT_SCHEMAS
from vitalframe.serving.users import get_recent_days, build_overviews, trends
from vitalframe.sources.tables import read_table


def collect_by_tier(report):
    return {row.pop("tier"): row for row in records(report.read())}


def test_bucketed_tiers_serve_same_rows_without_shuffle_after_catalog_reset(
    spark, odd_tables, tmp_path
):
    folder = str(tmp_path / "it's here")
    unbucketed = Figures.from_feeds(spark, odd_tables)
    path_args = ["--input", odd_tables, "--output", folder]
    main(["bucket", *path_args, "--source=feeds", "--buckets=5"], spark)
    for table in spark.catalog.listTables(pattern="vitalframe_*"):
        spark.sql(f"DROP TABLE {table.name}")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    bucketed = BucketedTiers(session, folder).figures()

    assert_same_rows(bucketed.summaries(), unbucketed.summaries())
    assert_same_rows(bucketed.alerts(), unbucketed.alerts())
    views = [
        build_overviews(bucketed.hourly, bucketed.daily),
        get_recent_days(bucketed.daily),
        bucketed.alerts(),
    ]
    assert not any(
        "Exchange" in get_physical_plan(view)
        for view in [*views, trends(bucketed.daily)]
    )
    assert len(list(Path(folder).glob("*/daily/part-*"))) <= 5

    user_figures = bucketed.of_user("ann ")
    overview_df = build_overviews(user_figures.hourly, user_figures.daily)
    assert set(
        re.findall(
            r"SelectedBucketsCount: (\d+) out of 5", get_physical_plan(overview_df)
        )
    ) == {"1"}
    assert collect_tuples(overview_df, "user_id") == [("ann ",)]


def test_publish_is_atomic_and_can_change_bucket_count(spark, odd_tables, folder):
    tiers = BucketedTiers(spark, folder)
    figures = Figures.from_feeds(spark, odd_tables)
    with pytest.raises(ValueError, match="nothing has been published"):
        tiers.figures()
    tiers.publish(figures.of_user("ann"), buckets=2)
    first_release = tiers.figures()
    empty_figures = replace(
        first_release,
        hourly=first_release.hourly.limit(0),
        daily=first_release.daily.limit(0),
    )
    with stopped_inside("/releases"), pytest.raises(Stopped):
        tiers.publish(empty_figures, buckets=3)
    assert collect_tuples(tiers.figures().users(), "*") == [("ann",)]
    tiers.publish(empty_figures, buckets=3)
    assert collect_tuples(tiers.figures().users(), "*") == []
    assert collect_tuples(first_release.users(), "*") == [("ann",)]


def test_control_totals_match_recomputed_totals_without_extra_scan(
    spark, odd_tables, folder, monkeypatch
):
    monkeypatch.setattr(series, "MIN_BLOCK_ROWS", 200)
    duplicates_df = readings(spark, ts=[minute(90)] * 600, steps=[999] * 600)
    readings_df = read_table(spark, odd_tables, "readings").unionByName(duplicates_df)
    with counting_input(spark) as unchecked_metrics:
        build_tiers(readings_df, Tiers.at(spark, folder))
    with counting_input(spark) as checked_metrics:
        report = build_checked_tiers(readings_df, folder)
    assert checked_metrics.rows == unchecked_metrics.rows > 0
    assert collect_by_tier(report) == recompute_totals(
        readings_df, Tiers.at(spark, folder)
    )
    assert report.run() == Tiers.at(spark, folder).daily.run()


def test_data_loss_fails_run_but_still_writes_report(spark, folder, monkeypatch):
    original_daily_tier = processing.daily_tier
    monkeypatch.setattr(
        processing,
        "daily_tier",
        lambda hourly_df: original_daily_tier(hourly_df.limit(1)),
    )
    readings_df = readings(spark, ts=[minute(0), minute(60)], steps=[7, 7])
    with pytest.raises(
        ControlTotalsError, match="^total_steps is 7 in daily, but 14 in raw$"
    ):
        build_checked_tiers(readings_df, folder, file_format="csv")
    report_df = spark.read.csv(
        f"{folder}/report", control_totals.REPORT_SCHEMA, header=True
    )
    assert ("daily", 7, day(1)) in collect_tuples(
        report_df, "tier", "total_steps", "last_date"
    )


def test_stage_retry_does_not_cause_control_total_mismatch(spark, small_tables, folder):
    with losing_shuffle_output(spark) as session:
        readings_df = read_table(session, small_tables, "readings")
        report = build_checked_tiers(readings_df, folder)
    assert collect_by_tier(report) == recompute_totals(
        readings_df, Tiers.at(spark, folder)
    )


def test_empty_input_reports_zero_totals_for_all_four_tiers(spark, folder):
    report_df = build_checked_tiers(readings(spark), folder).read().drop("tier")
    assert (
        collect_tuples(report_df, "*") == [(0, 0, 0, 0, 0, None, None, None, None)] * 4
    )


def test_extra_fields_round_trip_as_raw_text_and_typed_values(spark, folder):
    lines = [
        '\ufeffsteps,battery,battery,,worn,synced,"a,b",spare',
        "x,007,1,9223372036854775808,true,2025-03-09T02:30:00,true,",
        ',-1,1.50,NaN,,2025-03-09T02:31:00,"1",""',
        '"steps",battery,battery,,worn,synced,"a,b",spare',
        "too,few",
    ]
    files = [lines, ["user_id,note"], ["Steps,note", "1,2"]]
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in enumerate(files)
        for line_no, text in enumerate(file_lines, 1)
    ]
    extras = ExtraFields.at(spark, folder)
    extras.write(create_df(spark, INPUT_SCHEMAS["upload_lines"], rows))
    assert collect_tuples(extras.profiles.read(), "*") == [
        (0, 2, "battery", "integer", 2),
        (0, 3, "battery", "number", 2),
        (0, 4, "", "number", 2),
        (0, 5, "worn", "boolean", 1),
        (0, 6, "synced", "timestamp", 2),
        (0, 7, "a,b", "text", 2),
        (0, 8, "spare", "empty", 0),
        (1, 2, "note", "empty", 0),
    ]
    raw_values = [
        text
        for *_, text in collect_tuples(
            extras.read(), "line_no", "column_no", "value_text"
        )
    ]
    assert raw_values[:7] == [*lines[1].split(",")[1:7], None]
    assert raw_values[7:] == [
        "-1",
        "1.50",
        "NaN",
        None,
        "2025-03-09T02:31:00",
        "1",
        None,
    ]
    typed_df = extras.per_line().selectExpr(
        "variant_get(extras, '$.battery', 'int') AS battery",
        "variant_get(extras, '$.synced', 'timestamp_ntz') AS synced",
    )
    assert collect_tuples(typed_df, "*") == [(-1, minute(151)), (7, minute(150))]
