"""Tests that partition counts, shuffle volume and output size stay proportional to the input."""

import gzip
from pathlib import Path

from tests.odd_tables import HEADER
from tests.support import (
    assert_same_rows,
    collect_column,
    counting_input,
    minute,
    get_physical_plan,
    readings,
    make_constant_readings,
    collect_tuples,
)
from vitalframe.operators import sizing
from vitalframe.plans.exports import export_readings
from vitalframe.plans.queries import export_by_user
from vitalframe.plans.refresh import IncrementalMinuteTier
from vitalframe.quality.repairs import deduplicate_readings, resample_to_minutes
from vitalframe.session import preferring
from vitalframe.tiers.cleaning import clean


def test_clean_scales_partitions_with_row_count(spark, monkeypatch):
    readings_df = make_constant_readings(spark, 100, users=20)
    expected = clean(readings_df).toArrow()
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    assert clean(readings_df).rdd.getNumPartitions() == 20
    assert_same_rows(clean(readings_df), expected)


def test_deduplication_does_not_sort_or_aggregate_before_shuffle(spark):
    deduped_df = deduplicate_readings(
        make_constant_readings(spark, 90).union(make_constant_readings(spark, 1))
    )
    _, before_shuffle = get_physical_plan(deduped_df).split("Exchange")
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle
    assert (
        collect_tuples(deduped_df, "copies", "conflict")
        == [(1, False)] * 178 + [(2, False)] * 2
    )


def test_resample_shuffles_once_and_fills_across_midnight_and_empty_days(spark):
    sparse_df = readings(
        spark, ts=[minute(1439), minute(3 * 1440 + 1)], heart_rate=[60, 80]
    )
    readings_df = make_constant_readings(spark, 5000).unionByName(sparse_df)
    with counting_input(spark) as metrics:
        heart_rates = collect_column(
            resample_to_minutes(readings_df), "heart_rate", "user_id", "minute_ts"
        )
    assert heart_rates[10_000:] == [60] * 6 + [None] * 2871 + [80] * 6
    assert metrics.shuffled < 1.2 * readings_df.count()


def test_incremental_refresh_shuffles_once_and_writes_one_file_per_partition(
    spark, folder, monkeypatch
):
    readings_df = make_constant_readings(spark, 1000, users=60)
    tier = IncrementalMinuteTier(spark, folder)
    expected = clean(readings_df).toArrow()
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 4000)
    with counting_input(spark) as metrics:
        tier.apply(readings_df, 1)
    assert_same_rows(tier.minute.read(), expected)
    assert metrics.shuffled < 1.2 * readings_df.count()
    partition_dirs = [file.parent for file in Path(folder, "minute").rglob("part-*")]
    assert len(partition_dirs) == len(set(partition_dirs))


def test_clean_is_independent_of_arrow_batch_size(spark):
    readings_df = make_constant_readings(spark, 12, users=5)
    expected = clean(readings_df).toArrow()
    for batch_size in (1, 4, 7, 30):
        with preferring(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            assert_same_rows(clean(readings_df), expected)


def test_both_exports_total_fewer_bytes_than_one_uncompressed_copy(spark, folder):
    readings_df = make_constant_readings(spark, 10_000)
    readings_df.write.parquet(f"{folder}/readings.parquet")
    uncompressed_dir = Path(
        export_readings(readings_df, f"{folder}/plain")["combined"].path
    )
    with counting_input(spark) as metrics:
        manifest = collect_tuples(
            export_by_user(spark, folder), "copy", "user_id", "row_count"
        )
    assert manifest == [
        (copy, user, 10_000) for copy in ("combined", "per_user") for user in "01"
    ]
    assert (
        0
        < metrics.written
        < sum(file.stat().st_size for file in uncompressed_dir.glob("*.csv"))
    )


def test_export_scales_partitions_with_row_count_and_preserves_time_order(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    export_readings(make_constant_readings(spark, 2000, users=1), folder, "gzip")
    part_files = sorted(Path(folder).glob("per_user/user=*/*.csv.gz"))
    timestamps = []
    for part_file in part_files:
        header, *lines = gzip.decompress(part_file.read_bytes()).decode().splitlines()
        assert header == HEADER
        timestamps += [line.split(",")[1] for line in lines]
    assert len(part_files) == 20
    assert timestamps == [minute(offset).isoformat() for offset in range(2000)]
