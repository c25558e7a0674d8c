"""Tests for datasets, batch tables and the shared folder."""

import re
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from tests.odd_tables import USERS
from tests.support import (
    Stopped,
    assert_same_rows,
    counting_input,
    day,
    get_file_mtimes,
    create_df,
    minute,
    get_physical_plan,
    stopped_inside,
    collect_tuples,
)
from vitalframe.operators.changes import compare
from vitalframe.schemas import (
    DATE,
    LONG,
    SAMPLES_SCHEMA,
    STRING,
    USER_DAY_KEY,
    SchemaError,
    build_schema,
)
from vitalframe.sources import batch_tables
from vitalframe.sources.batch_tables import (
    GroupedUpsertTable,
    CompactingAppendTable,
    UpsertTable,
    make_key_filter,
    make_date_filter,
)
from vitalframe.sources.datasets import FORMAT_OPTIONS, Dataset
from vitalframe.sources.folders import Folder, get_shared_folder, create_work_folder

COUNTS_SCHEMA = build_schema(local_date=DATE, steps=LONG)


def counts(spark, *pairs):
    return create_df(
        spark,
        COUNTS_SCHEMA,
        [{"local_date": day(n), "steps": steps} for n, steps in pairs],
    )


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_dataset_round_trips_in_every_format(spark, folder, file_format):
    rows = [
        {
            "user_id": user,
            "ts": minute(150 + n / 7),
            "heart_rate": 1 / (n + 3),
            "steps": 2**62 + n,
        }
        for n, user in enumerate([*USERS, "", " ", "#", "null", "user_id", '""', "\n"])
    ]
    dataset = Dataset(spark, f"{folder}/data", SAMPLES_SCHEMA, file_format)
    dataset.write(create_df(spark, SAMPLES_SCHEMA, rows * 2))
    dataset.write(create_df(spark, SAMPLES_SCHEMA, rows))
    expected_df = create_df(spark, SAMPLES_SCHEMA, rows)
    assert collect_tuples(dataset.read(), *SAMPLES_SCHEMA.names) == collect_tuples(
        expected_df, *SAMPLES_SCHEMA.names
    )


def test_write_does_not_overwrite_folder_with_unrelated_files(spark, folder):
    unrelated_file = Path(folder, "notes.txt")
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError):
        Dataset(spark, folder, COUNTS_SCHEMA).write(counts(spark))
    assert unrelated_file.read_text() == "keep"


def test_write_rejects_schema_mismatch(spark, folder):
    with pytest.raises(SchemaError, match="steps:string"):
        Dataset(spark, folder, COUNTS_SCHEMA).write(
            counts(spark).selectExpr("local_date", "'9' AS steps")
        )


def test_upsert_is_idempotent_and_rejects_out_of_order_batches(spark, folder):
    table = UpsertTable(spark, folder, COUNTS_SCHEMA, ["local_date"])
    assert table.read().count() == 0
    table.upsert(1, counts(spark, (1, 10), (2, 20)))
    table.upsert(5, counts(spark, (2, None), (3, 30)))

    mtimes_before = get_file_mtimes(folder)
    table.upsert(1, counts(spark, (1, 99)))
    with pytest.raises(ValueError, match="must rise"):
        table.upsert(3, counts(spark, (1, 99)))
    assert get_file_mtimes(folder) == mtimes_before
    assert_same_rows(table.read(), counts(spark, (1, 10), (2, None), (3, 30)))


def test_interrupted_batch_is_not_visible_until_retried(spark, folder):
    table = UpsertTable(spark, folder, COUNTS_SCHEMA, ["local_date"])
    table.upsert(1, counts(spark, (1, 10)))
    with stopped_inside("changes"), pytest.raises(Stopped):
        table.upsert(2, counts(spark, (1, 11), (9, 90)))
    assert_same_rows(table.read(), counts(spark, (1, 10)))
    table.upsert(2, counts(spark, (1, 12)))
    assert_same_rows(table.read(), counts(spark, (1, 12)))


def test_snapshot_supersedes_earlier_batches(spark, folder, monkeypatch):
    monkeypatch.setattr(batch_tables, "SNAPSHOT_INTERVAL", 2)
    table = UpsertTable(spark, folder, COUNTS_SCHEMA, ["local_date"])
    table.upsert(1, counts(spark, (1, 10), (2, 20)))
    table.apply_changes(
        2, compare(table.read(), counts(spark, (1, 10), (3, 30)), table.key)
    )
    table.upsert(3, counts(spark, (3, 31)))

    current_df = table.read(with_batch=True)
    assert collect_tuples(current_df, "steps", "batch") == [(10, 1), (31, 3)]
    input_dirs = {"/".join(Path(file).parts[-4:-2]) for file in current_df.inputFiles()}
    assert input_dirs == {"snapshots/number=00000002", "changes/number=00000003"}


def test_upsert_and_read_skip_batch_folders_older_than_snapshot(spark, folder):
    table = UpsertTable(spark, folder, COUNTS_SCHEMA, ["local_date"])
    table.upsert(5000, counts(spark, (1, 10)))
    table.compact()
    for batch_id in range(5000):
        superseded_dir = Path(folder, "changes", f"number={batch_id:08d}")
        superseded_dir.mkdir()
        (superseded_dir / "_SUCCESS").touch()

    with patch.object(
        Folder, "is_complete", autospec=True, side_effect=Folder.is_complete
    ) as spy:
        table.upsert(5001, counts(spark, (2, 20)))
        assert collect_tuples(table.read(), "steps") == [(10,), (20,)]
    checked_dirs = {Path(call.args[0].path).name for call in spy.call_args_list}
    assert checked_dirs == {"number=00005000", "number=00005001"}


def test_batch_zero_is_valid_and_uncommitted_batch_is_ignored(spark, folder):
    table = UpsertTable(spark, folder, COUNTS_SCHEMA, ["local_date"])
    assert table.last_batch() is None
    table.upsert(0, counts(spark, (1, 10)))
    with stopped_inside("changes"), pytest.raises(Stopped):
        table.upsert(1, counts(spark, (1, 11)))
    table.compact()
    assert table.last_batch() == 0
    table.upsert(2, counts(spark, (2, 20)))
    assert table.batches() == [0, 2]
    assert collect_tuples(table.read(), "steps") == [(10,), (20,)]


def test_grouped_upsert_replaces_all_rows_for_key(spark, folder):
    table = GroupedUpsertTable(spark, folder, COUNTS_SCHEMA, ["local_date"])
    table.upsert(1, counts(spark, (1, 5), (1, 5), (2, 6), (2, 7)))
    table.compact()
    table.upsert(2, counts(spark, (2, 8)))
    assert_same_rows(table.read(), counts(spark, (1, 5), (1, 5), (2, 8)))


def test_small_grouped_upsert_does_not_shuffle_unchanged_groups(
    spark, folder, monkeypatch
):
    table = GroupedUpsertTable(spark, folder, COUNTS_SCHEMA, ["local_date"])
    table.upsert(1, counts(spark, *[(1, 5)] * 1000, (2, 6)))
    table.upsert(2, counts(spark, (2, 8)))
    with counting_input(spark) as metrics:
        assert collect_tuples(table.read(), "steps") == [(5,)] * 1000 + [(8,)]
    assert metrics.shuffled < 100
    assert "_shard" not in get_physical_plan(table.read())

    monkeypatch.setattr(batch_tables, "MAX_BROADCAST_KEY_BYTES", 0)
    assert collect_tuples(table.read(), "steps") == [(5,)] * 1000 + [(8,)]


def test_date_filter_is_pushed_down_to_scan(spark, folder):
    table = UpsertTable(spark, folder, COUNTS_SCHEMA, ["local_date"])
    table.upsert(1, counts(spark, (1, 10), (2, 20)))
    table.upsert(2, counts(spark, (3, 30)))
    filtered_df = table.read(make_date_filter([day(2), day(3)]))
    assert "PushedFilters: [In(local_date" in get_physical_plan(filtered_df)
    assert collect_tuples(filtered_df, "steps") == [(20,), (30,)]


def test_user_day_filter_prunes_week_and_bucket_partitions(spark, folder):
    schema = build_schema(COUNTS_SCHEMA, user_id=STRING)
    rows = [
        {"user_id": user, "local_date": day(n), "steps": n}
        for user in "abc"
        for n in (1, 2)
    ]
    table = UpsertTable(spark, folder, schema, USER_DAY_KEY)
    table.upsert(1, create_df(spark, schema, rows))
    table.upsert(2, create_df(spark, schema, []))
    filtered_df = table.read(
        make_key_filter(create_df(spark, schema, rows[:1]), *USER_DAY_KEY)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*week[^]]*bucket", get_physical_plan(filtered_df)
    )
    assert collect_tuples(filtered_df, "user_id", "steps") == [("a", 1)]


def test_table_keeps_bucket_count_from_first_write(spark, folder):
    def make_table_and_df(num_buckets, path=folder):
        session = spark.newSession()
        session.conf.set(batch_tables.USER_BUCKETS_CONF_KEY, num_buckets)
        df = session.range(640).selectExpr(
            "string(id) AS user_id", f"{num_buckets}L AS steps"
        )
        return (
            UpsertTable(
                session, path, build_schema(user_id=STRING, steps=LONG), ["user_id"]
            ),
            df,
        )

    (first_table, initial_df), (second_table, updates_df) = make_table_and_df(
        64
    ), make_table_and_df(2)
    assert second_table.read(make_key_filter(updates_df, "user_id")).isEmpty()
    first_table.upsert(1, initial_df)
    second_table.upsert(2, updates_df.filter("user_id = '7'"))
    assert len(list(Path(folder).glob("changes/*1/bucket=*"))) == 64

    filtered_df = second_table.read(
        make_key_filter(updates_df.filter("user_id IN ('7', '8')"), "user_id")
    )
    with counting_input(spark) as metrics:
        assert collect_tuples(filtered_df, "*") == [("7", 2), ("8", 64)]
    assert metrics.rows < 640 + 60

    invalid_table, initial_df = make_table_and_df(48, f"{folder}/other")
    with pytest.raises(ValueError, match="must divide 4096"):
        invalid_table.upsert(1, initial_df)


def test_append_table_preserves_duplicates_after_compaction(spark, folder):
    table = CompactingAppendTable(spark, folder, COUNTS_SCHEMA)
    for batch_id in (1, 2):
        table.append(batch_id, counts(spark, (1, 5)))
    table.compact()
    table.append(3, counts(spark, (1, 5)))
    assert collect_tuples(table.read(with_batch=True), "steps", "batch") == [
        (5, 1),
        (5, 2),
        (5, 3),
    ]
    assert len(table.read().inputFiles()) == 2


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first_path = create_work_folder(spark, "job")
    second_path = create_work_folder(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(get_shared_folder(spark))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock()
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
