"""Tests for erasing users from a stored run. All readings are synthetic."""

import shutil
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Stopped,
    assert_same_rows,
    counting_input,
    get_file_mtimes,
    create_df,
    minute,
    make_reading_rows,
    readings,
    make_constant_readings,
    stopped_inside,
    collect_tuples,
)
from vitalframe.cli import main
from vitalframe.plans import erasure
from vitalframe.plans.erasure import ErasureError, StoredRun, erase_users
from vitalframe.schemas import STRING, build_schema
from vitalframe.sources.datasets import Dataset

# Zero-based day offsets on which each user has readings. Only cy has data on the last day.
DAYS_BY_USER = {"ann": (0, 1, 2), "Ann": (0,), "bob": (0, 1), "cy": (2, 3)}
ROWS_PER_DAY = {"raw": 4, "minute": 4, "hourly": 2, "daily": 1}


def make_readings(spark, *users):
    """Build readings for two hours per day, each with a duplicated reading that triggers alerts."""
    rows = []
    for user in users:
        timestamps = [
            minute(1440 * day + offset)
            for day in DAYS_BY_USER[user]
            for offset in (0, 0, 60, 60)
        ]
        values = {"heart_rate": 170.0, "spo2": 92.0, "steps": 5, "is_sleep": 0}
        rows += [row | values for row in make_reading_rows(user, ts=timestamps)]
    return readings(spark, *rows)


def ids(spark, *users):
    return create_df(
        spark, build_schema(user_id=STRING), [{"user_id": user} for user in users]
    )


def create_stored_run(spark, tmp_path_factory, *users):
    run = StoredRun(spark, str(tmp_path_factory.mktemp("run")))
    run.store(make_readings(spark, *users))
    return run


@pytest.fixture(scope="module")
def everyone(spark, tmp_path_factory):
    return create_stored_run(spark, tmp_path_factory, *DAYS_BY_USER)


@pytest.fixture(scope="module")
def without_bob(spark, tmp_path_factory):
    return create_stored_run(spark, tmp_path_factory, "ann", "Ann", "cy")


@pytest.fixture
def run(spark, everyone, tmp_path):
    return StoredRun(spark, str(shutil.copytree(everyone.folder, tmp_path / "run")))


def find_users_in_files(run):
    """Return the user IDs in all Parquet files except receipts, including hidden directories."""
    files = (
        path
        for path in Path(run.folder).rglob("*.parquet")
        if "receipts" not in path.parts
    )
    return {
        user
        for path in files
        for user in pq.ParquetFile(path).read()["user_id"].to_pylist()
    }


def assert_bob_is_erased(run, receipt, without_bob):
    expected = without_bob.datasets()
    for name, stored in run.datasets().items():
        assert_same_rows(stored.dataset.read(), expected[name].dataset.read())
    assert find_users_in_files(run) == {"ann", "Ann", "cy"}
    rows = collect_tuples(receipt.read(), "*")
    assert len(rows) == 6 * len(DAYS_BY_USER)
    for name, count in ROWS_PER_DAY.items():
        assert (name, "bob", True, 2 * count, 0) in rows
        assert (name, "ann", False, 3 * count, 3 * count) in rows


def test_erasure_matches_run_without_user_and_is_idempotent(spark, run, without_bob):
    unaffected_mtimes = get_file_mtimes(f"{run.folder}/minute/local_date=2025-03-11")
    receipt = erase_users(run, ids(spark, "bob", "bob", "ANN", "ann ", None))
    assert_bob_is_erased(run, receipt, without_bob)
    assert (
        get_file_mtimes(f"{run.folder}/minute/local_date=2025-03-11")
        == unaffected_mtimes
        != {}
    )

    mtimes_before = get_file_mtimes(run.folder)
    assert erase_users(run, ids(spark, "ann ", "ANN", "bob")) == receipt
    run.store(make_readings(spark, *DAYS_BY_USER))
    assert get_file_mtimes(run.folder) == mtimes_before


@pytest.mark.parametrize("place", ["journal", "minute/spare", "run/hourly", "receipts"])
def test_interrupted_erasure_resumes_with_original_row_counts(
    spark, run, without_bob, place
):
    with stopped_inside(f"/{place}"), pytest.raises(Stopped):
        erase_users(run, ids(spark, "bob"))
    assert_bob_is_erased(run, erase_users(run, ids(spark, "bob")), without_bob)


def test_next_erasure_recovers_partial_partition_overwrite_and_removes_staging_files(
    spark, run
):
    def fail_during_commit(dataset, rows, partition_by):
        Path(dataset.path, "local_date=2025-03-09").rename(
            Path(dataset.path, ".spark-staging-1")
        )
        raise Stopped

    with patch.object(Dataset, "replace_partitions", fail_during_commit):
        with pytest.raises(Stopped):
            erase_users(run, ids(spark, "bob"))
    receipt_df = erase_users(run, ids(spark, "Ann")).read()
    assert find_users_in_files(run) == {"ann", "cy"}
    assert collect_tuples(
        receipt_df.filter("dataset = 'raw'").drop("dataset"), "*"
    ) == [
        ("Ann", True, 4, 0),
        ("ann", False, 12, 12),
        ("cy", False, 8, 8),
    ]
    assert len(list(Path(run.folder, "receipts").iterdir())) == 2


def test_erases_no_users_full_partition_and_all_users_without_broadcast(
    spark, run, monkeypatch
):
    monkeypatch.setattr(erasure, "MAX_BROADCAST_KEY_BYTES", 0)
    mtimes_before = get_file_mtimes(run.folder)
    assert erase_users(run, ids(spark)).read().filter("erased").isEmpty()
    assert mtimes_before.items() <= get_file_mtimes(run.folder).items()
    erase_users(run, ids(spark, "cy"))
    assert find_users_in_files(run) == {"ann", "Ann", "bob"}
    assert set(
        collect_tuples(erase_users(run, ids(spark, *DAYS_BY_USER)).read(), "rows_after")
    ) == {(0,)}
    assert find_users_in_files(run) == set()


def test_retained_readings_are_not_shuffled(spark, folder):
    run = StoredRun(spark, folder)
    run.store(make_constant_readings(spark, 5000))
    with counting_input(spark) as metrics:
        receipt_df = erase_users(run, ids(spark, "0")).read()
    assert collect_tuples(receipt_df.filter("dataset = 'raw'"), "rows_after") == [
        (0,),
        (5000,),
    ]
    assert metrics.shuffled < 1000


def test_erasure_fails_if_erased_user_rows_remain(spark, run, monkeypatch):
    monkeypatch.setattr(erasure, "_rewrite", lambda *args: None)
    with pytest.raises(ErasureError, match="^6 rows of the receipt"):
        erase_users(run, ids(spark, "bob"))


def test_rejects_raw_self_overwrite_and_incomplete_run(spark, run):
    with pytest.raises(ValueError, match="while it is being read"):
        run.store(spark.read.parquet(f"{run.folder}/raw").limit(1))
    Path(run.folder, "daily", "_SUCCESS").unlink()
    mtimes_before = get_file_mtimes(run.folder)
    with pytest.raises(ValueError, match="one finished run"):
        erase_users(run, ids(spark, "bob"))
    assert get_file_mtimes(run.folder) == mtimes_before


def test_cli_erases_from_csv_run_without_raw_readings(spark, folder, capsys):
    make_readings(spark, *DAYS_BY_USER).write.parquet(f"{folder}/readings")
    ids(spark, "ann", "idle").write.parquet(f"{folder}/accounts")
    main(
        [
            "run-all",
            f"--input={folder}/readings",
            f"--output={folder}/run",
            "--format=csv",
        ],
        spark,
    )
    main(
        [
            "erase",
            f"--input={folder}/run",
            f"--all-but={folder}/accounts",
            "--format=csv",
        ],
        spark,
    )
    receipt_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_tuples(receipt_df.groupBy("erased").count(), "*") == [
        (False, 5),
        (True, 15),
    ]
    csv_text = "".join(path.read_text() for path in Path(folder, "run").rglob("*.csv"))
    assert "ann," in csv_text and not any(
        f"{user}," in csv_text for user in ("Ann", "bob", "cy")
    )
