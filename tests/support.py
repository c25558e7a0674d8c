"""Helpers for building small test inputs and comparing results."""

import math
import threading
import uuid
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from vitalframe.schemas import INPUT_SCHEMAS
from vitalframe.sources.datasets import Dataset
from vitalframe.tiers.feeds import get_latest_daily_reports, get_latest_hourly_reports

START = datetime(2025, 3, 9)


def minute(number):
    return START + timedelta(minutes=number)


def day(number):
    """Return the date for a 1-based day number, where day 1 is the date of ``START``."""
    return START.date() + timedelta(days=number - 1)


def table(schema, rows):
    """Build an Arrow table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, schema, rows):
    return spark.createDataFrame(table(schema, rows), schema)


def _columns_to_rows(columns):
    return [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]


def make_reading_rows(user_id="ann", **columns):
    """Build one reading per minute from ``START``, using the given lists as column values."""
    return [
        {"user_id": user_id, "ts": minute(n), "received_at": minute(n)} | row
        for n, row in enumerate(_columns_to_rows(columns))
    ]


def make_hourly_rows(user_id="ann", **columns):
    """Build one report per hour, starting at ``START``."""
    defaults = {"user_id": user_id, "received_at": START}
    return [
        defaults
        | {"report_id": n, "local_date": day(n // 24 + 1), "local_hour": n % 24}
        | row
        for n, row in enumerate(_columns_to_rows(columns))
    ]


def make_daily_rows(user_id="ann", **columns):
    """Build one report per day, starting at day 1."""
    return [
        {
            "user_id": user_id,
            "received_at": START,
            "report_id": n,
            "local_date": day(n + 1),
        }
        | row
        for n, row in enumerate(_columns_to_rows(columns))
    ]


def readings(spark, *rows, **columns):
    return create_df(
        spark, INPUT_SCHEMAS["readings"], [*rows, *make_reading_rows(**columns)]
    )


def make_constant_readings(spark, num_minutes, users=2):
    """Build a DataFrame with one normal-range reading per user per minute from ``START``."""
    return spark.range(0, num_minutes * users, numPartitions=2).selectExpr(
        f"string(id % {users}) AS user_id",
        f"TIMESTAMP_NTZ '{START}' + id div {users} * INTERVAL 1 MINUTE AS ts",
        *(
            "double(60 + id % 17) AS heart_rate",
            "97D AS spo2",
            "id % 5 AS steps",
            "0 AS is_sleep",
        ),
        "ts AS received_at",
    )


def hours(spark, *rows, **columns):
    return get_latest_hourly_reports(
        create_df(
            spark, INPUT_SCHEMAS["hourly_feed"], [*rows, *make_hourly_rows(**columns)]
        )
    )


def days(spark, *rows, **columns):
    return get_latest_daily_reports(
        create_df(
            spark, INPUT_SCHEMAS["daily_feed"], [*rows, *make_daily_rows(**columns)]
        )
    )


def records(rows):
    return rows.toArrow().to_pylist()


def collect_tuples(rows, *columns):
    """Collect the given columns as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row.values()) for row in records(rows.select(*columns))),
        key=_row_sort_key,
    )


def collect_column(rows, name, *order_by):
    """Collect the values of one column, sorted by the ``order_by`` columns."""
    return [row[-1] for row in collect_tuples(rows, *order_by, name)]


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert equal columns and rows, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(
            data.to_pylist(),
            key=lambda row: _row_sort_key(row[name] for name in sort_columns),
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def get_physical_plan(rows):
    """Return the physical plan as text, before adaptive query execution modifies it."""
    return rows._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_inside(path_part):
    """Fail the first write under ``path_part``, leaving its data files written but uncommitted."""
    original_write = Dataset.write

    def failing_write(dataset, *args, **kwargs):
        original_write(dataset, *args, **kwargs)
        if path_part in dataset.path:
            Path(dataset.path, "_SUCCESS").unlink()
            raise Stopped(dataset.path)

    with patch.object(Dataset, "write", failing_write):
        yield


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output while stages are running.

    Some tasks of an affected stage read the original input, while the rest read recomputed
    input. The yielded session uses more shuffle partitions than there are cores.
    """
    sc = spark.sparkContext
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2 * sc.defaultParallelism + 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()
    affected_stage_ids = set()
    stop_event = threading.Event()

    def drop_shuffle_output():
        while not stop_event.wait(0.01):
            for stage_id in (
                set(status_tracker.getActiveStageIds()) - affected_stage_ids
            ):
                if (
                    stage_info := status_tracker.getStageInfo(stage_id)
                ) and stage_info.numCompletedTasks:
                    affected_stage_ids.add(stage_id)
                    map_output_tracker.removeOutputsOnExecutor("driver")

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield session
    finally:
        stop_event.set()
        fault_injector.join()
    stage_infos = filter(None, map(status_tracker.getStageInfo, affected_stage_ids))
    assert any(
        stage.currentAttemptId for stage in stage_infos
    ), "no stage had to be repeated"


@contextmanager
def counting_input(spark):
    """Collect stage I/O metrics from scheduler events for the jobs run inside the block.

    On exit, ``rows`` is the number of records read from files, ``shuffled`` is the number of
    shuffle records written, and ``written`` is the number of output bytes.
    """
    sc = spark.sparkContext
    metrics = SimpleNamespace(rows=0)
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    metrics.rows = sum(
        status_store.lastStageAttempt(stage).inputRecords() for stage in stages
    )
    metrics.shuffled = sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )
    metrics.written = sum(
        status_store.lastStageAttempt(stage).outputBytes() for stage in stages
    )


def write_landing_file(landing_dir, table_name, rows):
    """Write rows of the input table ``table_name`` to a new Parquet file in ``landing_dir``."""
    Path(landing_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table(INPUT_SCHEMAS[table_name], rows), Path(landing_dir, uuid.uuid4().hex)
    )


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _row_sort_key(values):
    def normalize(value):
        if isinstance(value, float):
            return round(value, 6)
        return value if isinstance(value, int | str | date) else 0

    return [(value is not None, normalize(value)) for value in values]


def _is_close(got, wanted):
    if type(got) is not type(wanted):
        return False
    if isinstance(got, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
