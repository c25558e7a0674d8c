"""Tests for CSV file ingestion. All uploads, including the corrupted ones, are synthetic."""

import gzip
import os
import time
from collections import Counter
from datetime import datetime

import pytest

from tests.odd_tables import MALFORMED_LINES, HEADER
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_column,
    counting_input,
    minute,
    readings,
    make_constant_readings,
    stopped_inside,
    collect_tuples,
)
from vitalframe.ingest.loading import load_csv_folder, load_export
from vitalframe.plans.exports import export_readings
from vitalframe.plans.processing import process_csv_folder
from vitalframe.plans.queries import reload_exported_readings
from vitalframe.schemas import SAMPLES_SCHEMA
from vitalframe.sources.uploads import HiddenUploadError, read_upload_files
from vitalframe.streaming.uploads import LiveUploads

VALID_LINE = "ann,2025-03-09T02:30:00,70.5,97,3,1"


@pytest.fixture
def upload(tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()

    def write_file(name, *lines, line_ending="\n"):
        (raw_dir / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
        return str(raw_dir)

    return write_file


def test_casts_fields_without_trimming(spark, upload, folder):
    quoted_line = '" a,""b"" ","2025-03-09T02:30:00",NaN,,-7,""'
    raw_dir = upload(
        "a.csv", "\ufeff" + HEADER, VALID_LINE, quoted_line, line_ending="\r\n"
    )
    ts = datetime(2025, 3, 9, 2, 30)
    assert collect_tuples(
        load_csv_folder(spark, raw_dir, folder).readings, *SAMPLES_SCHEMA.names
    ) == [
        (' a,"b" ', ts, None, None, -7, None),
        ("ann", ts, 70.5, 97.0, 3, 1),
    ]


def test_quarantines_invalid_lines_with_reason(spark, upload, folder):
    upload("reordered.csv", "timestamp,user_id", "2025-03-09T02:30:00,ann")
    upload("empty.csv")
    raw_dir = upload("faulty.csv", HEADER, VALID_LINE, *MALFORMED_LINES)
    for _ in range(2):
        result = load_csv_folder(spark, raw_dir, folder)

    assert (result.loaded, result.rejected) == (1, len(MALFORMED_LINES) + 2)
    assert (
        collect_column(result.quarantine, "line_text", "file_id", "line_no")[:-2]
        == MALFORMED_LINES
    )
    assert Counter(collect_column(result.quarantine, "reason")) == {
        "bad_header": 2,
        "blank": 1,
        "wrong_width": 7,
        "bad_key": 7,
        "bad_value": 9,
    }


def test_load_by_name_uses_first_duplicate_column(spark, upload, folder):
    raw_dir = upload(
        "a.csv", 'spo2,"timestamp",note,user_id,spo2', "96,2025-03-09T02:30:00,hi,ann,x"
    )
    loaded_df = load_csv_folder(spark, raw_dir, folder, by_name=True).readings
    assert collect_tuples(loaded_df, "line_no", "user_id", "spo2", "heart_rate") == [
        (2, "ann", 96.0, None)
    ]


def test_file_split_across_partitions_preserves_header_and_line_numbers(
    spark, upload, folder
):
    lines = [f"ann,2025-03-09T02:30:00,70,97,{line_no},0" for line_no in range(2, 1000)]
    raw_dir = upload("long.csv", HEADER, *lines)
    conf_key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(conf_key, 4000)
    try:
        assert read_upload_files(spark, raw_dir).rdd.getNumPartitions() > 5
        loaded_df = load_csv_folder(spark, raw_dir, folder).readings
    finally:
        spark.conf.unset(conf_key)
    assert collect_tuples(loaded_df, "line_no", "steps") == [
        (n, n) for n in range(2, 1000)
    ]


def test_processes_multi_file_series_into_csv_tiers(spark, upload, tmp_path):
    upload("a.csv", HEADER, VALID_LINE, "broken")
    raw_dir = upload("b.csv", HEADER, "ann,2025-03-10T09:00:00,,,400,")
    tiers, load_result = process_csv_folder(spark, raw_dir, str(tmp_path / "out"))
    assert (load_result.loaded, load_result.rejected) == (2, 1)
    assert collect_tuples(tiers.daily.read(), "total_steps", "avg_hr") == [
        (3, 70.5),
        (300, 70.5),
    ]
    daily_csv = next((tmp_path / "out" / "daily").glob("*.csv")).read_text()
    assert daily_csv.startswith("user_id,local_date,avg_hr,")


def test_streaming_uploads_load_each_file_once_across_restart(spark, upload, tmp_path):
    job = LiveUploads(spark, str(tmp_path / "live"))
    raw_dir = upload("first.csv", HEADER, VALID_LINE, VALID_LINE, "broken")
    with stopped_inside("counts"), pytest.raises(Exception, match=Stopped.__name__):
        job.catch_up(raw_dir)
    upload("again.csv", HEADER, VALID_LINE)
    job.catch_up(raw_dir)

    assert job.readings().count() == 3
    assert collect_tuples(job.result(), "user_id", "row_count") == [("ann", 3)]
    assert collect_tuples(job.quarantine(), "line_no", "reason") == [(4, "wrong_width")]


@pytest.mark.parametrize("name", ["_x.csv", ".x.csv", "deep/er/_x.csv", "_moved/x.csv"])
def test_rejects_hidden_upload_that_spark_would_skip(spark, upload, tmp_path, name):
    upload("_SUCCESS")
    raw_dir = upload("a.csv", HEADER, VALID_LINE)
    read_upload_files(spark, raw_dir)
    (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
    upload(name, HEADER, VALID_LINE)
    with pytest.raises(HiddenUploadError, match="1 uploads"):
        load_csv_folder(spark, raw_dir, str(tmp_path / "out"))


def test_streaming_uploads_log_hidden_file_and_load_backdated_file(
    spark, upload, tmp_path, caplog
):
    job = LiveUploads(spark, str(tmp_path / "live"))
    upload("_x.csv", HEADER, VALID_LINE)
    job.catch_up(raw_dir := upload("new.csv", HEADER, VALID_LINE))
    assert "_x.csv" in caplog.text

    upload("restored.csv", HEADER, VALID_LINE)
    os.utime(f"{raw_dir}/restored.csv", (time.time() - 31 * 86400,) * 2)
    for _ in range(2):
        job.catch_up(raw_dir)
    assert job.readings().count() == 2


def test_export_round_trip_is_lossless(spark, folder):
    user_ids = ["\n", "a\n\nb", '"\r\n",', "\r", " ", "#", "\ufeffx", HEADER]
    values = [1e-7, -1e22, -0.5, 12345678.9] * 2
    df = readings(
        spark,
        *(
            {"user_id": user_id, "ts": minute(1e-7), "spo2": v}
            for user_id, v in zip(user_ids, values)
        ),
    )
    result = load_export(spark, export_readings(df, folder)["combined"].path, folder)
    assert (result.loaded, result.rejected) == (len(user_ids), 0)
    assert collect_tuples(result.readings, *SAMPLES_SCHEMA.names) == collect_tuples(
        df, *SAMPLES_SCHEMA.names
    )


def test_malformed_export_line_does_not_affect_other_lines(spark, upload, folder):
    raw_dir = upload(
        "a.csv",
        HEADER,
        '"cut short',
        VALID_LINE,
        '"two',
        'lines"' + VALID_LINE[3:],
        "",
        VALID_LINE[:-2],
    )
    result = load_export(spark, raw_dir, folder)
    assert collect_tuples(result.readings, "line_no", "user_id") == [
        (3, "ann"),
        (4, "two\nlines"),
    ]
    assert collect_column(result.quarantine, "reason", "line_no") == [
        "wrong_width",
        "blank",
        "wrong_width",
    ]


def test_full_reload_writes_less_than_one_uncompressed_copy(spark, folder):
    df = make_constant_readings(spark, 10_000)
    df.write.parquet(f"{folder}/readings.parquet")
    with counting_input(spark) as io_metrics:
        reloaded_df = reload_exported_readings(spark, folder)
    assert_same_rows(reloaded_df, df.select(*SAMPLES_SCHEMA.names))
    assert 0 < io_metrics.written < len(VALID_LINE) * df.count()


def test_validates_every_header_and_line_of_gzipped_export(spark, upload, folder):
    raw_dir = upload("plain.csv", HEADER, VALID_LINE)
    files = {
        "a": [HEADER, '"two', 'lines"' + VALID_LINE[3:], VALID_LINE[:-2]],
        "b": ["user,time", VALID_LINE],
    }
    for name, lines in files.items():
        with gzip.open(f"{raw_dir}/{name}.csv.gz", "wt") as file:
            file.writelines(f"{line}\n" for line in lines)
    result = load_export(spark, raw_dir, folder)
    assert collect_tuples(result.readings, "line_no", "user_id") == [
        (2, "ann"),
        (2, "two\nlines"),
    ]
    assert collect_tuples(result.quarantine, "line_no", "line_text", "reason") == [
        (1, "user,time", "bad_header"),
        (2, VALID_LINE, "bad_header"),
        (4, VALID_LINE[:-2], "wrong_width"),
    ]
