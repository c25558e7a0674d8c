"""Tests for ingesting directories with many small files. All readings are synthetic."""

import pytest

from tests.odd_tables import HEADER
from tests.support import collect_tuples
from vitalframe.ingest.loading import load_csv_folder
from vitalframe.streaming.uploads import LiveUploads


@pytest.fixture
def uploads(spark, tmp_path):
    """Write 100 CSV files per core to ``landing`` and return the file count."""
    num_files = 100 * spark.sparkContext.defaultParallelism
    (tmp_path / "landing").mkdir()
    for i in range(num_files):
        text = f"{HEADER}\nann,2025-03-09T00:00:00,60,97,{i},0\n"
        (tmp_path / "landing" / f"{i}.csv").write_text(text)
    return num_files


def test_streaming_load_reads_many_files_per_task(spark, tmp_path, uploads):
    job = LiveUploads(spark, str(tmp_path))
    job.catch_up(str(tmp_path / "landing"))
    assert collect_tuples(job.result(), "row_count") == [(uploads,)]
    assert len(list((tmp_path / "lines").rglob("part-*"))) <= uploads / 50
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_batch_load_reads_many_files_per_task(spark, tmp_path, uploads):
    result = load_csv_folder(spark, str(tmp_path / "landing"), str(tmp_path))
    assert collect_tuples(result.readings, "line_no", "steps") == [
        (2, n) for n in range(uploads)
    ]
    assert len(list((tmp_path / "lines").rglob("part-*"))) <= uploads / 50
