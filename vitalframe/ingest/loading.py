"""Write validated uploads to a typed readings table and a quarantine table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vitalframe.ingest import lines
from vitalframe.session import preferring
from vitalframe.sources.datasets import CONCURRENT_WRITER_CONF, Dataset
from vitalframe.sources.uploads import (
    tune_for_small_files,
    read_upload_files,
    pin_file_splits,
)

log = logging.getLogger(__name__)

# Line numbers and timestamps mostly increase in small steps, which suits Parquet v2 delta encoding.
_PARQUET_V2_OPTIONS = {"parquet.writer.version": "v2"}

# Gzipped input decompresses to several times its size, so use smaller input partitions than usual.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


class LoadResult(NamedTuple):
    """The readings and quarantined lines written by a load, with their row counts."""

    readings: DataFrame
    quarantine: DataFrame
    loaded: int
    rejected: int


def write_uploads(validated_lines: DataFrame, folder: str) -> LoadResult:
    """Write readings and quarantined lines to ``<folder>/lines``, overwriting existing output.

    A single write produces both as the partitions ``rejected=false`` and ``rejected=true``, so lines
    are parsed once and neither table can be written without the other. Each task writes to both
    concurrently, which avoids sorting or spilling no matter how large its compressed files are.
    """
    rows = validated_lines.filter("outcome <> 'header'").selectExpr(
        *lines.VALIDATED_FILE_LINES_SCHEMA.names, f"{lines.IS_REJECTED} AS rejected"
    )
    dataset = Dataset(validated_lines.sparkSession, f"{folder}/lines", rows.schema)
    with preferring(
        validated_lines.sparkSession, CONCURRENT_WRITER_CONF | _PARQUET_V2_OPTIONS
    ):
        dataset.write(rows, partition_by=["rejected"])

    stored_lines = dataset.read()
    n_loaded, n_rejected = stored_lines.selectExpr(
        "count_if(NOT rejected)", "count_if(rejected)"
    ).first()
    log.info("Loaded %d lines and rejected %d.", n_loaded, n_rejected)
    readings = stored_lines.filter("NOT rejected")
    quarantine = stored_lines.filter("rejected")
    return LoadResult(
        lines.accepted(readings),
        lines.get_rejected_lines(quarantine),
        n_loaded,
        n_rejected,
    )


def load_csv_folder(
    spark: SparkSession, raw_folder: str, output_folder: str, by_name: bool = False
) -> LoadResult:
    """Recursively load every CSV file in ``raw_folder``. See ``lines`` for the validation rules."""
    with pin_file_splits(spark), tune_for_small_files(spark):
        validated_lines = lines.validate_file_lines(
            read_upload_files(spark, raw_folder), by_name
        )
        return write_uploads(validated_lines, output_folder)


def load_export(
    spark: SparkSession, export_folder: str, output_folder: str
) -> LoadResult:
    """Load a plain or gzipped CSV export losslessly. Only corrupt lines are quarantined."""
    with pin_file_splits(spark), preferring(spark, _SMALL_SPLIT_CONF):
        raw_lines = read_upload_files(spark, export_folder, line_end="\n")
        return write_uploads(
            lines.validate_file_lines(raw_lines, exported=True), output_folder
        )
