"""Readers for uploaded CSV files, which load text lines so large files are split across tasks."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from vitalframe.schemas import STRING, build_schema
from vitalframe.session import preferring
from vitalframe.sources.folders import Folder
from vitalframe.sources.tables import create_file_stream_reader

_LINE_SCHEMA = build_schema(line_text=STRING)
_LINE_COLUMNS = (
    "_metadata.file_path AS file_id",
    "_metadata.file_block_start AS split",
    "line_text",
)
_MIN_PARTITIONS_CONF_KEY = "spark.sql.files.minPartitionNum"
_OPEN_COST_CONF_KEY = "spark.sql.files.openCostInBytes"
_LISTING_PARALLELISM_CONF_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class HiddenUploadError(ValueError):
    """Raised when an upload folder contains files that Spark would skip because of their names."""


def check_for_hidden_uploads(spark: SparkSession, folder: str) -> None:
    """Raise ``HiddenUploadError`` if any name under the folder starts with ``_`` or ``.``."""
    if hidden_paths := Folder(spark, folder).hidden_entries():
        raise HiddenUploadError(
            f"{len(hidden_paths)} uploads cannot be read until they are renamed without a leading"
            f" _ or dot: {', '.join(hidden_paths[:10])}"
        )


def read_upload_files(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Recursively read a folder's files as lines, each with its file path and ``split`` offset.

    ``line_end`` overrides the standard line separators. Hidden uploads raise an error.
    """
    lines_df = spark.read.schema(_LINE_SCHEMA).text(
        folder, recursiveFileLookup=True, lineSep=line_end
    )
    check_for_hidden_uploads(spark, folder)
    return lines_df.selectExpr(*_LINE_COLUMNS)


def stream_upload_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of uploaded files as they arrive. A file never spans micro-batches."""
    return (
        create_file_stream_reader(spark, _LINE_SCHEMA, files_per_batch)
        .text(folder)
        .selectExpr(*_LINE_COLUMNS)
    )


def pin_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily pin file split boundaries across scans, even if the executor count changes."""
    return preferring(
        spark, {_MIN_PARTITIONS_CONF_KEY: spark.sparkContext.defaultParallelism}
    )


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Pack more small files into each task. By default a task lists one path or reads 32 files."""
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    return preferring(
        spark,
        {
            _OPEN_COST_CONF_KEY: "128k",
            _LISTING_PARALLELISM_CONF_KEY: listing_parallelism,
        },
    )
