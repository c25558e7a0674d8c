"""Queries that load and validate the uploads stored as numbered lines in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from vitalframe.ingest.extras import ExtraFields
from vitalframe.ingest.lines import (
    validate_numbered_lines,
    get_rejected_lines,
    build_file_report,
)
from vitalframe.ingest.loading import write_uploads
from vitalframe.sources.folders import create_work_folder
from vitalframe.sources.tables import read_table


def _load_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_numbered_lines(
        read_table(spark, data_dir, "upload_lines"), by_name=True
    )


def ingest_drifted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads with any column order into one typed table, and quarantine invalid lines."""
    return write_uploads(
        _load_validated_lines(spark, data_dir), create_work_folder(spark, "ingest")
    ).readings


def keep_extra_upload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the values of unknown columns, and return them with each column's inferred type."""
    extras = ExtraFields.at(spark, create_work_folder(spark, "extras"))
    extras.write(read_table(spark, data_dir, "upload_lines"))
    return extras.read().drop("value")


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines rejected when loading by column name, with their text and reason for repair."""
    return get_rejected_lines(_load_validated_lines(spark, data_dir))


def upload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's header validity and its line counts by validation outcome."""
    return build_file_report(_load_validated_lines(spark, data_dir))
