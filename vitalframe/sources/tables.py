"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from vitalframe.schemas import INPUT_SCHEMAS, enforce_schema

# By default Spark skips files over a week older than the newest, which would miss restored files.
_MAX_FILE_AGE = "365000d"


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, enforcing its declared schema and converting NaN to null."""
    df = spark.read.parquet(get_table_path(data_dir, table))
    return enforce_schema(df, INPUT_SCHEMAS[table], table)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive stream reader that processes each file once, regardless of its age."""
    reader = spark.readStream.schema(schema)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files from a landing folder."""
    schema = INPUT_SCHEMAS[table]
    return enforce_schema(
        create_file_stream_reader(spark, schema, files_per_batch).parquet(folder),
        schema,
        table,
    )


def split_by_arrival(
    df: DataFrame, cutoffs: Sequence[date | datetime]
) -> list[DataFrame]:
    """Split ``df`` into half-open ``received_at`` ranges at the ascending ``cutoffs``."""
    timestamps = [f"TIMESTAMP_NTZ '{cutoff.isoformat()}'" for cutoff in cutoffs]
    lower_bounds = ["true"] + [
        f"received_at >= {timestamp}" for timestamp in timestamps
    ]
    upper_bounds = [f"received_at < {timestamp}" for timestamp in timestamps] + ["true"]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]
