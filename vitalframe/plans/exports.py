"""Exports for downstream systems: raw readings as CSV, and per-user JSON documents."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from vitalframe.figures import Figures
from vitalframe.functions import named_exprs, named, text
from vitalframe.ingest.lines import CSV_COLUMNS
from vitalframe.operators.sizing import spread
from vitalframe.schemas import SAMPLES_SCHEMA, STRING, enforce_schema, build_schema
from vitalframe.serving import documents
from vitalframe.sources.datasets import Dataset

# Hashing gives any ID a valid folder name and avoids collisions between IDs differing only in case.
USER_FOLDER_EXPR = "'u' || sha2(user_id, 256)"


def export_readings(
    readings: DataFrame, folder: str, compression: str | None = None
) -> dict[str, Dataset]:
    """Write the readings as CSV with headers: ``per_user`` (partitioned by user) and ``combined``.

    Rows are range-partitioned by user and time, so a high-volume user is written by many tasks,
    into files whose names sort in time order. Exact duplicates are distributed by input partition.
    The partition count scales with the row count, so each partition sorts without spilling to disk.
    Setting ``compression`` to ``gzip`` writes the same content to ``.csv.gz`` files.
    """
    spark = readings.sparkSession
    df = enforce_schema(readings, SAMPLES_SCHEMA, "readings").toDF(*CSV_COLUMNS)
    with_origin_df = df.withColumns(named_exprs(origin="spark_partition_id()"))
    sorted_df = (
        spread(with_origin_df, df.count(), *CSV_COLUMNS, "origin", by_range=True)
        .selectExpr(*CSV_COLUMNS, f"{USER_FOLDER_EXPR} AS user")
        .sortWithinPartitions("user", "timestamp")
        .withColumns(named_exprs(timestamp=text.format_iso_timestamp("timestamp")))
    )
    per_user = Dataset(
        spark, f"{folder}/per_user", sorted_df.schema, "csv", compression
    )
    per_user.write(sorted_df, ["user"])

    # Copy fields as strings to avoid parsing and reformatting them.
    string_schema = build_schema(**dict.fromkeys(CSV_COLUMNS, STRING))
    combined_df = Dataset(spark, f"{folder}/per_user", string_schema, "csv").read()
    Dataset(spark, f"{folder}/combined", string_schema, "csv", compression).write(
        combined_df
    )
    return {
        name: Dataset(spark, f"{folder}/{name}", df.schema, "csv")
        for name in ("per_user", "combined")
    }


def build_export_manifest(exports: Mapping[str, Dataset]) -> DataFrame:
    """Compute control totals per export and user by reading back the exported files."""
    export_dfs = [
        export.read().selectExpr("*", f"'{name}' AS copy")
        for name, export in exports.items()
    ]
    return (
        reduce(DataFrame.unionByName, export_dfs)
        .groupBy("copy", "user_id")
        .agg(
            *named(
                row_count="count(1)",
                first_ts="min(timestamp)",
                last_ts="max(timestamp)",
                hr_values="count(heart_rate)",
                spo2_values="count(spo2)",
                max_hr="max(heart_rate)",
                total_steps="coalesce(sum(steps), 0)",
            )
        )
    )


def export_documents(figures: Figures, folder: str) -> dict[str, Dataset]:
    """Write one JSON Lines dataset per document type, overwriting any previous output."""
    figures = figures.condensed()
    document_dfs = {
        "profile": documents.build_profile_documents(
            figures.summaries(), figures.alerts(), figures.settings
        ),
        "daily": documents.build_daily_documents(figures.daily),
        "trend": documents.build_trend_documents(figures.daily),
    }
    exports = {}
    for kind, df in document_dfs.items():
        schema = documents.DOCUMENT_TYPES[kind].schema
        exports[kind] = Dataset(df.sparkSession, f"{folder}/{kind}", schema, "json")
        exports[kind].write(df)
    return exports


def read_documents(exports: Mapping[str, Dataset]) -> DataFrame:
    """Parse each exported document with its declared schema and return it as a JSON string."""
    parsed_dfs = [
        export.read().selectExpr(
            "user_id",
            f"'{kind}' AS kind",
            f"CAST({documents.DOCUMENT_TYPES[kind].entries} AS BIGINT) AS entries",
            f"{documents.to_json_expr('*')} AS document",
        )
        for kind, export in exports.items()
    ]
    return reduce(DataFrame.unionByName, parsed_dfs)
