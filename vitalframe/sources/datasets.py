"""Output datasets that are written and overwritten in full."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalframe.schemas import SchemaError
from vitalframe.sources.folders import Folder

# CSV round-trips losslessly: whitespace is preserved, quotes are doubled, and quoted fields may
# span lines. Multiline CSV is not splittable, so the number of records per file is capped.
# JSON writes null fields explicitly.
FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "maxRecordsPerFile": "2000000",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}

# With a null marker that never occurs, an empty field is still null but "" stays an empty string.
_READ_OPTIONS = {"mode": "FAILFAST", "nullValue": "\0"}
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "zlib.compress.level": "BEST_SPEED",
}

# A task writes to up to this many partitions concurrently before it falls back to sorting.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 48}


@dataclass(frozen=True)
class Dataset:
    """A folder of Parquet, CSV (with header) or JSON Lines files with a declared schema.

    ``compression`` overrides the format's default codec on write. Readers infer it from the files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    compression: str | None = None

    def __post_init__(self) -> None:
        if self.file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"format must be one of {sorted(FORMAT_OPTIONS)}, not {self.file_format!r}"
            )

    def write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), run: str | None = None
    ) -> None:
        """Overwrite the dataset with ``rows`` and record the ``run`` ID, if given.

        Raises ``FileExistsError`` if the folder contains anything other than previous output.
        """
        self._save(rows, partition_by, overwrite="static")
        if run:
            Folder(self.spark, self.path).stamp(run)

    def replace_partitions(self, rows: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._save(rows, partition_by, overwrite="dynamic")

    def clear(self, run: str | None = None) -> None:
        """Overwrite the dataset with an empty DataFrame."""
        self.write(self.spark.read.schema(self.schema).parquet().limit(0), run=run)

    def read(self) -> DataFrame:
        """Read the dataset using the declared schema."""
        options = FORMAT_OPTIONS[self.file_format] | _READ_OPTIONS
        df = self.spark.read.load(self.path, self.file_format, self.schema, **options)
        return df.selectExpr(*self.schema.names)

    def is_complete(self) -> bool:
        """Return whether the dataset exists and its last write completed."""
        return Folder(self.spark, self.path).is_complete()

    def run(self) -> str | None:
        """Return the run ID of the last write, or None if it was interrupted or had no run ID."""
        return Folder(self.spark, self.path).run() if self.is_complete() else None

    def _save(
        self, rows: DataFrame, partition_by: Sequence[str], overwrite: str
    ) -> None:
        if Folder(self.spark, self.path).holds_foreign_files():
            raise FileExistsError(
                f"{self.path} holds files that are not earlier output"
            )
        rows = rows.selectExpr(*self.schema.names)
        actual_schema = rows.schema.simpleString()
        expected_schema = self.schema.simpleString()
        if actual_schema != expected_schema:
            raise SchemaError(
                f"{self.path} is declared as {expected_schema}, but got {actual_schema}"
            )
        options = (
            FORMAT_OPTIONS[self.file_format]
            | _WRITE_OPTIONS
            | {"partitionOverwriteMode": overwrite}
        )
        if self.compression:
            options["compression"] = self.compression
        writer = (
            rows.write.format(self.file_format).mode("overwrite").options(**options)
        )
        writer.save(self.path, partitionBy=list(partition_by) or None)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting previous output, and read them back."""
    dataset = Dataset(rows.sparkSession, path, rows.schema)
    dataset.write(rows)
    return dataset.read()
