"""Streaming job that ingests CSV uploads from a landing folder."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitalframe.functions import named
from vitalframe.ingest import lines
from vitalframe.schemas import (
    DATE,
    LONG,
    STRING,
    USER_DAY_KEY,
    TIMESTAMP_NTZ,
    build_schema,
)
from vitalframe.sources.batch_tables import AppendTable, CompactingAppendTable
from vitalframe.sources.uploads import (
    HiddenUploadError,
    check_for_hidden_uploads,
    tune_for_small_files,
    stream_upload_files,
)
from vitalframe.streaming.live import StreamingJob
from vitalframe.tiers.cleaning import with_calendar_columns

log = logging.getLogger(__name__)

_COUNTS_SCHEMA = build_schema(
    user_id=STRING,
    local_date=DATE,
    row_count=LONG,
    hr_values=LONG,
    spo2_values=LONG,
    first_ts=TIMESTAMP_NTZ,
    last_ts=TIMESTAMP_NTZ,
)


class LiveUploads(StreamingJob):
    """Ingests each CSV file exactly once, quarantining invalid lines and keeping running counts.

    Spark cannot read files whose names start with ``_`` or a dot. These hidden files do not block
    ingestion: they are logged as errors at startup and on every batch, and loaded once renamed.
    """

    _landing_folder: str | None = None

    @cached_property
    def _lines(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder}/lines", lines.VALIDATED_FILE_LINES_SCHEMA
        )

    @cached_property
    def _counts(self) -> CompactingAppendTable:
        return CompactingAppendTable(
            self.spark, f"{self.folder}/counts", _COUNTS_SCHEMA
        )

    def source(
        self, landing_folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame of lines from the files in the landing folder."""
        self._landing_folder = landing_folder
        self._report_hidden_files()
        return stream_upload_files(self.spark, landing_folder, files_per_batch)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume from the checkpoint. The query retains the Spark config set at startup."""
        with tune_for_small_files(stream_df.sparkSession):
            return super().start(stream_df, trigger_interval)

    def catch_up(self, landing_folder: str, files_per_batch: int | None = None) -> None:
        """Process all files added since the last run, limiting the number of file listing tasks."""
        with tune_for_small_files(self.spark):
            super().catch_up(landing_folder, files_per_batch)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate and store a micro-batch's lines, then append counts of the accepted readings."""
        self._report_hidden_files()
        if not self._lines.has(batch_id):
            self._lines.append(batch_id, lines.validate_file_lines(batch_df))
        accepted_df = with_calendar_columns(
            lines.accepted(self._lines.read([batch_id]))
        )
        counts_df = accepted_df.groupBy(*USER_DAY_KEY).agg(
            *named(
                row_count="count(1)",
                hr_values="count(heart_rate)",
                spo2_values="count(spo2)",
                first_ts="min(ts)",
                last_ts="max(ts)",
            )
        )
        self._counts.append(batch_id, counts_df)

    def readings(self) -> DataFrame:
        """Return the typed readings ingested so far."""
        return lines.accepted(self._lines.read())

    def quarantine(self) -> DataFrame:
        """Return the lines rejected so far, with their rejection reasons."""
        return lines.get_rejected_lines(self._lines.read())

    def result(self) -> DataFrame:
        """Aggregate the per-batch counts into ingestion totals per user and day."""
        return (
            self._counts.read()
            .groupBy(*USER_DAY_KEY)
            .agg(
                *named(
                    row_count="sum(row_count)",
                    hr_values="sum(hr_values)",
                    spo2_values="sum(spo2_values)",
                    first_ts="min(first_ts)",
                    last_ts="max(last_ts)",
                )
            )
        )

    def _report_hidden_files(self) -> None:
        try:
            if self._landing_folder:
                check_for_hidden_uploads(self.spark, self._landing_folder)
        except HiddenUploadError as exc:
            log.error("%s", exc)
