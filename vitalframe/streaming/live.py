"""Base classes for streaming jobs: query lifecycle and replay of archived tables."""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.tables import split_by_arrival, read_table_stream

REPLAY_BATCHES = 3


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under a single ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings

    @abstractmethod
    def source(
        self, landing_folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the landing folder as a stream."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result, which can be read while the job is running."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, with one batch per ``trigger_interval``, e.g. ``"1 minute"``.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(self.apply).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, landing_folder: str, files_per_batch: int | None = None) -> None:
        """Process every file that has landed since the last run, then return."""
        self.start(self.source(landing_folder, files_per_batch)).awaitTermination()


class TableStreamingJob(StreamingJob):
    """A streaming job that consumes Parquet files for a single input table."""

    input_table: str

    def source(
        self, landing_folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the landing folder as a stream."""
        return read_table_stream(
            self.spark, landing_folder, self.input_table, files_per_batch
        )

    def replay(
        self, archive_df: DataFrame, num_batches: int = REPLAY_BATCHES
    ) -> DataFrame:
        """Replay archived rows through a new job in arrival order and return its result.

        The rows are written in batches. The query stops after each one and resumes for the next.
        """
        landing_folder = f"{self.folder}/replayed"
        for batch_index, batch_df in enumerate(
            split_by_arrival(
                archive_df, compute_arrival_cutoffs(archive_df, num_batches)
            )
        ):
            batch_df.write.parquet(f"{landing_folder}/{batch_index}")
            self.catch_up(landing_folder)
        return self.result()


def compute_arrival_cutoffs(archive_df: DataFrame, num_batches: int) -> list[datetime]:
    """Return the timestamps that split the arrival time range into equal intervals."""
    min_ts, max_ts = archive_df.selectExpr(
        "min(received_at)", "max(received_at)"
    ).first()
    return (
        [min_ts + (max_ts - min_ts) * i / num_batches for i in range(1, num_batches)]
        if min_ts
        else []
    )
