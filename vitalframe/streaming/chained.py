"""Streaming jobs that use Spark's state store and watermarks without dropping late data.

A stateful operator drops rows behind its watermark, so the raw stream is never fed to one.
Each micro-batch is first persisted to tables, where late rows are reconciled, producing a log with
no late rows. A second, stateful query consumes that log and stores the result. It runs to
completion within every batch of the first query, so it never reads a partially written log, and
either query recovers from an interruption by retrying that batch.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame

from vitalframe.sources.datasets import Dataset
from vitalframe.streaming.live import StreamingJob


class ChainedJob(StreamingJob):
    """An ingestion query chained to a stateful query.

    ``state_rows`` holds the state store row counts observed during the last batch.
    """

    state_rows: tuple[int, ...] = ()

    @abstractmethod
    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Persist a micro-batch and append the stateful query's input to the log."""

    @abstractmethod
    def follow(self) -> DataFrame:
        """Build the stateful stream that consumes the log."""

    @abstractmethod
    def store(self, emitted_df: DataFrame, batch_id: int) -> None:
        """Update the stored result with rows emitted by ``follow``."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record the batch, then run the stateful query on the new log rows and watermark."""
        self.record(batch_df, batch_id)
        writer = (
            self.follow()
            .writeStream.foreachBatch(self._take)
            .trigger(availableNow=True)
        )
        query = writer.option("checkpointLocation", f"{self.folder}/state").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        operators = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
        if any(op.numRowsDroppedByWatermark for op in operators):
            raise RuntimeError(
                f"the log in {self.folder} held rows behind its watermark"
            )
        self.state_rows = tuple(op.numRowsTotal for op in operators)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage ``batch_df`` once, since every action on it would update the state store again."""
        staging = Dataset(self.spark, f"{self.folder}/emitted", batch_df.schema)
        staging.write(batch_df)
        if not staging.read().isEmpty():
            self.store(staging.read(), batch_id)
