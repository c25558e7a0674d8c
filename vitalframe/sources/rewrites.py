"""Crash-safe rewrites of a dataset with a subset of its own rows.

Spark cannot overwrite a path it is reading, and an interrupted overwrite has already deleted the
old files. The retained rows are therefore staged first, and a commit marker records that the staged
copy is complete and what it replaces. Only then is the original overwritten. The marker is cleared
before the staged copy, so a partial copy is never published.

Rows are not repartitioned. Each date's rows are read together, so a shuffle would gain nothing.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitalframe.session import preferring
from vitalframe.sources.datasets import CONCURRENT_WRITER_CONF, Dataset
from vitalframe.sources.folders import Folder

_WHOLE, _DATES, _EMPTY = "whole", "dates", "empty"


@dataclass(frozen=True)
class RewritableDataset:
    """A ``dataset`` with a run marker and a staging folder, partitioned by date if ``dated``."""

    dataset: Dataset
    work_path: str
    dated: bool = False

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire dataset with ``rows``, removing everything else in its folder."""
        self._replace(rows, _WHOLE)

    def replace_dates(self, rows: DataFrame) -> None:
        """Overwrite the date partitions present in ``rows``, leaving all others untouched."""
        self._replace(rows, _DATES)

    def write(self, rows: DataFrame, run: str) -> None:
        """Write rows from another source using the dataset's partitioning."""
        with preferring(rows.sparkSession, CONCURRENT_WRITER_CONF):
            self.dataset.write(rows, ["local_date"] if self.dated else [], run)

    def settle(self) -> None:
        """Complete a pending rewrite, unless another run has since written the dataset."""
        staging = self._beside("spare")
        commit_marker = self._beside("order")
        if (
            staging.run() == _EMPTY
            or not Folder(staging.spark, staging.path).children()
        ):
            return
        mode, _, run = (commit_marker.run() or "").partition("_")
        if mode == _WHOLE and self.dataset.run() in (None, run):
            self.write(staging.read(), run)
        elif mode == _DATES and self.dataset.run() == run:
            with preferring(staging.spark, CONCURRENT_WRITER_CONF):
                self.dataset.replace_partitions(staging.read(), ["local_date"])
        commit_marker.clear()
        staging.clear(_EMPTY)

    def _beside(self, name: str) -> Dataset:
        return Dataset(
            self.dataset.spark, f"{self.work_path}/{name}", self.dataset.schema
        )

    def _replace(self, rows: DataFrame, mode: str) -> None:
        self._beside("spare").write(rows)
        self._beside("order").clear(f"{mode}_{self.dataset.run()}")
        self.settle()
