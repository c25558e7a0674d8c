"""Erase users from all datasets of a batch run and write an audit receipt.

Each user's metrics are independent of other users, so nothing is recomputed: the erased users' rows
are filtered out and the alert list is renumbered. An erasure first writes a journal of where each
user's rows are stored. If it is interrupted after that, the next call resumes it from the journal
alone.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.functions import named_exprs, named
from vitalframe.operators.joins import salted_join
from vitalframe.operators.numbering import with_position
from vitalframe.plans.insights import Insights, identify, run_end_to_end
from vitalframe.plans.processing import Tiers
from vitalframe.schemas import (
    BOOLEAN,
    DATE,
    INPUT_SCHEMAS,
    LONG,
    STRING,
    enforce_schema,
    build_schema,
)
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.batch_tables import KEY_SIZE_EXPR, MAX_BROADCAST_KEY_BYTES
from vitalframe.sources.datasets import Dataset
from vitalframe.sources.folders import Folder, materialize
from vitalframe.sources.rewrites import RewritableDataset

log = logging.getLogger(__name__)

_USER_DATASET_SCHEMA = build_schema(dataset=STRING, user_id=STRING, erased=BOOLEAN)
RECEIPT_SCHEMA = build_schema(_USER_DATASET_SCHEMA, rows_before=LONG, rows_after=LONG)

_JOURNAL_SCHEMA = build_schema(_USER_DATASET_SCHEMA, day=STRING, count=LONG)
_RAW_READINGS_SCHEMA = build_schema(INPUT_SCHEMAS["readings"], local_date=DATE)
_PARTITION_DATE_EXPR = "coalesce(string(local_date), '')"

Datasets = Mapping[str, RewritableDataset]


class ErasureError(RuntimeError):
    """Raised when the stored row counts fail verification after an erasure."""


@dataclass(frozen=True)
class StoredRun:
    """The tiers, alerts, summaries and optional raw readings stored under ``folder``."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def store(self, readings: DataFrame, settings: Settings = DEFAULTS) -> None:
        """Call ``run_end_to_end`` and write a copy of the readings as the ``raw`` dataset."""
        raw, readings = self._all()["raw"], enforce_schema(
            readings, INPUT_SCHEMAS["readings"], "readings"
        )
        raw_path = urlparse(Folder(self.spark, raw.dataset.path).qualified().path).path
        if any(f"{raw_path}/" in unquote(file) for file in readings.inputFiles()):
            raise ValueError(
                f"{raw.dataset.path} cannot be replaced while it is being read"
            )
        run_id = run_end_to_end(
            readings, self.folder, settings, self.file_format
        ).summaries.run()
        if raw.dataset.run() != run_id:
            raw.write(readings.withColumns(named_exprs(local_date="date(ts)")), run_id)

    def datasets(self) -> Datasets:
        """Recover interrupted rewrites and return the datasets by name. All must share a run ID."""
        datasets = self._all()
        for stored in datasets.values():
            stored.settle()
        if not Folder(self.spark, datasets["raw"].dataset.path).children():
            del datasets["raw"]
        run_ids = {stored.dataset.run() for stored in datasets.values()}
        if len(run_ids) > 1 or None in run_ids:
            raise ValueError(f"{self.folder} does not hold one finished run")
        return datasets

    def _all(self) -> dict[str, RewritableDataset]:
        storage_args = (self.spark, self.folder, self.file_format)
        raw = Dataset(
            self.spark, f"{self.folder}/raw", _RAW_READINGS_SCHEMA, self.file_format
        )
        datasets = (
            {"raw": raw}
            | Tiers.at(*storage_args)._asdict()
            | Insights.at(*storage_args)._asdict()
        )
        date_partitioned = ("raw", "minute") if self.file_format == "parquet" else ()
        return {
            name: RewritableDataset(
                dataset, f"{self.folder}/erasure/{name}", name in date_partitioned
            )
            for name, dataset in datasets.items()
        }


def find_orphaned_users(run: StoredRun, wearers: DataFrame) -> DataFrame:
    """Return each ``user_id`` that has readings in the run but no row in ``wearers``."""
    users = run.datasets()["minute"].dataset.read().select("user_id").distinct()
    return users.join(wearers, "user_id", "left_anti")


def erase_users(run: StoredRun, users: DataFrame) -> Dataset:
    """Erase every ``user_id`` in ``users`` from a run, and return the stored receipt.

    For each dataset and user in the run, the receipt holds an ``erased`` flag and the stored row
    counts before and after. ``ErasureError`` is raised if an erased user still has rows or another
    user's row count changed. IDs are matched exactly; null, duplicate and unknown IDs are harmless.
    The operation is idempotent: repeating it writes nothing and returns the original receipt.

    The datasets keep their run ID, so restarting that run does not restore erased users. No other
    job may use the folder until the erasure has finished.
    """
    datasets = run.datasets()
    run_id = datasets["daily"].dataset.run()
    journal = Dataset(run.spark, f"{run.folder}/erasure/journal", _JOURNAL_SCHEMA)
    if (journal.run() or "").startswith(run_id):
        _verify_receipt(_apply_journal(journal, datasets, run.folder))

    ids = materialize(
        enforce_schema(users, build_schema(user_id=STRING), "users").dropna().distinct()
    )
    erasure_id = f"{run_id}_{identify(ids)[1]}"
    row_counts = _make_erasure_flagger(ids)(_count(datasets))
    receipt = _get_receipt_dataset(run.spark, run.folder, erasure_id)
    if not (receipt.is_complete() and row_counts.filter("erased").isEmpty()):
        journal.write(row_counts, run=erasure_id)
        _apply_journal(journal, datasets, run.folder)
    return _verify_receipt(receipt)


def _apply_journal(journal: Dataset, datasets: Datasets, folder: str) -> Dataset:
    """Apply the journal's pending rewrites, write the receipt, and clear the journal."""
    row_counts = journal.read()
    checkpoints = Folder(journal.spark, journal.path)
    flag_erased = _make_erasure_flagger(
        row_counts.filter("erased").select("user_id").distinct()
    )
    partitions = row_counts.groupBy("dataset", "day").agg(
        *named(hit="any(erased)", only="every(erased)")
    )
    # Safe to collect: there is at most one row per dataset and date.
    affected_partitions = partitions.filter("hit").collect()
    for name, stored in datasets.items():
        fully_erased_by_date = {
            row.day: row.only for row in affected_partitions if row.dataset == name
        }
        if fully_erased_by_date and not checkpoints.noted(name):
            _rewrite(stored, fully_erased_by_date, flag_erased)
            checkpoints.note(name, "rewritten")
            log.info("Rewrote %s without the erased users.", name)

    receipt = _get_receipt_dataset(journal.spark, folder, journal.run())
    receipt.write(_compare_row_counts(row_counts, _count(datasets), list(datasets)))
    journal.clear()
    return receipt


def _rewrite(
    stored: RewritableDataset,
    fully_erased_by_date: Mapping[str, bool],
    flag_erased: Callable,
) -> None:
    """Remove erased rows, overwriting only the affected date partitions when that is safe.

    Dynamic partition overwrite cannot empty a partition, and it leaves behind uncommitted files
    from interrupted writes. In either case the whole dataset is rewritten.
    """
    df = stored.dataset.read()
    has_uncommitted_files = Folder(
        df.sparkSession, stored.dataset.path
    ).holds_unfinished_files()
    if stored.dated and not (
        has_uncommitted_files or any(fully_erased_by_date.values())
    ):
        stored.replace_dates(
            flag_erased(
                df.filter(F.expr(_PARTITION_DATE_EXPR).isin(*fully_erased_by_date))
            ).filter("NOT erased")
        )
        return
    retained_df = flag_erased(df).filter("NOT erased")
    if "position" in df.columns:
        retained_df = with_position(
            retained_df.withColumnRenamed("position", "former"), ["former"]
        )
    stored.replace_all(retained_df)


def _make_erasure_flagger(ids: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds the ``erased`` flag, broadcasting ``ids`` if small enough."""
    (key_bytes,) = ids.selectExpr(f"coalesce(sum({KEY_SIZE_EXPR}), 0)").first()
    flags = ids.withColumns(named_exprs(erased="true"))

    def flag_erased(df: DataFrame) -> DataFrame:
        if key_bytes <= MAX_BROADCAST_KEY_BYTES:
            joined_df = df.join(F.broadcast(flags), "user_id", "left")
        else:
            joined_df = salted_join(df, flags, ["user_id"], "left")
        return joined_df.withColumns(named_exprs(erased="erased IS NOT NULL"))

    return flag_erased


def _count(datasets: Datasets) -> DataFrame:
    """Count stored rows per dataset, user and date partition, scanning only the user IDs."""
    counts = (
        stored.dataset.read()
        .groupBy("user_id", *named(day=_PARTITION_DATE_EXPR if stored.dated else "''"))
        .agg(*named(dataset=f"'{name}'", count="count(1)"))
        for name, stored in datasets.items()
    )
    return reduce(DataFrame.unionByName, counts)


def _compare_row_counts(
    before: DataFrame, after: DataFrame, names: list[str]
) -> DataFrame:
    """Return before and after row counts for every dataset and user, including zero counts."""

    def row_count_expr(name: str, null_check: str) -> str:
        return f"sum(IF(dataset = '{name}' AND erased {null_check}, count, 0))"

    struct_exprs = ", ".join(
        f"""struct('{name}' AS dataset, {row_count_expr(name, "IS NOT NULL")} AS rows_before,
                   {row_count_expr(name, "IS NULL")} AS rows_after)"""
        for name in names
    )
    combined_df = before.unionByName(after, allowMissingColumns=True)
    per_user = combined_df.groupBy("user_id").agg(
        *named(erased="any(erased)", held=f"array({struct_exprs})")
    )
    return per_user.selectExpr("user_id", "erased", "inline(held)")


def _get_receipt_dataset(spark: SparkSession, folder: str, name: str) -> Dataset:
    return Dataset(spark, f"{folder}/receipts/{name}", RECEIPT_SCHEMA)


def _verify_receipt(receipt: Dataset) -> Dataset:
    if (
        mismatch_count := receipt.read()
        .filter("rows_after <> IF(erased, 0, rows_before)")
        .count()
    ):
        raise ErasureError(
            f"{mismatch_count} rows of the receipt at {receipt.path} are not as they must be"
        )
    return receipt
