"""Parquet tables updated in numbered batches with exactly-once semantics.

Each batch is a regular Spark write to its own numbered folder, and is committed only when that
write completes. A failure therefore leaves the last committed version readable, a retry overwrites
the incomplete folder, and a replayed batch is skipped. A batch writes only changed rows. Each table
supports a single writer at a time. Only the folders that a step needs are checked for completion,
so the only per-batch cost of a long history is a larger directory listing.

State tables partition each batch by week and user bucket. A ``ScanFilter`` specifies the weeks and
buckets it needs as literals, which enables partition pruning. The bucket count comes from the
session's ``spark.vitalframe.userBuckets`` when a table is first written, and is persisted with
the table.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalframe.functions import clock, named_exprs, named
from vitalframe.operators.joins import salted_join
from vitalframe.schemas import BOOLEAN, DATE, INT, LONG, build_schema
from vitalframe.session import preferring
from vitalframe.sources.datasets import CONCURRENT_WRITER_CONF, Dataset
from vitalframe.sources.folders import Folder, materialize
from vitalframe.sources.tables import create_file_stream_reader

ScanFilter = Callable[[DataFrame], DataFrame]

# Number of batches between compaction checks, and the number after which a snapshot is forced.
SNAPSHOT_INTERVAL = 16
MAX_BATCHES_PER_SNAPSHOT = 256

USER_BUCKETS_CONF_KEY = "spark.vitalframe.userBuckets"
DEFAULT_USER_BUCKETS = 16
# Every bucket count must divide this value, so that a scan filter works on any table.
MAX_USER_BUCKETS = 4096

MAX_BROADCAST_KEY_BYTES = 32 << 20
KEY_SIZE_EXPR = "octet_length(user_id) + 48"

_NUMBER_PARTITION_PREFIX = "number="


class UserBuckets:
    """The bucket count of the table in a folder, immutable once persisted."""

    def __init__(self, folder: Folder) -> None:
        self._folder, self._fixed = folder, None

    def count(self) -> int:
        """Return the persisted bucket count, or the default if there is none."""
        self._fixed = self._fixed or self._folder.noted("BUCKETS")
        return int(self._fixed or DEFAULT_USER_BUCKETS)

    def fix(self) -> int:
        """Pin and return the bucket count. An empty table takes it from the session config."""
        count = self.count()
        if not self._fixed:
            if not self._folder.children():
                count = int(
                    self._folder.spark.conf.get(USER_BUCKETS_CONF_KEY, str(count))
                )
            if count < 1 or MAX_USER_BUCKETS % count:
                raise ValueError(
                    f"{USER_BUCKETS_CONF_KEY} must divide {MAX_USER_BUCKETS}"
                )
            self._folder.note("BUCKETS", count)
        return count


class AppendTable:
    """An append-only table, partitioned by week and user bucket when ``buckets`` is given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        buckets: UserBuckets | None = None,
    ) -> None:
        self.schema = schema
        self._root = Folder(spark, path)
        self._buckets = buckets
        self._folders = {}
        if buckets and "local_date" in schema.names:
            self._folders["week"] = DATE
        if buckets and "user_id" in schema.names:
            self._folders["bucket"] = INT
        self._stored = build_schema(schema, **self._folders)

    def has(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return self._folder(batch).is_complete()

    def batches(self, after: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally only those above ``after``."""
        candidate_ids = (
            batch_id for batch_id in self._begun() if after is None or batch_id > after
        )
        return list(filter(self.has, candidate_ids))

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return next(filter(self.has, reversed(self._begun())), None)

    def append(self, batch: int, rows: DataFrame, gather: bool = True) -> None:
        """Append ``rows`` unless the batch is already committed. New batch IDs must increase.

        Rows are sorted by date, then by user if bucketed, so readers can skip data using Parquet
        statistics. With ``gather=False`` they are written as is, which avoids a shuffle and a
        sort when the input is already suitably ordered.
        """
        if self.has(batch):
            return
        if (last_batch_id := self.last_batch()) is not None and batch < last_batch_id:
            raise ValueError(
                f"batch {batch} comes after batch {last_batch_id}: numbers must rise"
            )
        sort_cols = ["local_date"] if "local_date" in self.schema.names else []
        if "week" in self._folders:
            rows = rows.withColumns(named_exprs(week=clock.WEEK_START))
        if "bucket" in self._folders:
            rows = rows.withColumns(
                named_exprs(bucket=_user_bucket_expr(self._buckets.fix()))
            )
            sort_cols.append("user_id")
        if gather and self._folders:
            rows = rows.hint("rebalance", *self._folders)
        if gather and sort_cols:
            rows = rows.sortWithinPartitions(*self._folders, *sort_cols)
        with preferring(rows.sparkSession, {} if gather else CONCURRENT_WRITER_CONF):
            Dataset(*self._folder(batch), self._stored).write(rows, list(self._folders))

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (default: all), including any ``week`` and ``bucket`` columns."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        paths = [self._folder(batch_id).path for batch_id in batch_ids]
        reader = self._root.spark.read.schema(self._stored)
        if paths:
            df = reader.option("basePath", self._root.path).parquet(*paths)
        else:
            df = reader.parquet().limit(0)
        if "bucket" in self._folders:
            df = df.withMetadata("bucket", {"count": self._buckets.count()})
        return df.selectExpr(*self._stored.names)

    def stream(self) -> DataFrame:
        """Read the table as a stream, which must run only between appends and after the first."""
        return create_file_stream_reader(self._root.spark, self.schema).parquet(
            self._root.path
        )

    def size(self, batch_ids: Iterable[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(self._folder(batch_id).size() for batch_id in batch_ids)

    def _begun(self) -> list[int]:
        names = (
            name
            for name in self._root.children()
            if name.startswith(_NUMBER_PARTITION_PREFIX)
        )
        return sorted(
            int(name.removeprefix(_NUMBER_PARTITION_PREFIX)) for name in names
        )

    def _folder(self, batch: int) -> Folder:
        return self._root.child(f"{_NUMBER_PARTITION_PREFIX}{batch:08d}")


class UpsertTable:
    """A merge-on-read table with one row per key, supporting inserts, updates and deletes.

    Reads merge the batches since the last snapshot. A new snapshot is written once they exceed
    its size, which bounds both read and write amplification. Files are never deleted: folders
    numbered below the latest snapshot are no longer read and can be expired.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        self.schema = schema
        self.key = list(key)
        storage_schema = build_schema(schema, batch=LONG, deleted=BOOLEAN)
        self._buckets = buckets = UserBuckets(Folder(spark, path))
        self._changes = AppendTable(spark, f"{path}/changes", storage_schema, buckets)
        self._snapshots = AppendTable(
            spark, f"{path}/snapshots", storage_schema, buckets
        )

    def has(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return self._changes.has(batch)

    def batches(self) -> list[int]:
        """Return committed batch IDs in ascending order."""
        return self._changes.batches()

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return self._changes.last_batch()

    def bucket_count(self) -> int:
        """Return the bucket count used for writes."""
        return self._buckets.fix()

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        """Add the ``bucket`` that each row would be stored in."""
        return rows.withColumns(
            named_exprs(bucket=_user_bucket_expr(self._buckets.fix()))
        )

    def upsert(self, batch: int, rows: DataFrame, gather: bool = True) -> None:
        """Upsert ``rows`` by key unless the batch is already committed."""
        self.commit(batch, rows.withColumns(named_exprs(deleted="false")), gather)

    def apply_changes(self, batch: int, diff_df: DataFrame) -> None:
        """Apply the diff produced by ``compare`` unless the batch is already committed."""
        changed_df = diff_df.filter("change <> 'unchanged'")
        self.commit(
            batch, changed_df.selectExpr(*self.key, "new.*", "new IS NULL AS deleted")
        )

    def read(self, *scan_filters: ScanFilter, with_batch: bool = False) -> DataFrame:
        """Read the current rows, optionally with the ``batch`` that last wrote each one.

        ``scan_filters`` filter on key columns and are applied before merging.
        """
        snapshot_ids, change_ids = self._live_batches()
        df = self._changes.read(change_ids)
        if snapshot_ids:
            df = df.unionByName(self._snapshots.read(snapshot_ids))
        for scan_filter in scan_filters:
            df = scan_filter(df)
        if len(snapshot_ids + change_ids) > 1:
            df = self._newest(df.drop("week", "bucket"))
        return self._visible(df, with_batch)

    def written_by(self, batch: int) -> DataFrame:
        """Return the rows inserted or updated by a batch."""
        return self._visible(self._changes.read([batch]))

    def compact(self) -> None:
        """Write the current rows as a snapshot that later reads start from."""
        if (last_batch_id := self.last_batch()) is not None:
            snapshot_df = self.read(with_batch=True).withColumns(
                named_exprs(deleted="false")
            )
            self._snapshots.append(last_batch_id, snapshot_df)

    def commit(self, batch: int, rows: DataFrame, gather: bool = True) -> None:
        """Write ``rows`` unless the batch is already committed. ``deleted`` marks tombstones."""
        self._changes.append(
            batch, rows.withColumns(named_exprs(batch=f"{batch}L")), gather
        )
        snapshot_ids, change_ids = self._live_batches()
        if len(change_ids) % SNAPSHOT_INTERVAL == 0:
            exceeds_snapshot_size = self._changes.size(
                change_ids
            ) > self._snapshots.size(snapshot_ids)
            if exceeds_snapshot_size or len(change_ids) >= MAX_BATCHES_PER_SNAPSHOT:
                self.compact()

    def _live_batches(self) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the batches after it."""
        snapshot_id = self._snapshots.last_batch()
        return ([] if snapshot_id is None else [snapshot_id]), self._changes.batches(
            after=snapshot_id
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_exprs = {
            name: f"max_by({name}, batch)"
            for name in rows.columns
            if name not in self.key
        }
        return rows.groupBy(*self.key).agg(*named(**latest_exprs))

    def _visible(self, rows: DataFrame, with_batch: bool = False) -> DataFrame:
        columns = self.schema.names + (["batch"] if with_batch else [])
        return rows.filter("NOT deleted").selectExpr(*columns)


class GroupedUpsertTable(UpsertTable):
    """A table with any number of rows per key, which a batch replaces as a group."""

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Keep each key's latest group. If stale keys fit in a broadcast, rows are not shuffled."""
        version_cols = [*self.key, "batch"]
        latest_batch_col = named_exprs(
            latest=f"max(batch) OVER (PARTITION BY {', '.join(self.key)})"
        )
        rows = rows.dropna(subset=self.key)
        counts_df = materialize(
            rows.groupBy(*version_cols).count().withColumns(latest_batch_col)
        )
        stale_keys_df = counts_df.filter("batch < latest").select(*version_cols)
        key_bytes = KEY_SIZE_EXPR if "user_id" in self.key else 8 * len(version_cols)
        (size_bytes,) = stale_keys_df.selectExpr(
            f"coalesce(sum({key_bytes}), 0)"
        ).first()
        if size_bytes <= MAX_BROADCAST_KEY_BYTES:
            return rows.join(F.broadcast(stale_keys_df), version_cols, "left_anti")
        latest_keys_df = counts_df.filter("batch = latest").select(*version_cols)
        return salted_join(rows, latest_keys_df, version_cols, counts=counts_df)


class CompactingAppendTable(UpsertTable):
    """An append-only table that uses snapshots only to compact its many small batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(spark, path, schema, key=())

    def append(self, batch: int, rows: DataFrame, gather: bool = True) -> None:
        """Append ``rows`` unless the batch is already committed."""
        self.commit(batch, rows.withColumns(named_exprs(deleted="false")), gather)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return rows


def make_key_filter(rows: DataFrame, *columns: str, exactly: bool = True) -> ScanFilter:
    """Build a scan filter that matches ``rows`` on ``columns``, which must include ``user_id``.

    The distinct buckets and dates, both bounded sets, are collected for partition pruning. The
    keys are broadcast if they are small enough, so unmatched rows are never shuffled. Larger key
    sets need a shuffle join; ``exactly=False`` skips it and keeps the unmatched rows too.
    """
    keys_df = rows.select(*columns).distinct()
    has_date_key = "local_date" in columns
    size_bytes, fine_buckets, days = keys_df.selectExpr(
        f"coalesce(sum({KEY_SIZE_EXPR}), 0)",
        f"collect_set({_user_bucket_expr(MAX_USER_BUCKETS)})",
        "collect_set(local_date)" if has_date_key else "NULL",
    ).first()
    join_keys_df = (
        F.broadcast(keys_df) if size_bytes <= MAX_BROADCAST_KEY_BYTES else keys_df
    )

    def filter_by_keys(df: DataFrame) -> DataFrame:
        num_buckets = df.schema["bucket"].metadata["count"]
        buckets = sorted({bucket % num_buckets for bucket in fine_buckets})
        pruned_df = (make_date_filter(days)(df) if has_date_key else df).filter(
            _in_predicate("bucket", buckets)
        )
        if size_bytes > MAX_BROADCAST_KEY_BYTES and not exactly:
            return pruned_df
        return pruned_df.join(join_keys_df, list(columns), "left_semi")

    return filter_by_keys


def make_date_filter(days: Sequence[date]) -> ScanFilter:
    """Build a scan filter for the given dates. Predicate pushdown skips all other dates."""
    weeks = {day - timedelta(days=day.weekday()) for day in days}
    predicates = [
        _in_predicate(column, [f"DATE '{day.isoformat()}'" for day in values])
        for column, values in (("week", weeks), ("local_date", days))
    ]
    return lambda df: df.filter(" AND ".join(predicates))


def make_start_date_filter(day: date) -> ScanFilter:
    """Build a scan filter for dates on or after ``day``. Earlier week partitions are pruned."""
    week_start = day - timedelta(days=day.weekday())
    return lambda df: df.filter(
        f"week >= DATE '{week_start}' AND local_date >= DATE '{day}'"
    )


def _user_bucket_expr(count: int) -> str:
    return f"pmod(hash(user_id), {count})"


def _in_predicate(column: str, literals: Sequence[object]) -> str:
    return f"{column} IN ({', '.join(map(str, literals))})" if literals else "false"
