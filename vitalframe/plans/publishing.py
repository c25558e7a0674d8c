"""Publishing to the key-value store that backs the read service.

The store is a single keyed table of JSON documents, so a release replaces tiers, alerts and
summaries atomically: readers never see alerts and summaries from different runs. Each release
stores only its changes, which also serve as the change feed for loading a database or a cache.

Entry keys are derived from a date or an hour, so their cardinality is bounded by the date range,
regardless of the number of users. Checksums per entry key identify the keys that changed for any
user, and only the rows with those keys are shuffled.
"""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.alerts.messages import with_messages
from vitalframe.figures import Figures
from vitalframe.functions import named
from vitalframe.functions.digests import checksums_match
from vitalframe.schemas import (
    ALERTS_SCHEMA,
    DATE,
    DAYS_SCHEMA,
    HOURLY_TIER_SCHEMA,
    LONG,
    STRING,
    SUMMARIES_SCHEMA,
    build_schema,
)
from vitalframe.serving.documents import to_json_expr
from vitalframe.sources.batch_tables import UpsertTable
from vitalframe.sources.datasets import store
from vitalframe.sources.folders import materialize, create_work_folder

# Summaries act as the service's cache. The TTL is counted from the user's latest day of data.
SUMMARY_TTL_DAYS = 14

_DAILY_COLUMNS = (*DAYS_SCHEMA.names, "hr_baseline")
_ENTRY_KEY = ("collection", "user_id", "entry")
_ENTRY_SCHEMA = build_schema(
    collection=STRING,
    user_id=STRING,
    entry=STRING,
    document=STRING,
    expires_on=DATE,
    digest=LONG,
)


class _EntryTable(UpsertTable):
    """An upsert table that deduplicates only the entry keys written by more than one release."""

    def _newest(self, df: DataFrame) -> DataFrame:
        join_keys = ["collection", "entry"]
        entry_keys = df.groupBy(*join_keys).agg(
            *named(rewritten="min(batch) < max(batch)")
        )
        rewritten_keys = F.broadcast(entry_keys.filter("rewritten").select(*join_keys))
        deduplicated_df = super()._newest(
            df.join(rewritten_keys, join_keys, "left_semi")
        )
        return df.join(rewritten_keys, join_keys, "left_anti").unionByName(
            deduplicated_df
        )


class ServingStore:
    """Documents keyed by ``collection``, ``user_id`` and ``entry`` (e.g. a date or an alert key)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = _EntryTable(spark, f"{folder}/entries", _ENTRY_SCHEMA, _ENTRY_KEY)

    def publish(self, figures: Figures, release: int, today: date) -> None:
        """Sync the store with ``figures``, excluding entries that have expired as of ``today``.

        This is idempotent: publishing the same release again is a no-op.
        """
        if self.table.has(release):
            return
        folder = create_work_folder(figures.hourly.sparkSession, "release")
        hourly_df = store(
            figures.hourly.select(HOURLY_TIER_SCHEMA.names), f"{folder}/hourly"
        )
        daily_df = figures.daily.select(
            [name for name in figures.daily.columns if name in _DAILY_COLUMNS]
        )
        figures = replace(
            figures, hourly=hourly_df, daily=store(daily_df, f"{folder}/daily")
        )
        alerts_with_messages = with_messages(figures.alerts(), figures.settings)
        alerts = store(
            alerts_with_messages.select(*ALERTS_SCHEMA.names, "message"),
            f"{folder}/alerts",
        )
        summaries = store(figures.summaries(), f"{folder}/summaries")
        expiry_expr = f"date_add(last_updated, {SUMMARY_TTL_DAYS})"
        unexpired_summaries = summaries.filter(
            f"{expiry_expr} > DATE '{today.isoformat()}'"
        )
        changes = [
            self._changes("hourly", hourly_df, "local_date, local_hour"),
            self._changes(
                "daily", figures.daily.select(DAYS_SCHEMA.names), "local_date"
            ),
            self._changes("alerts", alerts, "type, local_date, local_hour"),
            self._changes(
                "summaries",
                unexpired_summaries.select(SUMMARIES_SCHEMA.names),
                "'latest'",
                expiry_expr,
            ),
        ]
        self.table.commit(release, reduce(DataFrame.unionByName, changes), gather=False)

    def read(self) -> DataFrame:
        """Return the current entries, each with the ``release`` that last wrote it."""
        return (
            self.table.read(with_batch=True)
            .drop("digest")
            .withColumnRenamed("batch", "release")
        )

    def _changes(
        self, collection: str, df: DataFrame, entry_expr: str, expiry_expr: str = "NULL"
    ) -> DataFrame:
        """Return the upserts and deletes needed to make a collection match ``df``.

        Reads only the keys and digests of stored entries, and serializes only changed rows to JSON.
        """
        hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
        source_df = df.select(
            "user_id",
            *named(
                entry=f"concat_ws('/', {entry_expr})",
                fields="struct(*)",
                expires_on=f"CAST({expiry_expr} AS DATE)",
                digest=f"xxhash64({hash_inputs})",
            ),
        )
        stored_df = self.table.read(
            lambda entries: entries.filter(f"collection = '{collection}'")
        )
        stored_digests = stored_df.selectExpr("user_id", "entry", "digest AS held")
        combined_digests = source_df.selectExpr(
            "user_id", "entry", "digest", "1 AS sign"
        ).union(stored_digests.selectExpr("*", "-1"))
        agg_exprs = named(
            is_new="min(sign) = 1",
            is_same=checksums_match(["user_id", "digest"], "sign"),
        )
        changed_keys = materialize(
            combined_digests.groupBy("entry").agg(*agg_exprs).filter("NOT is_same")
        )

        def filter_changed(entries: DataFrame, condition: str) -> DataFrame:
            return entries.join(
                F.broadcast(changed_keys.filter(condition)), "entry", "left_semi"
            )

        return (
            filter_changed(source_df, "NOT is_new")
            .join(
                filter_changed(stored_digests, "NOT is_new"),
                ["user_id", "entry"],
                "full",
            )
            .filter("digest IS DISTINCT FROM held")
            .unionByName(filter_changed(source_df, "is_new"), allowMissingColumns=True)
            .selectExpr(
                f"'{collection}' AS collection",
                "user_id",
                "entry",
                f"IF(digest IS NULL, NULL, {to_json_expr('fields.*')}) AS document",
                "expires_on",
                "digest",
                "digest IS NULL AS deleted",
            )
        )
