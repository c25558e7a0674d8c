"""The history retained for incremental processing of recent changes, as one row per user.

A typical batch has users in every bucket, so filtering by user alone results in a full table scan.
That is acceptable for this table because it does not grow with the length of the history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from vitalframe.functions import named
from vitalframe.schemas import DATE, STRING, build_schema
from vitalframe.sources.batch_tables import UpsertTable, make_key_filter

# Changes are expected within this many days of a user's latest date. Older ones are still applied.
MUTABLE_WINDOW_DAYS = 14
IS_FINALIZED = (
    f"local_date < max(local_date) OVER (PARTITION BY user_id) - {MUTABLE_WINDOW_DAYS}"
)


class RetainedHistory:
    """Per-user state: all days in the mutable window, plus any finalized days still needed."""

    def __init__(self, spark: SparkSession, path: str, day: StructType) -> None:
        self._day = day
        schema = build_schema(user_id=STRING, open_from=DATE, days=ArrayType(day))
        self._table = UpsertTable(spark, path, schema, ["user_id"])

    def around(self, changes_df: DataFrame, history: UpsertTable) -> DataFrame:
        """Return changed users' retained days, or full ``history`` if a finalized day changed."""
        first_change_df = changes_df.groupBy("user_id").agg(
            *named(first="min(local_date)")
        )
        retained_df = self._table.read(make_key_filter(changes_df, "user_id")).join(
            first_change_df, "user_id"
        )
        recent_df = retained_df.filter("first >= open_from").selectExpr(
            "user_id", "inline(days)"
        )
        full_history_df = history.read(
            make_key_filter(retained_df.filter("first < open_from"), "user_id")
        )
        return recent_df.unionByName(full_history_df, allowMissingColumns=True)

    def replace(self, batch: int, days: DataFrame) -> None:
        """Upsert ``days`` as their users' retained history unless the batch is committed."""
        agg_exprs = named(
            open_from=f"max(local_date) - {MUTABLE_WINDOW_DAYS}",
            days=f"collect_list(struct({', '.join(self._day.names)}))",
        )
        self._table.upsert(batch, days.groupBy("user_id").agg(*agg_exprs))
