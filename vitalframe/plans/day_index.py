"""Find the stored days affected by a changed hour without scanning the user's full history."""

from pyspark.sql import DataFrame, SparkSession

from vitalframe.functions import named_exprs, named
from vitalframe.schemas import BOOLEAN, DATE, INT, STRING, USER_DAY_KEY, build_schema
from vitalframe.sources.batch_tables import UpsertTable
from vitalframe.sources.folders import materialize
from vitalframe.sources.tails import IS_FINALIZED, RetainedHistory

_DAY_INDEX_SCHEMA = build_schema(
    user_id=STRING, local_date=DATE, hours=INT, affected=BOOLEAN
)
_CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY user_id ORDER BY local_date ROWS UNBOUNDED PRECEDING)"
)
_REVERSE_CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY user_id ORDER BY local_date DESC ROWS UNBOUNDED PRECEDING)"
)


class DayIndex:
    """Index of the hours present for each user-day, stored as a bitmask with one bit per hour.

    Row-based window frames can span gaps of any length, so daily row counts are needed to find the
    dates within ``lookback_rows`` hourly rows of a change. The index is read beyond the user's
    retained history only when a finalized day changes.
    """

    def __init__(self, spark: SparkSession, path: str, lookback_rows: int) -> None:
        self._table = UpsertTable(spark, path, _DAY_INDEX_SCHEMA, USER_DAY_KEY)
        self._tails = RetainedHistory(
            spark, f"{path}/tails", build_schema(local_date=DATE, hours=INT)
        )
        self._reach = lookback_rows

    def days_around(self, changed_hours: DataFrame, batch: int) -> DataFrame:
        """Record a batch's new or changed hours, and return the user-days to read for it.

        A day is ``affected`` if it has a changed hour, or an hour whose lookback window overlaps
        such a day. The other returned days provide the lookback rows for the affected days.
        """
        if not self._table.has(batch):
            days = materialize(self._marked(changed_hours).filter("needed OR in_tail"))
            self._tails.replace(batch, days.filter("in_tail"))
            self._table.upsert(batch, days.filter("needed"))
        return self._table.written_by(batch).drop("hours")

    def _marked(self, changed_hours: DataFrame) -> DataFrame:
        stored_days = self._tails.around(changed_hours, self._table)
        days = (
            changed_hours.groupBy(*USER_DAY_KEY)
            .agg(*named(hours="bit_or(shiftleft(1, local_hour))", changed="true"))
            .unionByName(
                stored_days.selectExpr(*USER_DAY_KEY, "hours", "false AS changed")
            )
            .repartition("user_id")
            .groupBy(*USER_DAY_KEY)
            .agg(*named(hours="bit_or(hours)", changed="max(changed)"))
            .withColumns(
                named_exprs(end_row=f"sum(bit_count(hours)) {_CUMULATIVE_WINDOW}")
            )
            .withColumns(named_exprs(start_row="end_row - bit_count(hours)"))
        )
        rows_since_change = (
            f"start_row - max(IF(changed, end_row, NULL)) {_CUMULATIVE_WINDOW}"
        )
        is_affected = f"({rows_since_change} < {self._reach}) IS TRUE"

        def in_lookback_of(condition: str) -> str:
            return f"min(IF({condition}, start_row, NULL)) {_REVERSE_CUMULATIVE_WINDOW} - end_row < {self._reach}"

        return days.withColumns(
            named_exprs(affected=is_affected, settled=IS_FINALIZED)
        ).withColumns(
            named_exprs(
                needed=in_lookback_of("affected"), in_tail=in_lookback_of("NOT settled")
            )
        )
