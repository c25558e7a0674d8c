"""Row-based windows over a user's daily rows. Missing dates do not count towards a frame.

All windows share the same partitioning and ordering (latest date first), so any number of them
requires only one shuffle and one sort.
"""

from pyspark.sql import DataFrame

from vitalframe.functions import named_exprs, exact
from vitalframe.settings import DEFAULTS, Settings

LATEST_FIRST_WINDOW_SPEC = "PARTITION BY user_id ORDER BY local_date DESC"
RECENCY_RANK_EXPR = f"row_number() OVER ({LATEST_FIRST_WINDOW_SPEC})"
FULL_HISTORY_WINDOW = f"OVER ({LATEST_FIRST_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def trailing_window(num_rows: int) -> str:
    """Return the ``OVER`` clause for the trailing ``num_rows`` daily rows, including the current row."""
    return f"OVER ({LATEST_FIRST_WINDOW_SPEC} ROWS BETWEEN CURRENT ROW AND {num_rows - 1} FOLLOWING)"


def non_null_index_expr(expr: str) -> str:
    """Return SQL for an index that increments by one per non-null value, per user in date order."""
    return f"-count({expr}) OVER ({LATEST_FIRST_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"


def get_latest_days(daily_df: DataFrame, num_rows: int) -> DataFrame:
    """Return each user's latest ``num_rows`` daily rows, ranked by ``recency`` (1 is the latest)."""
    return daily_df.withColumns(named_exprs(recency=RECENCY_RANK_EXPR)).filter(
        f"recency <= {num_rows}"
    )


def with_moving_averages(
    daily_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``steps_average`` and ``sleep_average``, each null if its frame has too few values."""

    def moving_average_expr(column: str, num_rows: int) -> str:
        has_min_values = f"count({column}) {trailing_window(num_rows)} >= {settings.average_min_values}"
        return f"IF({has_min_values}, {exact.mean(column, trailing_window(num_rows))}, NULL)"

    return daily_df.withColumns(
        named_exprs(
            steps_average=moving_average_expr("total_steps", settings.activity_rows),
            sleep_average=moving_average_expr("sleep_hrs", settings.sleep_rows),
        )
    )
