"""Exact quantiles of low-cardinality measures, computed from a histogram.

Sensor readings and step counts have few distinct values. Counting them is a hash aggregation with
a map-side combine, which is cheaper than a quantile sketch and has no approximation error.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalframe.functions import named_exprs, named


def with_cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add each key's running count (``at_or_below``) and total (``value_count``) of non-nulls."""
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY {value} ROWS BETWEEN UNBOUNDED PRECEDING"
    non_null_count = f"sum(IF({value} IS NULL, NULL, count))"
    return histogram_df.withColumns(
        named_exprs(
            at_or_below=f"{non_null_count} OVER ({window_prefix} AND CURRENT ROW)",
            value_count=f"{non_null_count} OVER ({window_prefix} AND UNBOUNDED FOLLOWING)",
        )
    )


def quantile_expr(value: str, level: float) -> str:
    """Return SQL over cumulative counts for the smallest value whose CDF is at least ``level``."""
    return f"min({value}) FILTER (WHERE at_or_below >= {level} * value_count)"


def median(value: str) -> str:
    """Return SQL over cumulative counts for the median; even counts average the middle two."""
    upper_median = f"min({value}) FILTER (WHERE 2 * at_or_below > value_count)"
    return f"({quantile_expr(value, 0.5)} / 2 + {upper_median} / 2)"


def compute_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **levels: float
) -> DataFrame:
    """Return one row per key with ``value_count`` and a quantile column for each of ``levels``."""
    cumulative_df = with_cumulative_counts(
        rows.groupBy(*keys, value).count(), keys, value
    )
    agg_exprs = {name: quantile_expr(value, level) for name, level in levels.items()}
    return cumulative_df.groupBy(*keys).agg(
        *named(value_count="max(value_count)", **agg_exprs)
    )
