"""Penalized change-point detection that splits series into constant-mean segments.

The algorithm is PELT (Killick, Fearnhead and Eckley, 2012): dynamic programming over the start of
the last segment, pruning candidates that can no longer be optimal. It is sequential, so it runs in
Python one series at a time, using arbitrary-precision integers. Ties are therefore exact, and an
extreme value such as an error code of one billion does not cost later values any precision.
"""

import math
import sys
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import named_exprs, named
from vitalframe.functions.exact import MEASURE_PLACES

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIE_TOLERANCE = 1e-6

_FIXED_POINT_SCALE = 10**MEASURE_PLACES
_FRACTION_BITS = 40


def detect_level_segments(
    df: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    penalty: float,
    min_length: int,
) -> DataFrame:
    """Segment each key's non-null, finite values with ``find_optimal_segment_starts``.

    Returns one row per segment, with its one-based ``segment_no``, the ``first`` and ``last``
    values of ``order_col``, its ``length``, its ``mean`` and the ``previous_mean``. ``df`` must
    have one row per key and ``order_col``, which should be a date or similar so that the date range
    bounds how much data a task holds per key.
    """
    if min_length < 1 or penalty < 0:
        raise ValueError("min_length must be positive, and the penalty not negative")

    @F.arrow_udf("array<int>")
    def find_starts(series: pa.Array) -> pa.Array:
        starts = [
            find_optimal_segment_starts(values.as_py(), penalty, min_length)
            for values in series
        ]
        return pa.array(starts, pa.list_(pa.int32()))

    length_expr = "coalesce(get(starts, number + 1), size(points)) - start"
    segments_expr = (
        f"transform(starts, (start, number) -> slice(points, start + 1, {length_expr}))"
    )
    previous_mean_expr = f"lag(mean) OVER (PARTITION BY {key} ORDER BY segment_no)"
    return (
        df.filter(f"abs({value_col}) < double('inf')")
        .groupBy(key)
        .agg(
            *named(
                points=f"sort_array(collect_list(struct({order_col} AS at, {value_col} AS value)))"
            )
        )
        .withColumn("starts", find_starts("points.value"))
        .selectExpr(key, f"posexplode({segments_expr}) AS (number, points)")
        .selectExpr(
            key,
            "number + 1 AS segment_no",
            "points[0].at AS first",
            "element_at(points, -1).at AS last",
            "bigint(size(points)) AS length",
            "aggregate(points.value, 0D, (total, x) -> total + x) / size(points) AS mean",
        )
        .withColumns(named_exprs(previous_mean=previous_mean_expr))
    )


def find_optimal_segment_starts(
    values: Sequence[float], penalty: float, min_length: int
) -> list[int]:
    """Return the segment start indices of the minimum-cost segmentation of ``values``.

    Each segment has at least ``min_length`` values and costs its sum of squared errors plus
    ``penalty``. Ties within ``TIE_TOLERANCE`` of the minimum are broken by the earliest start of
    the last segment, then of the one before it, and so on. A series too short for two segments
    forms a single segment.
    """
    if len(values) < 2 * min_length:
        return [0]
    scaled = [
        int(value // 1) * _FIXED_POINT_SCALE + round(value % 1 * _FIXED_POINT_SCALE)
        for value in values
    ]
    sums, square_sums = (
        list(accumulate((x**power for x in scaled), initial=0)) for power in (1, 2)
    )
    scaled_penalty, tolerance = (
        round(Fraction(cost) * (_FIXED_POINT_SCALE**2 << _FRACTION_BITS))
        for cost in (penalty, TIE_TOLERANCE)
    )
    min_cost = {0: 0}

    def total_cost(start: int, end: int) -> int:
        sse_numerator = (end - start) * (square_sums[end] - square_sums[start]) - (
            sums[end] - sums[start]
        ) ** 2
        return (
            min_cost[start]
            + (sse_numerator << _FRACTION_BITS) // (end - start)
            + scaled_penalty
        )

    # Delay pruning a start dominated by a change point until a full segment fits after that point.
    expiries = {0: math.inf}
    for end in range(min_length, len(values) + 1):
        expiries = {start: expiry for start, expiry in expiries.items() if expiry > end}
        costs = {
            start: total_cost(start, end)
            for start in expiries
            if end - start >= min_length
        }
        min_cost[end], expiries[end] = min(costs.values()), math.inf
        for start, cost in costs.items():
            if cost - scaled_penalty > min_cost[end] + tolerance:
                expiries[start] = min(expiries[start], end + min_length)

    starts, end = [], len(values)
    while end:
        start = next(
            i for i in min_cost if total_cost(i, end) - min_cost[end] <= tolerance
        )
        tolerance -= total_cost(start, end) - min_cost[end]
        starts.append(end := start)
    return starts[::-1]
