"""Historical analysis of the alert rules: episodes, replays and threshold backtests."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from vitalframe.functions import clock, named_exprs, exact, named
from vitalframe.functions.values import severity
from vitalframe.operators.runs import merge_spans
from vitalframe.schemas import USER_DAY_KEY
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.tiers import days as windows


class ThresholdSweep(NamedTuple):
    """A rule's metric expression, comparison operator and candidate thresholds."""

    rule: str
    figure: str
    comparison: str
    thresholds: Sequence[float]


HOURLY_SWEEPS = (
    ThresholdSweep("hr_max", "max_hr", ">=", (140, 150, 160, 170)),
    ThresholdSweep("hr_z", "abs(hr_z)", ">=", (2, 2.5, 3, 3.5, 4)),
)
DAILY_SWEEPS = (
    ThresholdSweep("low_spo2", "min_spo2", "<", (88, 90, 92, 93, 95)),
    ThresholdSweep("low_activity", "steps_average", "<", (2000, 3000, 5000, 8000)),
    ThresholdSweep("sleep_reduction", "sleep_average", "<", (5, 6, 7)),
)


def merge_spikes(spikes: DataFrame) -> DataFrame:
    """Merge each user's heart-rate alerts in consecutive clock hours into episodes."""
    spans = spikes.withColumns(
        named_exprs(
            start_ts=clock.HOUR_START,
            end_ts=f"{clock.HOUR_START} + INTERVAL 1 HOUR",
            samples="1",
        )
    )
    episodes = merge_spans(
        spans,
        ["user_id"],
        gap_minutes=0,
        peak_hr="max(value)",
        peak_abs_z="max(abs(hr_z))",
        severity=severity("bool_or(severity = 'critical')"),
    )
    return episodes.withColumnRenamed("samples", "hours")


def replay_rising_hr(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Evaluate the rising heart-rate rule as of each day and return the days on which it fires."""
    window = windows.trailing_window(settings.rising_hr_rows)
    is_rising = f"slope >= {settings.rising_hr_slope}"
    with_slope = daily.withColumns(
        named_exprs(hr_index=windows.non_null_index_expr("avg_hr"))
    ).withColumns(
        named_exprs(
            slope=exact.slope("avg_hr", "hr_index", window),
            points=f"CAST(count(avg_hr) {window} AS INT)",
        )
    )
    was_rising = f"lead({is_rising}) OVER ({windows.LATEST_FIRST_WINDOW_SPEC})"
    return (
        with_slope.withColumns(named_exprs(is_onset=f"{was_rising} IS NOT TRUE"))
        .filter(is_rising)
        .selectExpr(
            *USER_DAY_KEY, "bround(slope, 3) AS trend_slope", "points", "is_onset"
        )
    )


def backtest(df: DataFrame, sweeps: Sequence[ThresholdSweep]) -> DataFrame:
    """Count evaluated rows, flagged rows and flagged users per rule and threshold in one pass."""
    count_exprs, result_structs = {}, []
    for sweep in sweeps:
        evaluated_col = f"{sweep.rule}_judged"
        count_exprs[evaluated_col] = f"count({sweep.figure})"
        for i, threshold in enumerate(sweep.thresholds):
            flagged_col = f"{sweep.rule}_flagged_{i}"
            count_exprs[flagged_col] = (
                f"count_if({sweep.figure} {sweep.comparison} {threshold})"
            )
            result_structs.append(
                f"struct('{sweep.rule}' AS rule, {threshold}D AS threshold, "
                f"coalesce(sum({evaluated_col}), 0) AS judged, coalesce(sum({flagged_col}), 0) AS flagged, "
                f"count_if({flagged_col} > 0) AS flagged_users)"
            )
    per_user = df.groupBy("user_id").agg(*named(**count_exprs))
    return per_user.selectExpr(f"inline(array({', '.join(result_structs)}))")
