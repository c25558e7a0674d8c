"""Sessionization and run detection (gaps and islands) for time series.

Samples are pre-aggregated into a few spans per time bucket. Only those spans are shuffled to one
task per user, so that task's work is bounded by the time range rather than the user's data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalframe.functions import clock, named_exprs, named

_SPAN_AGGREGATES = {
    "start_ts": "min(start_ts)",
    "end_ts": "max(end_ts)",
    "samples": "sum(samples)",
}


def to_spans(samples_df: DataFrame, keys: Sequence[str], gap_minutes: int) -> DataFrame:
    """Aggregate rows by ``ts`` into spans too short to contain a gap over ``gap_minutes``."""
    return (
        samples_df.groupBy(*keys, *named(_slot=clock.slot("ts", gap_minutes)))
        .agg(*named(start_ts="min(ts)", end_ts="max(ts)", samples="count(1)"))
        .drop("_slot")
    )


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], gap_minutes: int, **aggregates: str
) -> DataFrame:
    """Merge spans that overlap or are at most ``gap_minutes`` apart.

    Input and output have ``start_ts``, ``end_ts`` and ``samples``; ``aggregates`` adds columns.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY start_ts"
    prev_max_end = f"max(end_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    continues_run = f"start_ts - {prev_max_end} <= INTERVAL {gap_minutes} MINUTES"
    numbered_df = _number_runs(spans_df, window_spec, continues_run, "_run")
    return (
        numbered_df.groupBy(*keys, "_run")
        .agg(*named(**_SPAN_AGGREGATES, **aggregates))
        .drop("_run")
    )


def find_flagged_runs(
    samples_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    gap_minutes: int | None = None,
    lowest: Sequence[str] = (),
) -> DataFrame:
    """Find maximal runs of consecutive samples where the boolean ``flag_col`` is true.

    ``samples_df`` must have one row per key and ``ts``. A run ends at an unflagged sample or a gap
    longer than ``gap_minutes``. Each run has ``start_ts``, ``end_ts``, ``samples``, ``next_ts``
    (the timestamp of the following sample), and the minimum of each column in ``lowest``.
    """
    min_exprs = {name: f"min({name})" for name in lowest}

    def continues_run_expr(window_spec: str, start_col: str, end_col: str) -> str:
        same_flag = f"{flag_col} = lag({flag_col}) OVER ({window_spec})"
        if gap_minutes is None:
            return same_flag
        return f"{same_flag} AND {start_col} - lag({end_col}) OVER ({window_spec}) <= INTERVAL {gap_minutes} MINUTES"

    hour_window = f"PARTITION BY {', '.join(keys)}, _hour ORDER BY ts"
    neighbour_cols = named_exprs(
        next_ts=f"lead(ts) OVER ({hour_window})",
        _follows=continues_run_expr(hour_window, "ts", "ts"),
    )
    # From here on, unflagged samples are only needed if they are the first or last in their hour.
    filtered_df = (
        samples_df.withColumns(named_exprs(_hour=clock.slot("ts", 60)))
        .withColumns(neighbour_cols)
        .filter(f"{flag_col} OR _follows IS NULL OR next_ts IS NULL")
    )
    segments_df = (
        _number_runs(filtered_df, hour_window, "_follows", "_piece")
        .groupBy(*keys, "_hour", "_piece", flag_col)
        .agg(
            *named(start_ts="min(ts)", end_ts="max(ts)", samples="count(1)"),
            *named(next_ts="max_by(next_ts, ts)", **min_exprs),
        )
    )

    # Only an hour's first and last segments can belong to a longer run. They are merged in one
    # window partition per key (_lane = -1), while interior segments stay partitioned by hour.
    merge_window = f"PARTITION BY {', '.join(keys)}, _lane ORDER BY start_ts"
    merge_input_df = (
        segments_df.withColumns(
            named_exprs(_lane="IF(_piece = 1 OR next_ts IS NULL, -1, _hour)")
        )
        .filter(f"{flag_col} OR _lane = -1")
        .withColumns(
            named_exprs(
                next_ts=f"coalesce(next_ts, lead(start_ts) OVER ({merge_window}))"
            )
        )
    )
    continues_run = (
        f"_piece = 1 AND {continues_run_expr(merge_window, 'start_ts', 'end_ts')}"
    )
    return (
        _number_runs(merge_input_df, merge_window, continues_run, "_run")
        .filter(flag_col)
        .groupBy(*keys, "_lane", "_run")
        .agg(*named(**_SPAN_AGGREGATES, next_ts="max_by(next_ts, end_ts)", **min_exprs))
        .drop("_lane", "_run")
    )


def _number_runs(
    df: DataFrame, window_spec: str, continues_run: str, output_col: str
) -> DataFrame:
    """Number runs from 1, starting a new run at each row unless ``continues_run`` is true."""
    flagged_df = df.withColumns(named_exprs(_starts=f"IF({continues_run}, 0, 1)"))
    run_id = f"sum(_starts) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return flagged_df.withColumns(named_exprs(**{output_col: run_id})).drop("_starts")
