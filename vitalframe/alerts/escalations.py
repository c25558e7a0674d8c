"""Detect low blood oxygen episodes and escalate those that do not recover by their deadline."""

from datetime import datetime

from pyspark.sql import DataFrame

from vitalframe.functions import clock, named_exprs, named
from vitalframe.functions.values import clamp, severity
from vitalframe.operators.time_blocks import with_running_max
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.folders import materialize

EPISODE_KEY = ("user_id", "start_ts", "wait_minutes")


def get_oxygen_samples(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the minimum non-null ``spo2`` per user and timestamp, clamped to the valid range."""
    agg_exprs = named(spo2=clamp("min(spo2)", settings.spo2_range))
    return readings.filter("spo2 IS NOT NULL").groupBy("user_id", "ts").agg(*agg_exprs)


def find_low_oxygen_episodes(
    samples: DataFrame, settings: Settings = DEFAULTS, *, block_rows: int | None = None
) -> DataFrame:
    """Return one row per low-oxygen episode and escalation delay, with its deadline ``due_ts``.

    ``samples`` is the output of ``get_oxygen_samples``. An episode ends only at a normal sample
    (``recovered_ts``), regardless of gaps in the data. Low samples are therefore grouped by their
    next normal sample, which is found by scanning in reverse time order. ``levels`` holds the first
    timestamp of each distinct value up to the deadline. Its size is bounded by the sensor's
    resolution, and it is the only state an episode needs.
    """
    is_low = f"spo2 < {settings.low_spo2}"
    reverse_time = f"-{clock.to_micros('ts')}"
    marked = samples.withColumns(
        named_exprs(
            back=reverse_time,
            normal=f"IF({is_low}, NULL, struct({reverse_time} AS back, ts))",
        )
    )
    with_next_normal = with_running_max(
        marked, "user_id", "back", "normal", "next", block_rows=block_rows
    )
    delays = sorted(
        {settings.first_escalation_minutes, settings.second_escalation_minutes}
    )
    return (
        with_next_normal.filter(is_low)
        .groupBy("user_id", *named(recovered_ts="next.ts"), "spo2")
        .agg(*named(ts="min(ts)"))
        .groupBy("user_id", "recovered_ts")
        .agg(
            *named(
                start_ts="min(ts)", levels="sort_array(collect_list(struct(ts, spo2)))"
            )
        )
        .withColumns(
            named_exprs(wait_minutes=f"explode(array({', '.join(map(str, delays))}))")
        )
        .withColumns(named_exprs(due_ts="start_ts + wait_minutes * INTERVAL 1 MINUTE"))
        .withColumns(named_exprs(levels="filter(levels, level -> level.ts <= due_ts)"))
        .withColumns(named_exprs(min_spo2="array_min(levels.spo2)"))
    )


def with_status(episodes: DataFrame, now: datetime | None) -> DataFrame:
    """Add ``status``: recovered by ``due_ts``, else escalated if overdue at ``now``, else pending."""
    status_expr = f"""
        CASE WHEN recovered_ts <= due_ts THEN 'recovered'
             WHEN due_ts < {clock.timestamp_literal(now)} THEN 'escalated'
             ELSE 'pending' END"""
    return episodes.withColumns(named_exprs(status=status_expr))


def with_severity(episodes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``severity`` based on ``min_spo2`` and select the output columns. Requires ``status``."""
    severity_cols = named(severity=severity(f"min_spo2 < {settings.critical_spo2}"))
    return episodes.select(
        *EPISODE_KEY, "due_ts", "recovered_ts", "status", "min_spo2", *severity_cols
    )


def compute_escalations(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the status of each episode and delay as of the latest reading across all users."""
    (now,) = readings.selectExpr("max(ts)").first()
    samples = materialize(get_oxygen_samples(readings, settings))
    return with_severity(
        with_status(find_low_oxygen_episodes(samples, settings), now), settings
    )
