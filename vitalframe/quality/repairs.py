"""Deduplicate and resample readings. The tiers' row-based windows assume unique, regular rows."""

from pyspark.sql import DataFrame

from vitalframe.functions import clock, named_exprs, exact, named
from vitalframe.functions.values import null_if_out_of_range
from vitalframe.operators.sizing import spread
from vitalframe.schemas import USER_DAY_KEY
from vitalframe.settings import DEFAULTS, Settings

MINUTES_PER_DAY = 1440

_VALUE_COLUMNS = ("heart_rate", "spo2", "steps", "is_sleep")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest received reading per user and timestamp, breaking ties by lowest values.

    ``copies`` counts the input rows per key, and ``conflict`` flags whether their values differ.
    Duplicates are rare, so rows are repartitioned by user and hour before aggregating: partial
    aggregation would shuffle just as many rows, each three times as wide.
    """
    nulls_last = ", ".join(
        f"{name} IS NULL AS no_{name}, {name}" for name in _VALUE_COLUMNS
    )
    values_struct = f"struct({', '.join(_VALUE_COLUMNS)})"
    latest_values = [f"kept.{name}" for name in _VALUE_COLUMNS]
    readings_with_hour = readings.withColumns(named_exprs(hour=clock.slot("ts", 60)))
    return (
        spread(readings_with_hour, readings.count(), "user_id", "hour")
        .groupBy("user_id", "hour", "ts")
        .agg(
            *named(
                kept=f"min(struct(ts - received_at AS earliness, {nulls_last}))",
                received_at="max(received_at)",
                copies="count(1)",
                conflict=f"min({values_struct}) <> max({values_struct})",
            )
        )
        .selectExpr(
            "user_id", "ts", *latest_values, "received_at", "copies", "conflict"
        )
    )


def resample_to_minutes(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample to one row per minute between each user's first and last reading.

    Minutes without an in-range value are forward-filled from the nearest mean within
    ``fill_rows`` minutes, or otherwise backfilled. Readings are shuffled once, by user and day,
    and those near midnight are replicated to the adjacent day. Each minute with readings looks up
    the previous and next values, then is exploded to cover the empty minutes that follow it.
    """
    valid_ranges = {
        "heart_rate": settings.heart_rate_range,
        "spo2": settings.spo2_range,
    }
    fill_limit = settings.fill_rows
    window_spec = "PARTITION BY user_id, day ORDER BY minute"
    last_window = f"IGNORE NULLS OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    lead_window = f"IGNORE NULLS OVER ({window_spec})"

    mean_exprs = {}
    neighbour_exprs = {}
    fill_exprs = {}
    for sensor, bounds in valid_ranges.items():
        mean_exprs[sensor] = exact.mean(
            null_if_out_of_range(sensor, bounds), places=settings.sensor_places
        )
        measured_at = f"IF({sensor} IS NULL, NULL, minute)"
        neighbour_exprs |= {
            f"{sensor}_before": f"last({sensor}) {last_window}",
            f"{sensor}_before_at": f"last({measured_at}) {last_window}",
            f"{sensor}_after": f"lead({sensor}) {lead_window}",
            f"{sensor}_after_at": f"lead({measured_at}) {lead_window}",
        }
        fill_exprs[
            sensor
        ] = f"""
            CASE WHEN cell - {sensor}_before_at <= {fill_limit} THEN {sensor}_before
                 WHEN {sensor}_after_at - cell <= {fill_limit} THEN {sensor}_after END"""

    minute_readings = readings.select(
        "user_id", *valid_ranges, *named(minute=clock.slot("ts"), is_reading="true")
    )
    overlap_minutes = max(fill_limit, 1)
    days_expr = f"sequence({_day(f'minute - {overlap_minutes}')}, {_day(f'minute + {overlap_minutes}')})"
    padded_readings = minute_readings.unionByName(
        _generate_day_boundaries(minute_readings), allowMissingColumns=True
    )
    padded_readings = padded_readings.withColumns(
        named_exprs(day=f"explode({days_expr})")
    )
    return (
        spread(padded_readings, readings.count(), "user_id", "day")
        .groupBy("user_id", "day", "minute")
        .agg(*named(samples="count(is_reading)", **mean_exprs))
        .withColumns(
            named_exprs(
                last_cell=f"coalesce(lead(minute) OVER ({window_spec}) - 1, minute)",
                **neighbour_exprs,
            )
        )
        .filter(f"day = {_day('minute')}")
        .selectExpr("*", "explode(sequence(minute, last_cell)) AS cell")
        .select(
            "user_id",
            *named(
                minute_ts=clock.slot_start("cell"),
                samples="IF(cell = minute, samples, 0)",
            ),
            *named(**fill_exprs),
        )
    )


def compute_daily_wear(
    readings: DataFrame, wearers: DataFrame, device_models: DataFrame
) -> DataFrame:
    """Compute daily wear time and sleep, weighting each sampled minute by the sampling interval.

    The interval defaults to one minute for users whose device is unknown.
    """
    sampling_intervals = wearers.join(device_models, "model_id").select(
        "user_id", "sample_minutes"
    )
    daily_counts = (
        readings.groupBy(
            "user_id", *named(local_date="CAST(ts AS DATE)", minute=clock.slot("ts"))
        )
        .agg(*named(asleep="max(is_sleep)"))
        .groupBy(*USER_DAY_KEY)
        .agg(*named(sampled_minutes="count(1)", asleep="sum(asleep)"))
    )
    sleep_mins_expr = f"least(asleep * sample_minutes, {MINUTES_PER_DAY})"
    return (
        daily_counts.join(sampling_intervals, "user_id", "left")
        .withColumns(named_exprs(sample_minutes="coalesce(sample_minutes, 1)"))
        .selectExpr(
            *USER_DAY_KEY,
            "sample_minutes",
            "sampled_minutes",
            f"least(sampled_minutes * sample_minutes / {MINUTES_PER_DAY}, 1) AS coverage",
            f"IF(asleep IS NULL, NULL, {sleep_mins_expr}) AS sleep_mins",
        )
    )


def _day(minute: str) -> str:
    return f"({minute}) div {MINUTES_PER_DAY}"


def _generate_day_boundaries(minute_readings: DataFrame) -> DataFrame:
    """Generate a row per midnight in each user's history, so empty days are also resampled."""
    day_bounds = named(first=_day("min(minute)"), last=_day("max(minute)"))
    return (
        minute_readings.groupBy("user_id")
        .agg(*day_bounds)
        .filter("first < last")
        .selectExpr("user_id", "explode(sequence(first + 1, last)) AS day")
        .selectExpr("user_id", f"day * {MINUTES_PER_DAY} AS minute")
    )
