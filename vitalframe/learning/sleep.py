"""Sleep detection from heart rate and movement, for devices that do not report a sleep flag."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from vitalframe.functions import clock, named_exprs, exact, named
from vitalframe.functions.values import null_if_out_of_range
from vitalframe.learning import models
from vitalframe.operators.joins import salted_join
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.datasets import store

log = logging.getLogger(__name__)

# Readings are resampled into slots of this length, which normalizes the sampling rate across
# devices and bounds each user's row count by the time range covered.
SLOT_MINUTES = 5


def _centered_avg_expr(value_expr: str, radius_minutes: int) -> str:
    radius_slots = radius_minutes // SLOT_MINUTES
    frame = f"RANGE BETWEEN {radius_slots} PRECEDING AND {radius_slots} FOLLOWING"
    return f"avg({value_expr}) OVER (PARTITION BY user_id ORDER BY slot {frame})"


_USER_MEAN_RATE = "avg(rate) OVER (PARTITION BY user_id)"
_TIME_OF_DAY_ANGLE = f"2 * pi() * (slot * {SLOT_MINUTES} % 1440) / 1440"

# No feature uses the sleep flag, so the label cannot leak. Missing movement is imputed as 0.5.
_FEATURES = {
    "heart_now": f"coalesce(rate - {_USER_MEAN_RATE}, 0)",
    "heart_nearby": f"coalesce({_centered_avg_expr('rate', 30)} - {_USER_MEAN_RATE}, 0)",
    "moving_now": "coalesce(moved, 0.5)",
    "moving_nearby": f"coalesce(sqrt({_centered_avg_expr('moved', 30)}), 0.5)",
    "moving_by_habit": "coalesce(avg(moved) OVER (PARTITION BY user_id, hour), 0.5)",
    "clock_sine": f"sin({_TIME_OF_DAY_ANGLE})",
    "clock_cosine": f"cos({_TIME_OF_DAY_ANGLE})",
}


def detect_sleep(
    readings_df: DataFrame, cutoff: date, folder: str, settings: Settings = DEFAULTS
) -> models.ScoringResult:
    """Train on the sleep flags before ``cutoff``, then score later and unlabeled readings.

    ``quality`` is the accuracy on flags from ``cutoff`` on, thresholding ``sleep_probability`` at 0.5.
    """
    before_cutoff = f"ts < TIMESTAMP_NTZ '{cutoff.isoformat()}'"
    slotted_df = readings_df.withColumns(
        named_exprs(slot=clock.slot("ts", SLOT_MINUTES))
    )
    heart_rate = null_if_out_of_range("heart_rate", settings.heart_rate_range)
    slot_stats_df = slotted_df.groupBy("user_id", "slot").agg(
        *named(
            rate=exact.mean(heart_rate, places=settings.sensor_places),
            moved=f"signum(max({null_if_out_of_range('steps', settings.steps_range)}))",
            hour=f"slot * {SLOT_MINUTES} div 60 % 24",
            is_earlier=f"max({before_cutoff})",
            count="count(1)",
            asleep="count_if(is_sleep = 1)",
            awake="count_if(is_sleep = 0)",
        )
    )
    features_df = slot_stats_df.withColumns(named_exprs(**_FEATURES)).drop(
        "rate", "moved", "hour"
    )
    features_df = store(features_df, f"{folder}/slots")

    train_df = (
        features_df.filter("is_earlier")
        .selectExpr("*", "stack(2, 1, asleep, 0, awake) AS (label, weight)")
        .filter("weight > 0")
    )
    models.fit_classifier(train_df, list(_FEATURES), folder)
    probability_expr = models.load_probability_expr(readings_df.sparkSession, folder)
    scored_df = features_df.withColumns(named_exprs(sleep_probability=probability_expr))

    num_correct_expr = "sum(IF(sleep_probability >= 0.5, asleep, awake))"
    test_df = scored_df.filter("NOT is_earlier")
    (accuracy,) = test_df.selectExpr(
        f"try_divide({num_correct_expr}, sum(asleep + awake))"
    ).first()
    log.info("Agreement with the later sleep flags: %s", accuracy)

    target_readings_df = slotted_df.filter(
        f"NOT {before_cutoff} OR is_sleep IS NULL"
    ).select("user_id", "slot", "ts", "is_sleep")
    target_slots_df = scored_df.filter("NOT is_earlier OR asleep + awake < count")
    joined_df = salted_join(
        target_readings_df, target_slots_df, ["user_id", "slot"], counts=target_slots_df
    )
    return models.ScoringResult(
        joined_df.select("user_id", "ts", "is_sleep", "sleep_probability"), accuracy
    )
