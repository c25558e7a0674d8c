"""Anomaly scoring of half-hour heart rate windows by PCA reconstruction error."""

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.sql import DataFrame

from vitalframe.functions import clock, named_exprs, exact, named, evaluate_once
from vitalframe.functions.values import in_range
from vitalframe.learning import models
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.folders import materialize

WINDOW_MINUTES = 30
MIN_MINUTES = 24

# Each window is encoded as eight values: its mean and its projection onto this many components.
NUM_COMPONENTS = 7


def build_half_hour_windows(
    readings_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build clock-aligned half-hour windows that have at least ``MIN_MINUTES`` minutes of data.

    ``course`` holds the per-minute average heart rates, centered on the window mean. Minutes
    without a valid heart rate are null.
    """
    per_minute_df = (
        readings_df.filter(in_range("heart_rate", settings.heart_rate_range))
        .groupBy("user_id", *named(minute=clock.slot("ts")))
        .agg(*named(rate=exact.mean("heart_rate", places=settings.sensor_places)))
    )
    return (
        per_minute_df.groupBy("user_id", *named(slot=f"minute div {WINDOW_MINUTES}"))
        .agg(
            *named(
                points=f"collect_list(struct(minute % {WINDOW_MINUTES} AS place, rate))"
            )
        )
        .filter(f"size(points) >= {MIN_MINUTES}")
        .selectExpr(
            "user_id",
            f"{clock.slot_start('slot', WINDOW_MINUTES)} AS window_start",
            "size(points) AS minutes",
            "array_min(points.rate) AS min_hr",
            "array_max(points.rate) AS max_hr",
            "map_from_entries(points) AS rates",
            "aggregate(points.rate, 0D, (total, rate) -> total + rate) / size(points) AS level",
        )
        .withColumns(named_exprs(course=_minute_array_expr("rates[{}] - level")))
        .drop("rates", "level")
    )


def score_half_hours(
    readings_df: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit PCA and ``score`` each half-hour window by its mean squared reconstruction error."""
    windows_df = materialize(build_half_hour_windows(readings_df, settings))
    windows_df = windows_df.withColumns(
        named_exprs(filled=_minute_array_expr("coalesce(course[{}], 0)"))
    )
    models.save_model(
        windows_df.sparkSession,
        folder,
        shapes=_fit_principal_components(windows_df).tolist(),
    )

    model = models.load_model(windows_df.sparkSession, folder)
    components = ", ".join(map(models.literal_array, model.shapes))
    components_t = ", ".join(map(models.literal_array, np.transpose(model.shapes)))
    residuals = f"zip_with(course, array({components_t}), (rate, at) -> rate - {_dot_product_expr('at', 'shares')})"
    squared_error = f"aggregate({residuals}, 0D, (total, error) -> total + coalesce(error * error, 0))"
    projections = f"transform(array({components}), shape -> {_dot_product_expr('shape', 'filled')})"
    return windows_df.withColumns(
        named_exprs(shares=evaluate_once(projections))
    ).selectExpr(
        "user_id",
        "window_start",
        "minutes",
        "min_hr",
        "max_hr",
        f"{squared_error} / minutes AS score",
    )


def _fit_principal_components(windows_df: DataFrame) -> np.ndarray:
    if len(windows_df.select("minutes").take(2)) < 2:
        return np.zeros((NUM_COMPONENTS, WINDOW_MINUTES))
    model = PCA(k=NUM_COMPONENTS, inputCol="features").fit(
        windows_df.select(models.to_feature_vector("filled"))
    )
    return model.pc.toArray().T


def _minute_array_expr(template: str) -> str:
    return f"array({', '.join(template.format(minute) for minute in range(WINDOW_MINUTES))})"


def _dot_product_expr(left: str, right: str) -> str:
    indices = f"sequence(0, size({left}) - 1)"
    return f"aggregate({indices}, 0D, (product, i) -> product + {left}[i] * {right}[i])"
