"""Week-ahead forecasts of each user's daily metrics and risk of low activity."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from vitalframe.functions import named
from vitalframe.learning import models
from vitalframe.operators.quantiles import compute_quantiles
from vitalframe.schemas import USER_DAY_KEY
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.datasets import store
from vitalframe.sources.folders import materialize

log = logging.getLogger(__name__)

FORECAST_METRICS = ("avg_hr", "avg_spo2", "total_steps", "sleep_mins")
HORIZON_DAYS = 7
MIN_HISTORY = 14

# Half-life of the exponentially weighted mean, and shrinkage factor for weekend/weekday seasonality.
_HALF_LIFE_DAYS = 2
_SEASONAL_WEIGHT = 0.7

# Fallback for metrics with no calibration data: the 80% normal interval, in standard deviations.
_NORMAL_INTERVAL = (-1.28, 1.28)

_STEP_LOOKBACK_DAYS = {"steps_lately": 3, "steps_this_week": 7, "steps_this_month": 28}


class ForecastResult(NamedTuple):
    """Forecast rows, with the mean absolute error and interval coverage for each metric."""

    rows: DataFrame
    accuracy: list[Row]


def forecast_week(daily: DataFrame, start_date: date, folder: str) -> ForecastResult:
    """Forecast the week from ``start_date`` with 80% prediction intervals, using only earlier days.

    The model is also backtested on the preceding week. Those errors, scaled by each user's standard
    deviation, calibrate the interval widths.
    """
    point_forecasts = materialize(_compute_point_forecasts(daily, start_date))
    backtest_errors = point_forecasts.filter(
        "weeks_back = 1 AND actual IS NOT NULL AND deviation > 0"
    ).selectExpr(
        "metric",
        "round(least(greatest((actual - forecast) / deviation, -10), 10), 2) AS error",
    )
    error_quantiles = compute_quantiles(
        backtest_errors, ["metric"], "error", low=0.1, high=0.9
    ).collect()
    intervals = dict.fromkeys(FORECAST_METRICS, _NORMAL_INTERVAL)
    intervals |= {
        row.metric: (min(row.low, 0), max(row.high, 0)) for row in error_quantiles
    }

    def build_bound_expr(bound_index: int) -> str:
        cases = " ".join(
            f"WHEN '{name}' THEN {bounds[bound_index]}D"
            for name, bounds in intervals.items()
        )
        return f"greatest(forecast + deviation * CASE metric {cases} END, 0)"

    with_intervals = point_forecasts.filter("weeks_back = 0").select(
        "user_id",
        "metric",
        "target_date",
        "actual",
        "forecast",
        *named(lower_bound=build_bound_expr(0), upper_bound=build_bound_expr(1)),
    )
    forecasts = store(with_intervals, f"{folder}/forecasts")
    accuracy_aggs = named(
        actuals="count(actual)",
        mean_absolute_error="avg(abs(actual - forecast))",
        coverage="avg(CAST(actual BETWEEN lower_bound AND upper_bound AS INT))",
    )
    accuracy = sorted(forecasts.groupBy("metric").agg(*accuracy_aggs).collect())
    log.info("Forecast accuracy: %s", accuracy)
    return ForecastResult(forecasts, accuracy)


def _compute_point_forecasts(daily: DataFrame, start_date: date) -> DataFrame:
    """Average the exponentially weighted mean and the median, then add weekend/weekday seasonality."""
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS DOUBLE)" for name in FORECAST_METRICS
    )
    forecast_origin = (
        f"date_sub(DATE '{start_date.isoformat()}', weeks_back * {HORIZON_DAYS})"
    )
    decay_weight = f"power(0.5, -ahead / {_HALF_LIFE_DAYS})"
    series_stats = (
        daily.repartition("user_id")
        .selectExpr(
            *USER_DAY_KEY,
            f"stack({len(FORECAST_METRICS)}, {stack_args}) AS (metric, value)",
        )
        .selectExpr("*", "explode(array(0, 1)) AS weeks_back")
        .selectExpr("*", f"datediff(local_date, {forecast_origin}) AS ahead")
        .filter(f"value IS NOT NULL AND ahead < {HORIZON_DAYS}")
        .selectExpr("*", "IF(ahead < 0, value, NULL) AS past")
        .groupBy("user_id", "metric", "weeks_back")
        .agg(
            *named(
                history="count(past)",
                recent=f"try_divide(sum(past * {decay_weight}), sum(IF(ahead < 0, {decay_weight}, 0)))",
                middle="median(past)",
                deviation="stddev_samp(past)",
                weekend="avg(past) FILTER (WHERE weekday(local_date) >= 5) - avg(past)",
                weekday="avg(past) FILTER (WHERE weekday(local_date) < 5) - avg(past)",
                actuals="collect_list(struct(ahead, value)) FILTER (WHERE ahead >= 0)",
            )
        )
        .filter(f"history >= {MIN_HISTORY}")
    )
    seasonal_offset = "coalesce(IF(weekday(target_date) >= 5, weekend, weekday), 0)"
    forecast_expr = f"greatest((coalesce(recent, middle) + middle) / 2 + {_SEASONAL_WEIGHT} * {seasonal_offset}, 0)"
    return (
        series_stats.selectExpr(
            "*", f"explode(sequence(0, {HORIZON_DAYS - 1})) AS ahead"
        )
        .selectExpr("*", f"date_add({forecast_origin}, ahead) AS target_date")
        .selectExpr(
            "user_id",
            "metric",
            "weeks_back",
            "target_date",
            "deviation",
            "map_from_entries(actuals)[ahead] AS actual",
            f"{forecast_expr} AS forecast",
        )
    )


def predict_low_activity_risk(
    daily: DataFrame, cutoff: date, folder: str, settings: Settings = DEFAULTS
) -> models.ScoringResult:
    """For each day from ``cutoff`` on, predict the ``risk`` of low average steps over the next week.

    To avoid leakage, both training features and labels use only days before the cutoff. The features
    are the user's rolling mean steps as multiples of the low-steps threshold, on a log scale.
    """
    user_window = "PARTITION BY user_id ORDER BY local_date"
    before_cutoff = f"local_date < DATE '{cutoff.isoformat()}'"

    def build_outcome_expr(steps: str) -> str:
        next_week_window = f"OVER ({user_window} RANGE BETWEEN 1 FOLLOWING AND {HORIZON_DAYS} FOLLOWING)"
        has_min_values = (
            f"count({steps}) {next_week_window} >= {settings.average_min_values}"
        )
        return f"IF({has_min_values}, avg({steps}) {next_week_window} < {settings.low_steps}, NULL)"

    def build_lookback_expr(window_size: int) -> str:
        rolling_mean = (
            f"avg(total_steps) OVER ({user_window} ROWS {window_size - 1} PRECEDING)"
        )
        cumulative_mean = (
            f"avg(total_steps) OVER ({user_window} ROWS UNBOUNDED PRECEDING)"
        )
        threshold_ratio = f"coalesce(try_divide(coalesce({rolling_mean}, {cumulative_mean}), {settings.low_steps}), 2)"
        return f"ln(0.1 + greatest({threshold_ratio}, 0))"

    features = materialize(
        daily.select(
            *USER_DAY_KEY,
            *named(
                outcome=build_outcome_expr("total_steps"),
                label=f"CAST({build_outcome_expr(f'IF({before_cutoff}, total_steps, NULL)')} AS INT)",
                weight="1",
                **{
                    name: build_lookback_expr(window_size)
                    for name, window_size in _STEP_LOOKBACK_DAYS.items()
                },
            ),
        )
    )
    models.fit_classifier(
        features.filter("label IS NOT NULL"), list(_STEP_LOOKBACK_DAYS), folder
    )
    risk_expr = models.load_probability_expr(features.sparkSession, folder)
    scored = features.filter(f"NOT {before_cutoff}").select(
        *USER_DAY_KEY, "outcome", *named(risk=risk_expr)
    )

    auc = models.area_under_curve(scored, "risk", "outcome")
    log.info("Area under the ROC curve of the low-activity risk: %s", auc)
    return models.ScoringResult(scored, auc)
