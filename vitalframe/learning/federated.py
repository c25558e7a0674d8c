"""A global linear model of expected heart rate, trained by federated averaging.

Starting from the global weights, each user takes a few gradient steps on their own hourly data.
The resulting weights are averaged, weighted by each user's number of hours. Under squared loss,
that average is an affine function of the initial weights. Each user therefore trains once from
zero and once from each unit vector, in a single pass, and those four averages give the exact
global weights for any number of rounds. Only weights and, at the end, losses are aggregated
across users.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from vitalframe.functions import named_exprs, named
from vitalframe.functions.values import clamp
from vitalframe.schemas import DOUBLE, INT, build_schema
from vitalframe.settings import Range
from vitalframe.sources.datasets import Dataset
from vitalframe.sources.folders import materialize

ROUNDS = 10
LOCAL_STEPS = 5
LEARNING_RATE = 0.5

# Maps each weight name to the feature expression it multiplies.
_FEATURES = {
    "intercept": "1D",
    "w_steps": clamp("total_steps / 3000", Range(0, 1)),
    "w_sleep": clamp("sleep_mins / 60", Range(0, 1)),
}
_WEIGHTS_SCHEMA = build_schema(round_no=INT, **dict.fromkeys(_FEATURES, DOUBLE))


def train_federated_model(
    hourly: DataFrame, folder: str, n_rounds: int = ROUNDS
) -> DataFrame:
    """Train the model, save the global weights after each round, and return them with their ``rmse``.

    Round n is written to ``<folder>/weights/<n>``, overwriting that round from any previous run.
    """
    user_moments = materialize(_compute_user_moments(hourly))
    spark, paths = hourly.sparkSession, []
    for round_no, global_weights in enumerate(
        _run_federated_averaging(user_moments, n_rounds), start=1
    ):
        weight_literals = {
            name: f"double('{value}')"
            for name, value in zip(_FEATURES, global_weights, strict=True)
        }
        round_weights = spark.range(1, numPartitions=1).select(
            *named(round_no=str(round_no), **weight_literals)
        )
        paths.append(f"{folder}/weights/{round_no}")
        Dataset(spark, paths[-1], _WEIGHTS_SCHEMA).write(round_weights)
    weights = spark.read.schema(_WEIGHTS_SCHEMA).parquet(*paths)

    loss_terms = " + ".join(
        f"{name} * ({_prediction_moment_expr(name)} - 2 * {name}_hr)"
        for name in _FEATURES
    )
    weight_history = weights.selectExpr("collect_list(struct(*))").scalar()
    return (
        user_moments.withColumn("history", weight_history)
        .selectExpr("*", "inline(history)")
        .groupBy(*_WEIGHTS_SCHEMA.names)
        .agg(
            *named(
                rmse=f"sqrt(greatest(sum(hours * (hr_squared + {loss_terms})) / sum(hours), 0))"
            )
        )
    )


def _compute_user_moments(hourly: DataFrame) -> DataFrame:
    """Compute per-user second moments of features and heart rate, sufficient for gradients and loss."""
    moment_exprs = {"hr_squared": "avg(avg_hr * avg_hr)"}
    for name, expr in _FEATURES.items():
        moment_exprs[f"{name}_hr"] = f"avg({expr} * avg_hr)"
        moment_exprs |= {
            f"{name}_{other}": f"avg({expr} * {other_expr})"
            for other, other_expr in _FEATURES.items()
        }
    training_data = hourly.dropna(subset=["avg_hr", "total_steps", "sleep_mins"])
    return training_data.groupBy("user_id").agg(
        *named(hours="count(1)", **moment_exprs)
    )


def _prediction_moment_expr(name: str) -> str:
    """Build the expression for a user's mean product of the given feature and the prediction."""
    return " + ".join(f"{name}_{other} * {other}" for other in _FEATURES)


def _run_federated_averaging(
    user_moments: DataFrame, n_rounds: int
) -> Iterator[np.ndarray]:
    n_features = len(_FEATURES)
    initial_weights = {
        name: f"IF(start = {index}, 1D, 0D)"
        for index, name in enumerate(_FEATURES, start=1)
    }
    local_models = user_moments.selectExpr(
        "*", f"explode(sequence(0, {n_features})) AS start"
    )
    local_models = local_models.withColumns(named_exprs(**initial_weights))
    gradient_step = {
        name: f"{name} - {LEARNING_RATE} * ({_prediction_moment_expr(name)} - {name}_hr)"
        for name in _FEATURES
    }
    for _ in range(LOCAL_STEPS):
        local_models = local_models.withColumns(named_exprs(**gradient_step))
    weighted_avg_aggs = named(
        **{name: f"sum(hours * {name}) / sum(hours)" for name in _FEATURES}
    )
    averaged_weights = sorted(
        local_models.groupBy("start").agg(*weighted_avg_aggs).collect()
    )
    if not averaged_weights:
        return

    weights_from_zero, *weights_from_basis = np.array(averaged_weights)[:, 1:]
    global_weights = np.zeros(n_features)
    for _ in range(n_rounds):
        global_weights = weights_from_zero + global_weights @ (
            weights_from_basis - weights_from_zero
        )
        yield global_weights
