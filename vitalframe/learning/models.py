"""Model persistence, logistic regression, and ROC AUC evaluation."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vitalframe.functions import named
from vitalframe.sources.datasets import store
from vitalframe.sources.folders import materialize

L2_REGULARIZATION = 1e-3
_SCORE_BINS = 10_000


class ScoringResult(NamedTuple):
    """Scored rows and the model's evaluation metric, which is None if there are too few labels."""

    rows: DataFrame
    quality: float | None


def save_model(spark: SparkSession, folder: str, **parameters: object) -> None:
    """Write a model's parameters to ``<folder>/model``, overwriting any existing model."""
    store(spark.createDataFrame(pa.Table.from_pylist([parameters])), f"{folder}/model")


def load_model(spark: SparkSession, folder: str) -> Row:
    """Load the model parameters written by ``save_model``."""
    return spark.read.parquet(f"{folder}/model").first()


def literal_array(values: Iterable[float]) -> str:
    """Format ``values`` as a SQL array of double literals at full precision."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def weighted_sum(weights: Iterable[float], terms: Iterable[str]) -> str:
    """Build a SQL expression for the weighted sum of ``terms``."""
    products = (
        f"{float(weight)!r}D * {term}"
        for weight, term in zip(weights, terms, strict=True)
    )
    return f"({' + '.join(products)})"


def to_feature_vector(array_expr: str) -> Column:
    """Convert a SQL array expression to an MLlib ``features`` vector column."""
    return array_to_vector(F.expr(array_expr)).alias("features")


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], folder: str
) -> None:
    """Fit a logistic regression model and save it to ``folder``.

    ``train_df`` must contain non-null ``feature_cols``, a 0/1 ``label`` and a ``weight``. If either
    class is missing, the result is an intercept-only model that predicts the smoothed positive rate.
    """
    train_df = materialize(train_df.selectExpr(*feature_cols, "label", "weight"))
    negative_weight, positive_weight = train_df.selectExpr(
        "coalesce(sum(weight * (1 - label)), 0)", "coalesce(sum(weight * label), 0)"
    ).first()
    if negative_weight and positive_weight:
        vectors_df = train_df.select(
            to_feature_vector(f"array({', '.join(feature_cols)})"), "label", "weight"
        )
        model = LogisticRegression(
            weightCol="weight", regParam=L2_REGULARIZATION, tol=1e-4
        ).fit(vectors_df)
        intercept = model.intercept
        weights = model.coefficients.toArray().tolist()
    else:
        intercept = float(np.log((positive_weight + 1) / (negative_weight + 1)))
        weights = [0.0] * len(feature_cols)

    save_model(
        train_df.sparkSession,
        folder,
        features=list(feature_cols),
        weights=weights,
        intercept=intercept,
    )


def load_probability_expr(spark: SparkSession, folder: str) -> str:
    """Load the saved classifier as a SQL expression for the positive-class probability."""
    model = load_model(spark, folder)
    log_odds = weighted_sum([model.intercept, *model.weights], ["1", *model.features])
    return f"1 / (1 + exp(-{log_odds}))"


def area_under_curve(
    df: DataFrame, probability_expr: str, label_expr: str, weight_expr: str = "1"
) -> float | None:
    """Compute ROC AUC: the probability that a positive row scores higher than a negative row.

    Rows with a null label are ignored. ``probability_expr`` must be between 0 and 1. Only a
    fine-grained histogram of the scores is collected to the driver.
    """
    histogram = (
        df.groupBy(*named(bin=f"floor(({probability_expr}) * {_SCORE_BINS})"))
        .agg(
            *named(
                positives=f"sum(IF({label_expr}, {weight_expr}, 0))",
                negatives=f"sum(IF(NOT ({label_expr}), {weight_expr}, 0))",
            )
        )
        .collect()
    )
    _, positives, negatives = np.array(sorted(histogram), dtype=float).reshape(-1, 3).T
    total_pairs = positives.sum() * negatives.sum()
    return (
        float(positives @ (negatives.cumsum() - negatives / 2) / total_pairs)
        if total_pairs
        else None
    )
