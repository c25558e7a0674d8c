"""Unsupervised and supervised anomaly detection on hourly health metrics."""

import logging
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import named_exprs, named
from vitalframe.learning import models
from vitalframe.operators.numbering import with_position
from vitalframe.schemas import USER_HOUR_KEY
from vitalframe.sources.folders import materialize

log = logging.getLogger(__name__)

FLAGGED_PERCENT = 2

# Steps in an hour of brisk walking. Activity is capped at twice this, as more steps add no signal.
_BRISK_STEPS = 3000

_VITALS = {
    "heart": "avg_hr",
    "heart_peak": "max_hr - avg_hr",
    "oxygen": "avg_spo2",
    "oxygen_dip": "min_spo2",
}
_CONTEXT_FEATURES = {
    "activity": f"IF(total_steps >= 0, least(total_steps / {_BRISK_STEPS}, 2), NULL)",
    "sleep": "sleep_mins / 60",
}
_DEVIATION_COLUMNS = [*_VITALS, *_CONTEXT_FEATURES]


def compute_median_deviations(hourly: DataFrame) -> DataFrame:
    """Compute each hourly feature's deviation from the user's median, using 0 for missing values."""
    deviation_exprs = {
        name: f"coalesce(({expr}) - median({expr}) OVER (PARTITION BY user_id), 0)"
        for name, expr in (_VITALS | _CONTEXT_FEATURES).items()
    }
    return materialize(hourly.select(*USER_HOUR_KEY, *named(**deviation_exprs)))


def score_anomalous_hours(
    hourly: DataFrame, labels: DataFrame, folder: str
) -> models.ScoringResult:
    """Compute an unsupervised anomaly score per hour, and flag the top ``FLAGGED_PERCENT`` percent.

    The model is a multivariate Gaussian fitted to the median deviations. The score is the squared
    Mahalanobis distance of the vitals conditioned on the hour's activity and sleep, so a high heart
    rate is anomalous at rest but not during a workout. ``labels`` are used only for evaluation.
    """
    deviations = compute_median_deviations(hourly)
    n_rows, means, covariance = _fit_gaussian(deviations)
    whitening = _residual_whitening_matrix(covariance).tolist()
    models.save_model(
        deviations.sparkSession,
        folder,
        features=_DEVIATION_COLUMNS,
        centre=means,
        axes=whitening,
    )

    model = models.load_model(deviations.sparkSession, folder)
    centred_exprs = [
        f"({name} - {mean!r}D)"
        for name, mean in zip(model.features, model.centre, strict=True)
    ]
    score_expr = " + ".join(
        f"power({models.weighted_sum(axis, centred_exprs)}, 2)" for axis in model.axes
    )
    scored = _flag_top_scores(
        deviations.select(*USER_HOUR_KEY, *named(score=score_expr)), n_rows
    )

    normalized_score = f"score / (score + {len(_VITALS)})"
    auc = _evaluate_auc(scored, labels, normalized_score)
    log.info("Area under the ROC curve of the anomaly scores: %s", auc)
    return models.ScoringResult(scored, auc)


def classify_hours(
    hourly: DataFrame, labels: DataFrame, cutoff: date, folder: str
) -> models.ScoringResult:
    """Train on labels before ``cutoff``, and predict an anomaly ``probability`` for each later hour."""
    derived_features = {f"{name}_distance": f"abs({name})" for name in _VITALS}
    derived_features |= {
        f"{name}_in_motion": f"{name} * activity" for name in ("heart", "heart_peak")
    }
    features = compute_median_deviations(hourly).withColumns(
        named_exprs(**derived_features)
    )
    before_cutoff = f"local_date < DATE '{cutoff.isoformat()}'"

    training_data = features.join(
        _aggregate_labels(labels.filter(before_cutoff)), list(USER_HOUR_KEY)
    )
    models.fit_classifier(
        training_data, [*_DEVIATION_COLUMNS, *derived_features], folder
    )
    probability_expr = models.load_probability_expr(features.sparkSession, folder)
    scored = features.filter(f"NOT {before_cutoff}").select(
        *USER_HOUR_KEY, *named(probability=probability_expr)
    )

    auc = _evaluate_auc(scored, labels, "probability")
    log.info("Area under the ROC curve on the later verdicts: %s", auc)
    return models.ScoringResult(scored, auc)


def _flag_top_scores(scores: DataFrame, n_rows: int) -> DataFrame:
    """Flag the top ``FLAGGED_PERCENT`` percent of ``n_rows``, rounded up, breaking ties by lowest key.

    An approximate quantile gives a guaranteed lower bound on the flagged scores, so the result is
    exact while only the few rows at or above that bound are sorted.
    """
    fraction = FLAGGED_PERCENT / 100
    (lower_bound,) = scores.approxQuantile(
        "score", [1 - 2 * fraction], fraction / 2
    ) or [0.0]
    ranked = with_position(
        scores.filter(F.col("score") >= lower_bound), [F.desc("score"), *USER_HOUR_KEY]
    )
    flagged_expr = f"(position - 1) * 100 < {n_rows * FLAGGED_PERCENT} AS flagged"
    below_bound = scores.filter(F.col("score") < lower_bound).selectExpr(
        "*", "false AS flagged"
    )
    return ranked.selectExpr(*scores.columns, flagged_expr).unionByName(below_bound)


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    """Aggregate to at most two rows per user-hour, one per ``label``, with its count as ``weight``."""
    valid_labels = labels.filter("is_anomaly IN (0, 1)")
    return valid_labels.groupBy(*USER_HOUR_KEY, *named(label="is_anomaly")).agg(
        *named(weight="count(1)")
    )


def _evaluate_auc(
    scored: DataFrame, labels: DataFrame, probability_expr: str
) -> float | None:
    labelled_scores = scored.join(_aggregate_labels(labels), list(USER_HOUR_KEY))
    return models.area_under_curve(
        labelled_scores, probability_expr, "label = 1", "weight"
    )


def _fit_gaussian(deviations: DataFrame) -> tuple[int, list[float], np.ndarray]:
    """Return the row count, mean vector and covariance matrix of the deviations."""

    def build_means_expr(terms: list[str]) -> str:
        return f"array({', '.join(f'coalesce(avg({term}), 0)' for term in terms)})"

    moment_exprs = [
        build_means_expr([f"{name} * {other}" for other in _DEVIATION_COLUMNS])
        for name in _DEVIATION_COLUMNS
    ]
    n_rows, means, *second_moments = deviations.selectExpr(
        "count(1)", build_means_expr(_DEVIATION_COLUMNS), *moment_exprs
    ).first()
    return n_rows, means, np.array(second_moments) - np.outer(means, means)


def _residual_whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Return a matrix mapping deviations to uncorrelated, unit-variance residuals of the vitals.

    With the context features ordered first, the last rows of the inverse Cholesky factor isolate
    the part of the vitals that the context does not explain. The ridge term keeps the matrix
    invertible when a feature is constant.
    """
    reversed_covariance = covariance[::-1, ::-1]
    ridge = models.L2_REGULARIZATION * np.diag(
        np.diag(reversed_covariance) + models.L2_REGULARIZATION
    )
    whitening = np.linalg.inv(np.linalg.cholesky(reversed_covariance + ridge))
    return whitening[len(_CONTEXT_FEATURES) :, ::-1]
