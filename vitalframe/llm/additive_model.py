"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Features are discretized into quantile bins. Shallow trees are boosted on one feature at a time,
round-robin, and each tree is accumulated into that feature's lookup table. The feature pairs that
best explain the residuals are then fitted the same way. A score is a sum of table lookups, so each
term's contribution is directly interpretable.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

BINS = 64
# Interaction tables merge this many adjacent bins of each feature into one.
PAIR_BIN_FACTOR = 4

_LEAF_PENALTY = 2.0


class Term(NamedTuple):
    """A log-odds lookup table, indexed by the bins of one feature or the coarser bins of two."""

    features: tuple[int, ...]
    table: np.ndarray

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        term_bins = bins[list(self.features)] // (BINS // len(self.table))
        return np.ravel_multi_index(tuple(term_bins), self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: per-feature bin ``edges``, and an ``intercept`` and ``terms`` in log odds."""

    edges: list[np.ndarray]
    intercept: float
    terms: list[Term]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of ``features``."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(bins)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    num_rounds: int = 60,
    pairs: int = 8,
    learning_rate: float = 0.04,
) -> AdditiveModel:
    """Boost the main effects, then the top ``pairs`` interactions, for ``num_rounds`` rounds each.

    A model fitted on empty input predicts 0.5. One fitted on a single class favors that class.
    """
    if not len(labels):
        return AdditiveModel([np.zeros(0)] * features.shape[1], 0.0, [])
    edges = [_quantile_edges(column) for column in features.T]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)

    def boost(terms: list[Term], fit_tree) -> None:
        cells_by_term = [term.cells(bins) for term in terms]
        for _ in range(num_rounds):
            for term, cells in zip(terms, cells_by_term, strict=True):
                update = (
                    learning_rate
                    * fit_tree(_build_histograms(term, cells, log_odds, labels))[1]
                )
                term.table[...] += update
                log_odds[:] += update.ravel()[cells]

    def interaction_gain(term: Term) -> float:
        return _fit_quadrant_tree(
            _build_histograms(term, term.cells(bins), log_odds, labels)
        )[0]

    main_effects = [Term((feature,), np.zeros(BINS)) for feature in range(len(edges))]
    boost(main_effects, _fit_three_leaf_tree)
    shape = (BINS // PAIR_BIN_FACTOR,) * 2
    candidates = [
        Term(pair, np.zeros(shape)) for pair in combinations(range(len(edges)), 2)
    ]
    interactions = sorted(candidates, key=interaction_gain, reverse=True)[:pairs]
    boost(interactions, _fit_quadrant_tree)
    return AdditiveModel(edges, intercept, main_effects + interactions)


def _quantile_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next distinct value."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, BINS) / BINS, method="lower")
    lower_idx = np.unique(np.searchsorted(distinct, quantiles))
    lower_idx = lower_idx[lower_idx + 1 < len(distinct)]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [np.searchsorted(*args) for args in zip(edges, features.T, strict=True)]
    )


def _build_histograms(
    term: Term, cells: np.ndarray, log_odds: np.ndarray, labels: np.ndarray
):
    """Sum the residuals and Hessians per table cell, stacked along the first axis."""
    probs = _sigmoid(log_odds)
    row_stats = (labels - probs, probs * (1 - probs))
    sums = [np.bincount(cells, stat, term.table.size) for stat in row_stats]
    return np.reshape(sums, (2, *term.table.shape))


def _leaf(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _LEAF_PENALTY)


def _find_best_splits(
    leaf_sums: list[np.ndarray], valid_mask=True
) -> tuple[float, int, int, np.ndarray]:
    """Return the best gain, its two splits and its leaf values, given leaf sums per split pair."""
    gains = np.where(valid_mask, sum(sums[0] * _leaf(sums) for sums in leaf_sums), -1)
    first_split, second_split = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = np.array(
        [_leaf(sums[:, first_split, second_split]) for sums in leaf_sums]
    )
    return gains.max(), first_split, second_split, leaf_values


def _fit_three_leaf_tree(histograms: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and lookup table of the best tree with two splits on one feature."""
    cum_sums = histograms.cumsum(axis=1)
    bins = np.arange(cum_sums.shape[1])
    low = cum_sums[:, np.minimum.outer(bins, bins)]
    high = cum_sums[:, np.maximum.outer(bins, bins)]
    leaf_sums = [low, high - low, cum_sums[:, -1, None, None] - high]
    gain, first_split, second_split, leaf_values = _find_best_splits(
        leaf_sums, bins[:, None] <= bins
    )
    return gain, leaf_values[(bins > first_split).astype(int) + (bins > second_split)]


def _fit_quadrant_tree(histograms: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and lookup table of the best tree with one split on each of two features."""
    cum_sums = histograms.cumsum(axis=1).cumsum(axis=2)
    row_sums = cum_sums[:, :, -1:]
    col_sums = cum_sums[:, -1:, :]
    total = cum_sums[:, -1:, -1:]
    leaf_sums = [
        cum_sums,
        row_sums - cum_sums,
        col_sums - cum_sums,
        total - row_sums - col_sums + cum_sums,
    ]
    gain, first_split, second_split, leaf_values = _find_best_splits(leaf_sums)
    bins = np.arange(cum_sums.shape[1])
    return gain, leaf_values[2 * (bins[:, None] > first_split) + (bins > second_split)]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
