"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log-odds are a sum of table lookups: one per binned feature and one per selected feature pair. Cyclic boosting adds
a shallow tree to each table in turn, with a learning rate low enough that the order has little effect. Pairs are
selected after fitting the main effects, ranked by the gain on the residuals from one split on each of the two features.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for model size and training."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 60
    tree_depth: int = 2
    learning_rate: float = 0.05
    regularisation: float = 5.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds contributions, indexed by the bins of one or two features."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], edges_by_feature: list[np.ndarray]
    ) -> "Term":
        """Create a term with a zero-initialised lookup table."""
        bin_edges = tuple(edges_by_feature[feature] for feature in features)
        return cls(
            features, bin_edges, np.zeros([len(edges) + 1 for edges in bin_edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each feature row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier consisting of an intercept (the baseline log-odds) and additive terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _sigmoid(log_odds)


def fit(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to feature rows and 0/1 labels. If either class is absent, it predicts the smoothed label mean."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if labels.sum() in (0, len(labels)):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(rows), intercept)
    features = range(rows.shape[1])

    main_edges = [_quantile_bin_edges(column, params.bins) for column in rows.T]
    main_effects = [Term.blank((feature,), main_edges) for feature in features]
    _boost(main_effects, rows, labels, log_odds, params)

    pair_edges = [_quantile_bin_edges(column, params.pair_bins) for column in rows.T]
    interactions = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
    interactions.sort(
        key=lambda term: -_fit_quadrant_tree(
            *_build_histograms(term, term.cells(rows), labels, log_odds), params
        )[0]
    )
    _boost(interactions[: params.pairs], rows, labels, log_odds, params)
    return AdditiveModel(intercept, (*main_effects, *interactions[: params.pairs]))


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    params: BoostingParams,
) -> None:
    """Run cyclic boosting, updating the terms' lookup tables and `log_odds` in place."""
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(params.cycles):
        for term, cells in zip(terms, cells_by_term):
            histograms = _build_histograms(term, cells, labels, log_odds)
            if len(term.features) == 1:
                tree = _fit_interval_tree(*histograms, params.tree_depth, params)
            else:
                _, tree = _fit_quadrant_tree(*histograms, params)
            term.table[...] += params.learning_rate * tree
            log_odds += params.learning_rate * tree.take(cells)


def _build_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the residuals (negative gradients) and Hessians of the log loss per cell."""
    predicted = _sigmoid(log_odds)
    derivatives = labels - predicted, predicted * (1 - predicted)
    return [
        np.bincount(cells, values, term.table.size).reshape(term.table.shape)
        for values in derivatives
    ]


def _fit_interval_tree(
    residuals: np.ndarray, hessians: np.ndarray, depth: int, params: BoostingParams
) -> np.ndarray:
    """Fit a regression tree over one feature's bins and return the Newton step for each bin."""
    if depth == 0 or len(residuals) == 1:
        return np.full(
            len(residuals), residuals.sum() / (hessians.sum() + params.regularisation)
        )
    left_sums = residuals.cumsum()[:-1], hessians.cumsum()[:-1]
    right_sums = residuals.sum() - left_sums[0], hessians.sum() - left_sums[1]
    split = (_gain(*left_sums, params) + _gain(*right_sums, params)).argmax() + 1
    children = slice(split), slice(split, None)
    return np.concatenate(
        [
            _fit_interval_tree(residuals[child], hessians[child], depth - 1, params)
            for child in children
        ]
    )


def _fit_quadrant_tree(
    residuals: np.ndarray, hessians: np.ndarray, params: BoostingParams
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features, returning its gain and Newton steps.

    The splits are chosen jointly because a pure interaction cannot be detected from either feature alone.
    """

    def sum_quadrants(values: np.ndarray) -> np.ndarray:
        top_left = values.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:, :]
        return np.stack(
            (
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ),
            axis=-1,
        )

    residual_sums = sum_quadrants(residuals)
    hessian_sums = sum_quadrants(hessians)
    gains = _gain(residual_sums, hessian_sums, params).sum(axis=-1)
    split = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    steps = residual_sums[split] / (hessian_sums[split] + params.regularisation)
    return float(gains[split]), steps[2 * (rows > split[0]) + (columns > split[1])]


def _gain(
    residuals: np.ndarray, hessians: np.ndarray, params: BoostingParams
) -> np.ndarray:
    return residuals**2 / (hessians + params.regularisation)


def _quantile_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return edges for roughly equal-frequency bins, each midway between two adjacent distinct values."""
    unique_values = np.unique(values)
    lower_idx = np.searchsorted(
        unique_values,
        np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower"),
    )
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    return (
        np.unique(midpoints.take(lower_idx, mode="clip"))
        if len(midpoints)
        else midpoints
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
