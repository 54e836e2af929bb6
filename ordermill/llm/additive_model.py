"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair. The tables
are trained by cyclic boosting: each in turn gets a small update from a shallow tree fitted over its bins.
"""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_BINS_ALONE, _BINS_IN_PAIRS = 128, 12
_TREE_DEPTH = 2
_LEARNING_RATE = 0.1
# Added to each leaf's Hessian sum to shrink the values of leaves with few samples.
_L2_REGULARIZATION = 1.0


class Term(NamedTuple):
    """A log-odds lookup table with one axis per feature, and the bin edges of each axis."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    intercept: float
    terms: Sequence[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)


def fit(
    values: np.ndarray, labels: np.ndarray, cycles: int, pairs: int
) -> AdditiveModel:
    """Fit main effects to labels in [0, 1], then the ``pairs`` interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    main_edges, pair_edges = (
        [_quantile_bin_edges(col, n) for col in values.T]
        for n in (_BINS_ALONE, _BINS_IN_PAIRS)
    )
    main_effects = [
        _init_term((feature,), main_edges) for feature in range(len(main_edges))
    ]
    _boost(main_effects, values, labels, log_odds, cycles)

    def interaction_gain(term: Term) -> float:
        gradients, hessians = _gradient_histograms(
            term, term.cells(values), labels, log_odds
        )
        return (gradients**2 / (hessians + _L2_REGULARIZATION)).sum()

    candidates = [
        _init_term(pair, pair_edges)
        for pair in itertools.combinations(range(len(pair_edges)), 2)
    ]
    interactions = sorted(candidates, key=interaction_gain, reverse=True)[:pairs]
    _boost(interactions, values, labels, log_odds, cycles)
    return AdditiveModel(intercept, main_effects + interactions)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _quantile_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return edges for roughly equal-frequency bins, each midway between two adjacent distinct values."""
    distinct = np.unique(column).astype(np.float64)
    lower = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(column, np.arange(1, num_bins) / num_bins, method="lower"),
        )
    )
    lower = lower[lower < len(distinct) - 1]
    return (distinct[lower] + distinct[lower + 1]) / 2


def _init_term(
    features: tuple[int, ...], edges_by_feature: Sequence[np.ndarray]
) -> Term:
    bin_edges = tuple(edges_by_feature[feature] for feature in features)
    return Term(features, bin_edges, np.zeros([len(edges) + 1 for edges in bin_edges]))


def _gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and negated Hessian of the log-likelihood over each cell of the term's table."""
    probs = _sigmoid(log_odds)
    derivatives = (labels - probs, probs * (1 - probs))
    return [
        np.bincount(cells, derivative, term.table.size).reshape(term.table.shape)
        for derivative in derivatives
    ]


def _boost(
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``log_odds`` in place."""
    term_cells = [(term, term.cells(values)) for term in terms]
    for term, cells in term_cells * cycles:
        step = _LEARNING_RATE * _tree(
            *_gradient_histograms(term, cells, labels, log_odds), _TREE_DEPTH
        )
        term.table[...] += step
        log_odds += step.take(cells)


def _tree(gradients: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy regression tree and return, for each cell, the Newton step of its leaf."""
    g_sum, h_sum = gradients.sum(), hessians.sum()
    if depth == 0 or gradients.size == 1:
        return np.full(gradients.shape, g_sum / (h_sum + _L2_REGULARIZATION))
    splits = []
    for axis in np.flatnonzero(np.array(gradients.shape) > 1):
        other_axes = tuple(other for other in range(gradients.ndim) if other != axis)
        g_left = gradients.sum(other_axes).cumsum()[:-1]
        h_left = hessians.sum(other_axes).cumsum()[:-1]
        gains = g_left**2 / (h_left + _L2_REGULARIZATION) + (g_sum - g_left) ** 2 / (
            h_sum - h_left + _L2_REGULARIZATION
        )
        splits.append((gains.max(), axis, gains.argmax() + 1))
    _, axis, split_idx = max(splits)
    children = zip(
        np.split(gradients, [split_idx], axis), np.split(hessians, [split_idx], axis)
    )
    return np.concatenate([_tree(*child, depth - 1) for child in children], axis)
