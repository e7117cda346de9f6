"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair. Cyclic gradient
boosting updates each table in turn with a shallow tree fitted to the current residuals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingParams:
    rounds: int = 60
    learning_rate: float = 0.08
    bins: int = 64
    pairs: int = 6
    pair_rounds: int = 20
    pair_bins: int = 16


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], edges_by_feature: Sequence[np.ndarray]
    ) -> "Term":
        edges = tuple(edges_by_feature[feature] for feature in features)
        return cls(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(bin_edges, samples[:, feature])
            for feature, bin_edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probability(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to `labels` in the range [0, 1]. With no training samples, the model always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(samples):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(samples), intercept)
    edges_by_feature = _quantile_edges(samples, params.bins)
    main_effects = [
        Term.blank((feature,), edges_by_feature) for feature in range(samples.shape[1])
    ]
    log_odds = _boost(
        main_effects, samples, labels, log_odds, params.rounds, params.learning_rate
    )
    interactions = _rank_feature_pairs(
        samples, labels, log_odds, _quantile_edges(samples, params.pair_bins)
    )[: params.pairs]
    _boost(
        interactions,
        samples,
        labels,
        log_odds,
        params.pair_rounds,
        params.learning_rate,
    )
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _quantile_edges(samples: np.ndarray, n_bins: int) -> list[np.ndarray]:
    """Return equal-frequency bin edges per feature, each at the midpoint between two observed values."""
    edges = []
    for column in samples.T:
        values = np.unique(column)
        quantiles = np.quantile(column, np.arange(n_bins) / n_bins, method="lower")
        lower_indices = np.unique(
            np.searchsorted(values, quantiles).clip(max=max(len(values) - 2, 0))
        )
        edges.append(
            (
                values[lower_indices]
                + values[np.minimum(lower_indices + 1, len(values) - 1)]
            )
            / 2
        )
    return edges


def _derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of each sample's log loss."""
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _histogram(
    cell_indices: np.ndarray, shape: tuple[int, ...], derivatives: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum both derivatives per table cell, and stack the sums along the last axis."""
    return np.stack(
        [
            np.bincount(cell_indices, weights, np.prod(shape)).reshape(shape)
            for weights in derivatives
        ],
        axis=-1,
    )


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
    learning_rate: float,
) -> np.ndarray:
    """Update the tables of `terms` in place, and return the samples' new log-odds."""
    binned_terms = [(term, term.cells(samples)) for term in terms]
    for _ in range(rounds):
        for term, cell_indices in binned_terms:
            histogram = _histogram(
                cell_indices, term.table.shape, _derivatives(labels, log_odds)
            )
            step = learning_rate * (
                _fit_tree(histogram, depth=2)
                if len(term.features) == 1
                else _fit_pair_tree(histogram)
            )
            term.table[...] += step
            log_odds = log_odds + step.ravel()[cell_indices]
    return log_odds


def _gain(sums: np.ndarray) -> np.ndarray:
    """Return the likelihood gain of one Newton step on a leaf with these gradient and Hessian sums."""
    return sums[..., 0] ** 2 / (sums[..., 1] + _L2_PENALTY)


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Grow a regression tree greedily on a histogram, and return its prediction for every cell."""
    total = histogram.reshape(-1, 2).sum(axis=0)
    best_gain, best_split = _gain(total), None
    for axis in range(histogram.ndim - 1 if depth else 0):
        left_sums = (
            np.moveaxis(histogram, axis, 0)
            .reshape(histogram.shape[axis], -1, 2)
            .sum(axis=1)
            .cumsum(axis=0)[:-1]
        )
        gains = _gain(left_sums) + _gain(total - left_sums)
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (axis, gains.argmax() + 1)
    if best_split is None:
        return np.full(histogram.shape[:-1], total[0] / (total[1] + _L2_PENALTY))
    axis, split_index = best_split
    return np.concatenate(
        [
            _fit_tree(child, depth - 1)
            for child in np.split(histogram, [split_index], axis)
        ],
        axis,
    )


def _fit_pair_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a depth-2 tree with lookahead on the root split, since a single split cannot capture an interaction."""
    split_index = _quadrant_gains(histogram)[:-1].max(axis=1).argmax() + 1
    return np.concatenate(
        [
            _fit_tree(histogram[:split_index], depth=1),
            _fit_tree(histogram[split_index:], depth=1),
        ]
    )


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """For each cell, return the total gain of the four quadrants formed by splitting after it on both axes."""
    top_left = histogram.cumsum(axis=0).cumsum(axis=1)
    top_right = top_left[:, -1:] - top_left
    bottom_left = top_left[-1:] - top_left
    return sum(
        map(
            _gain,
            (
                top_left,
                top_right,
                bottom_left,
                top_left[-1, -1] - top_left - top_right - bottom_left,
            ),
        )
    )


def _rank_feature_pairs(
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    edges: Sequence[np.ndarray],
) -> list[Term]:
    """Return zero-filled terms for all feature pairs, in descending order of best quadrant gain on the residuals."""
    derivatives = _derivatives(labels, log_odds)
    bins = [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(edges, samples.T, strict=True)
    ]

    def score_interaction(pair: Term) -> float:
        cell_indices = np.ravel_multi_index(
            [bins[feature] for feature in pair.features], pair.table.shape
        )
        return _quadrant_gains(
            _histogram(cell_indices, pair.table.shape, derivatives)
        ).max()

    pairs = [
        Term.blank(features, edges) for features in combinations(range(len(edges)), 2)
    ]
    return sorted(pairs, key=score_interaction, reverse=True)
