"""A generalised additive model with pairwise interactions for binary classification.

Based on Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013). Shallow trees are boosted
round-robin on individual features, then on the highest-gain feature pairs. Each term's trees are summed into one lookup
table, so scoring is a sum of table entries and each table shows its feature's contribution.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_BINS, _PAIR_BINS = 64, 16
# Added to each leaf's Hessian sum so that a few rows cannot produce a large update.
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _logistic(log_odds)


def fit_additive(
    samples: np.ndarray,
    labels: np.ndarray,
    pairs: int = 8,
    num_rounds: int = 100,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit one term per feature, then the top ``pairs`` interaction terms. With no samples, every score is 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(samples):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(samples), intercept)
    fine_edges, coarse_edges = (
        [_compute_bin_edges(column, num_bins) for column in samples.T]
        for num_bins in (_BINS, _PAIR_BINS)
    )

    main_effects = [
        _init_term((feature,), fine_edges) for feature in range(samples.shape[1])
    ]
    _boost(main_effects, samples, labels, log_odds, num_rounds, learning_rate)

    def score_interaction(term: Term) -> float:
        return _fit_pairwise_tree(
            _build_gradient_histogram(term, term.cells(samples), labels, log_odds)
        )[0]

    candidates = [
        _init_term(pair, coarse_edges)
        for pair in combinations(range(samples.shape[1]), 2)
    ]
    interactions = sorted(candidates, key=score_interaction, reverse=True)[:pairs]
    _boost(interactions, samples, labels, log_odds, num_rounds // 2, learning_rate)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return edges for roughly equal-frequency bins, each midway between two observed values."""
    distinct = np.unique(values)
    lower_indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(values, np.arange(num_bins) / num_bins, method="lower"),
        )
    )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
    )


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
    learning_rate: float,
) -> None:
    """Add one shallow tree per round to each term's table, updating ``log_odds`` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term):
            histogram = _build_gradient_histogram(term, cells, labels, log_odds)
            _, leaf_values = (
                _fit_univariate_tree(histogram, depth=2)
                if len(term.features) == 1
                else _fit_pairwise_tree(histogram)
            )
            term.table[...] += learning_rate * leaf_values
            log_odds += learning_rate * leaf_values.ravel()[cells]


def _build_gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return per-cell sums of the log loss residuals and Hessians, stacked on the last axis."""
    probs = _logistic(log_odds)
    sums = [
        np.bincount(cells, values, term.table.size)
        for values in (labels - probs, probs * (1 - probs))
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _fit_univariate_tree(histogram: np.ndarray, depth: int) -> tuple[float, np.ndarray]:
    """Fit a greedy tree on one feature's bins and return its gain and per-bin leaf values."""
    split = int(_split_gains(histogram).argmax()) + 1 if depth else len(histogram)
    if split == len(histogram):
        total = histogram.sum(axis=0)
        return float(_gain(total)), np.full(
            len(histogram), total[0] / (total[1] + _L2_PENALTY)
        )
    (left_gain, left), (right_gain, right) = _fit_univariate_tree(
        histogram[:split], depth - 1
    ), _fit_univariate_tree(histogram[split:], depth - 1)
    return left_gain + right_gain, np.concatenate([left, right])


def _fit_pairwise_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell values of the best tree that splits on one feature, then each child on the other."""

    def fit_rows_first(grid: np.ndarray) -> tuple[float, np.ndarray]:
        upper_sums = grid.cumsum(axis=0)
        lower_sums = upper_sums[-1] - upper_sums
        split = int(
            (
                _split_gains(upper_sums).max(axis=1)
                + _split_gains(lower_sums).max(axis=1)
            ).argmax()
        )
        (upper_gain, upper), (lower_gain, lower) = _fit_univariate_tree(
            upper_sums[split], 1
        ), _fit_univariate_tree(lower_sums[split], 1)
        return upper_gain + lower_gain, np.where(
            np.arange(len(grid))[:, None] <= split, upper, lower
        )

    (gain, leaf_values), (transposed_gain, transposed_values) = fit_rows_first(
        histogram
    ), fit_rows_first(histogram.swapaxes(0, 1))
    return (
        (gain, leaf_values)
        if gain >= transposed_gain
        else (transposed_gain, transposed_values.T)
    )


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain of splitting after each bin. The last entry is the gain with no split."""
    left_sums = histogram.cumsum(axis=-2)
    return _gain(left_sums) + _gain(left_sums[..., -1:, :] - left_sums)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + _L2_PENALTY)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
