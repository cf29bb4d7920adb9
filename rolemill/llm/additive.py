"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Features are binned. Shallow trees are boosted on one feature at a time, round-robin, and each tree
is added to that feature's lookup table. The same is then done for the feature pairs that best
explain the residuals. The log-odds of a row are the sum of one entry from each table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from rolemill.llm.labels import prior_log_odds, sigmoid

_BINS = 64
_PAIR_BINS = 16
_TREE_DEPTH = 2
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of per-bin log-odds contributions for one feature or feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: Sequence[Term]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row of features."""
        baseline = np.full(len(rows), self.intercept)
        return sum((term.table.take(term.cells(rows)) for term in self.terms), baseline)


def fit_additive(
    rows: np.ndarray,
    labels: np.ndarray,
    num_rounds: int,
    num_pairs: int,
    learning_rate: float,
) -> AdditiveModel:
    """Fit main effects and the top `num_pairs` interactions, or just a prior for a single class."""
    num_positives = int(labels.sum())
    intercept = prior_log_odds(num_positives, len(labels) - num_positives)
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, [])

    def init_terms(features_per_term: int, num_bins: int) -> list[Term]:
        edges = [_bin_edges(column, num_bins) for column in rows.T]
        return [
            Term(
                features,
                term_edges,
                np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
            )
            for features, term_edges in (
                zip(*group)
                for group in combinations(enumerate(edges), features_per_term)
            )
        ]

    def boost(
        terms: Sequence[Term], fit_tree: Callable[..., np.ndarray], log_odds: np.ndarray
    ) -> None:
        cells_by_term = [term.cells(rows) for term in terms]
        for _ in range(num_rounds):
            for term, cells in zip(terms, cells_by_term):
                step = learning_rate * fit_tree(
                    *_sum_gradients_and_hessians(term, cells, labels, sigmoid(log_odds))
                )
                term.table[...] += step
                log_odds += step.take(cells)

    log_odds = np.full(len(labels), intercept)
    main_effects = init_terms(1, _BINS)
    boost(main_effects, _fit_tree, log_odds)
    probs = sigmoid(log_odds)

    def score_interaction(term: Term) -> float:
        return sum(
            _half_gains(
                *_sum_gradients_and_hessians(term, term.cells(rows), labels, probs)
            )
        ).max()

    interactions = sorted(
        init_terms(2, _PAIR_BINS), key=score_interaction, reverse=True
    )[:num_pairs]
    boost(interactions, _fit_pair_tree, log_odds)
    return AdditiveModel(intercept, main_effects + interactions)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    widest_gaps = np.argsort(np.diff(distinct), kind="stable")[-(num_bins // 8) :]
    split_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    split_indices = split_indices[split_indices < len(distinct) - 1]
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _sum_gradients_and_hessians(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the log-likelihood gradient (`slope`) and negative Hessian (`curvature`) per cell."""
    slope, curvature = (
        np.bincount(cells, values, term.table.size).reshape(term.table.shape)
        for values in (labels - probs, probs * (1 - probs))
    )
    return slope, curvature


def _fit_tree(
    slope: np.ndarray, curvature: np.ndarray, depth: int = _TREE_DEPTH
) -> np.ndarray:
    """Fit a tree on one feature using greedy splits and return the Newton step for each bin."""
    left_slope = slope.cumsum()
    left_curvature = curvature.cumsum()
    right_sums = left_slope[-1] - left_slope, left_curvature[-1] - left_curvature
    split_index = (_gain(left_slope, left_curvature) + _gain(*right_sums)).argmax() + 1
    if not depth or split_index == len(slope):
        return np.full(
            len(slope), left_slope[-1] / (left_curvature[-1] + _LEAF_PENALTY)
        )
    children = zip(np.split(slope, [split_index]), np.split(curvature, [split_index]))
    return np.concatenate([_fit_tree(*child, depth - 1) for child in children])


def _fit_pair_tree(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Return Newton steps from the best tree that splits on one feature, then on the other."""

    def fit_rows_first(slope: np.ndarray, curvature: np.ndarray) -> tuple:
        upper, lower = _half_gains(slope, curvature)
        gains = upper.max(axis=1) + lower.max(axis=1)
        steps = np.empty(slope.shape)
        for side in (slice(gains.argmax() + 1), slice(gains.argmax() + 1, None)):
            steps[side] = _fit_tree(
                slope[side].sum(axis=0), curvature[side].sum(axis=0), depth=1
            )
        return gains.max(), steps

    gain, steps = fit_rows_first(slope, curvature)
    transposed_gain, transposed_steps = fit_rows_first(slope.T, curvature.T)
    return steps if gain >= transposed_gain else transposed_steps.T


def _half_gains(
    slope: np.ndarray, curvature: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the upper-half and lower-half gains for each quadrant split of a pair's table."""

    def sum_quadrants(values: np.ndarray) -> list[np.ndarray]:
        top_left = values.cumsum(0).cumsum(1)
        top, left = top_left[:, -1:], top_left[-1:, :]
        return [
            top_left,
            top - top_left,
            left - top_left,
            top_left[-1, -1] - top - left + top_left,
        ]

    gains = list(map(_gain, sum_quadrants(slope), sum_quadrants(curvature)))
    return gains[0] + gains[1], gains[2] + gains[3]


def _gain(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return slope**2 / (curvature + _LEAF_PENALTY)
