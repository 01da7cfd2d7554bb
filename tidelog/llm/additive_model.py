"""A generalised additive model with pairwise interactions for binary (0/1) classification.

See Lou et al., Accurate Intelligible Models with Pairwise Interactions (2013). Cyclic boosting
fits a shallow tree over each term's bins and adds it to that term's lookup table. The trees are
then discarded: a score is the sum of one table entry per term.
"""

import itertools
from dataclasses import dataclass

import numpy as np

# Column indices of the features in a term.
Term = tuple[int, ...]

_BINS = 256
_BINS_PER_PAIR_BIN = 8
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """Per-feature bin edges and a log-odds lookup table for each feature and selected pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of `features`."""
        bins = _bin_features(features, self.edges)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table.ravel()[_cell_indices(bins, term)]
        return _sigmoid(logits)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    cycles: int = 60,
    pairs: int = 6,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Boost the main effects, then the top `pairs` interactions ranked by gain on the residuals.

    With no training rows, the model predicts 0.5. With a single class, it always favours that class.
    """
    edges = [_quantile_bin_edges(column) for column in features.T]
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    bins = _bin_features(features, edges)
    logits = np.full(len(labels), intercept)

    def build_histogram(term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the gradient and negative Hessian of the log-likelihood in each cell of a term."""
        probs, shape = _sigmoid(logits), _term_shape(term)
        stats = labels - probs, probs * (1 - probs)
        return np.stack(
            [np.bincount(cells, stat, np.prod(shape)).reshape(shape) for stat in stats]
        )

    def boost(terms: list[Term]) -> dict[Term, np.ndarray]:
        cells = {term: _cell_indices(bins, term) for term in terms}
        tables = {term: np.zeros(_term_shape(term)) for term in terms}
        for term in terms * cycles:
            fit_tree = _fit_univariate_tree if len(term) == 1 else _fit_pairwise_tree
            step = learning_rate * fit_tree(build_histogram(term, cells[term]))
            tables[term] += step
            logits[:] += step.ravel()[cells[term]]
        return tables

    columns = range(features.shape[1])
    main_effects = boost([(column,) for column in columns])
    pair_gains = {
        pair: _gain(_quadrant_sums(build_histogram(pair, _cell_indices(bins, pair))))
        .sum(axis=0)
        .max()
        for pair in itertools.combinations(columns, 2)
    }
    top_pairs = sorted(pair_gains, key=pair_gains.get, reverse=True)[:pairs]
    return AdditiveModel(intercept, edges, main_effects | boost(top_pairs))


def _fit_univariate_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a tree with up to three leaves on one feature and return the Newton step per bin."""
    prefix_sums = np.pad(sums.cumsum(axis=1), ((0, 0), (1, 0)))
    splits = [0, _BINS]
    for _ in range(2):
        gains = np.zeros(_BINS + 1)
        for low, high in itertools.pairwise(splits):
            left = prefix_sums[:, low:high] - prefix_sums[:, [low]]
            total = prefix_sums[:, [high]] - prefix_sums[:, [low]]
            gains[low:high] = _gain(left) + _gain(total - left) - _gain(total)
        splits = sorted({*splits, int(gains.argmax())})
    return np.repeat(_newton_step(np.diff(prefix_sums[:, splits])), np.diff(splits))


def _fit_pairwise_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a tree with one split on each of two features and return the Newton step per cell."""
    quadrants = _quadrant_sums(sums)
    gains = _gain(quadrants).sum(axis=0)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    return _newton_step(quadrants[:, :, row, column])[
        2 * (rows > row) + (columns > column)
    ]


def _quadrant_sums(sums: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums for a split after each row and column."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )


def _newton_step(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_REGULARIZATION)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _newton_step(sums)


def _quantile_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile bin edges, each shifted halfway to the next distinct value."""
    distinct = np.unique(values)
    if len(distinct) <= _BINS:
        lower_indices = np.arange(len(distinct) - 1)
    else:
        quantiles = np.quantile(values, np.arange(1, _BINS) / _BINS, method="lower")
        lower_indices = np.unique(
            np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
        )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(edges, features.T)
    ]


def _term_shape(term: Term) -> tuple[int, ...]:
    return (_BINS,) if len(term) == 1 else (_BINS // _BINS_PER_PAIR_BIN,) * 2


def _cell_indices(bins: list[np.ndarray], term: Term) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    return np.ravel_multi_index(
        [bins[i] // _BINS_PER_PAIR_BIN for i in term], _term_shape(term)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
