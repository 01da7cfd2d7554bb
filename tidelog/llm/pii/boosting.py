"""Gradient-boosted trees on integer features, compiled to a SQL expression."""

from dataclasses import dataclass

import numpy as np

_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.2


@dataclass(frozen=True)
class Split:
    """A decision node that routes rows with `feature` <= `bound` to `low`. Leaves are floats."""

    feature: int
    bound: int
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit trees by Newton boosting so that their outputs sum to the log-odds of label 1."""
    trees, margin = [], np.zeros(len(labels))
    for _ in range(n_trees):
        prob = 1 / (1 + np.exp(-margin))
        trees.append(
            _grow_tree(features, labels - prob, prob * (1 - prob), depth, learning_rate)
        )
        margin += predict_margins(trees[-1:], features)
    return trees


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the sum of the tree outputs for each row of `features`."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        is_low = features[:, tree.feature] <= tree.bound
        return np.where(is_low, predict_tree(tree.low), predict_tree(tree.high))

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def margin_sql(trees: list[Tree], features: str) -> str:
    """Return the SQL equivalent of `predict_margins` over the array expression `features`."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree}D"
        is_low = f"{features}[{tree.feature}] <= {tree.bound}"
        return f"if({is_low}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    return " + ".join(map(tree_to_sql, trees))


def _grow_tree(
    features: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    grad_sum, hess_sum = gradient.sum(), hessian.sum()
    best_gain = grad_sum**2 / (hess_sum + _L2_REGULARIZATION) + _MIN_SPLIT_GAIN
    best_split = None
    for feature, column in enumerate(features.T if depth else []):
        values, bins = np.unique(column, return_inverse=True)
        low_grad, low_hess = (
            np.bincount(bins, stat).cumsum()[:-1] for stat in (gradient, hessian)
        )
        gains = low_grad**2 / (low_hess + _L2_REGULARIZATION)
        gains += (grad_sum - low_grad) ** 2 / (hess_sum - low_hess + _L2_REGULARIZATION)
        if gains.max(initial=0) > best_gain:
            i = gains.argmax()
            best_gain = gains[i]
            best_split = (feature, int(values[i] + values[i + 1]) // 2)
    if best_split is None:
        return round(
            float(learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION)), 4
        )
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(
            features[mask], gradient[mask], hessian[mask], depth - 1, learning_rate
        )
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *children)
