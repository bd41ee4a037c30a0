"""Gradient-boosted trees trained on a bounded-size matrix of integer features and compiled to a SQL expression."""

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-3


@dataclass(frozen=True)
class Tree:
    """A decision tree node: a leaf with a ``value``, or a split on whether ``feature`` is at most ``limit``."""

    value: float = 0.0
    feature: int | None = None
    limit: int = 0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(features), self.value)
        return np.where(
            features[:, self.feature] <= self.limit,
            self.low.predict(features),
            self.high.predict(features),
        )

    def sql(self, features_expr: str) -> str:
        if self.feature is None:
            return f"{self.value:.6f}D"
        return f"IF({features_expr}[{self.feature}] <= {self.limit}, {self.low.sql(features_expr)}, {self.high.sql(features_expr)})"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 48,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit trees whose outputs sum to the predicted log-odds. Each tree takes a Newton step on the logistic loss."""
    ensemble, margins = [], np.zeros(len(labels))
    for _ in range(trees):
        probs = sigmoid(margins)
        ensemble.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), depth, learning_rate
            )
        )
        margins += ensemble[-1].predict(features)
    return ensemble


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_split = (
        residual_sum**2 / (hessian_sum + _L2_PENALTY) + _MIN_SPLIT_GAIN,
        None,
        0,
    )
    for feature, values in enumerate(features.T if depth and len(features) else ()):
        left_residual = np.bincount(values, residuals).cumsum()
        left_hessian = np.bincount(values, hessians).cumsum()
        gains = left_residual**2 / (left_hessian + _L2_PENALTY) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian + _L2_PENALTY)
        if gains.max() > best_split[0]:
            best_split = gains.max(), feature, int(gains.argmax())
    _, feature, threshold = best_split
    if feature is None:
        return Tree(learning_rate * residual_sum / (hessian_sum + _L2_PENALTY))
    masks = (features[:, feature] <= threshold, features[:, feature] > threshold)
    left, right = (
        _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in masks
    )
    return Tree(feature=feature, limit=threshold, low=left, high=right)


def platt_scale(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out margins into probabilities (Platt, 1999)."""
    num_positives = labels.sum()
    num_negatives = len(labels) - labels.sum()
    smoothed_labels = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (smoothed_labels - probs)
        )
    return float(coefficients[0]), float(coefficients[1])
