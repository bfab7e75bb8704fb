"""Gradient-boosted trees and probability calibration for a bounded sample of candidates with small integer features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from holdfast.models.base import sigmoid

_L2 = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees in heap order: a row moves from node ``n`` to ``2n + 1`` if its feature exceeds the threshold."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, rounds: int, depth: int, rate: float
    ) -> BoostedTrees:
        """Fit by Newton boosting on the log loss, growing each tree level by level from histograms."""
        features, thresholds = np.zeros((2, rounds, 1 << depth), np.int64)
        leaves = np.zeros((rounds, 1 << depth))
        margins = np.zeros(len(rows))
        num_bins = int(rows.max(initial=0)) + 1
        row_indices = np.arange(len(rows))
        columns = np.ascontiguousarray(rows.T)
        for tree in range(rounds):
            probs = sigmoid(margins)
            residuals, hessians, nodes = (
                labels - probs,
                probs * (1 - probs),
                np.ones(len(rows), np.int64),
            )
            for width in (1 << level for level in range(depth)):
                bin_offsets = (nodes - width) * num_bins
                gains = np.hstack(
                    [
                        _compute_split_gains(
                            bin_offsets + column, residuals, hessians, width, num_bins
                        )
                        for column in columns
                    ]
                )
                best_splits = gains.argmax(axis=1)
                (
                    features[tree, width : 2 * width],
                    thresholds[tree, width : 2 * width],
                ) = np.divmod(best_splits, num_bins)
                nodes = 2 * nodes + (
                    rows[row_indices, features[tree, nodes]] > thresholds[tree, nodes]
                )
            nodes -= 1 << depth
            residual_sum, hessian_sum = (
                np.bincount(nodes, weights, 1 << depth)
                for weights in (residuals, hessians)
            )
            leaves[tree] = rate * residual_sum / (hessian_sum + _L2)
            margins += leaves[tree, nodes]
        return cls(features, thresholds, leaves)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds of each row."""
        margins = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            nodes = np.ones(len(rows), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    rows[row_indices, features[nodes]] > thresholds[nodes]
                )
            margins += leaves[nodes - len(leaves)]
        return margins


def _compute_split_gains(
    bin_indices: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    num_nodes: int,
    num_bins: int,
) -> np.ndarray:
    """Compute the gain from splitting each node after each bin of one feature."""
    histograms = (
        np.bincount(bin_indices, weights, num_nodes * num_bins)
        for weights in (residuals, hessians)
    )
    cum_residual, cum_hessian = (
        histogram.reshape(num_nodes, num_bins).cumsum(axis=1)
        for histogram in histograms
    )
    return cum_residual**2 / (cum_hessian + _L2) + (
        cum_residual[:, -1:] - cum_residual
    ) ** 2 / (cum_hessian[:, -1:] - cum_hessian + _L2)


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log-odds (Platt 1999). Expects held-out rows."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    identity_coefs = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _L2 * np.eye(2)
        coefs += np.linalg.solve(
            hessian, inputs.T @ (labels - probs) - _L2 * (coefs - identity_coefs)
        )
    return float(coefs[0]), float(coefs[1])


def find_threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``precision``, or infinity if none does."""
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probs >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return float(threshold)
    return np.inf
