"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np


def roc_auc(labels, scores) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def average_precision(labels, scores) -> float:
    """Return the mean precision, using each positive sample's score as a threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def nearest_neighbours(ids, points, k) -> list[tuple[int, int, int, float]]:
    """Return ``(id, rank, neighbour, distance)`` rows from an exhaustive k-nearest-neighbour search."""
    rows = []
    for query_id, point in zip(ids, points):
        distances = np.linalg.norm(points - point, axis=1)
        nearest = [
            idx
            for idx in np.lexsort((ids, distances.round(9)))[: k + 1]
            if ids[idx] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[idx], distances[idx])
            for rank, idx in enumerate(nearest, start=1)
        ]
    return sorted(rows)


def digamma(n):
    """Evaluate the digamma function for positive integers."""
    harmonic = np.concatenate([[0.0], np.cumsum(1 / np.arange(1, np.max(n) + 1))])
    return harmonic[np.asarray(n) - 1] - np.euler_gamma


def noisy_mutual_info(values, labels, k, rng) -> float:
    """Return the k-NN mutual information estimate for one sample of tie-breaking noise, without clipping at 0."""
    noisy = values + 1e-9 * rng.standard_normal(len(values))
    distances = np.abs(noisy[:, None] - noisy)
    same_class = labels[:, None] == labels
    radius = np.partition(np.where(same_class, distances, np.inf), k, axis=1)[:, k]
    n_within_radius = (distances < radius[:, None]).sum(axis=1)
    return (
        digamma(len(values))
        + digamma(k)
        - digamma(same_class.sum(axis=1)).mean()
        - digamma(n_within_radius).mean()
    )


def shapley_values(trees, row) -> tuple[float, np.ndarray]:
    """Return the base value and Shapley values of the summed tree outputs by enumerating all feature subsets."""

    def expected_value(node, coalition):
        left = trees.left[node]
        if left == node:
            return trees.value[node]
        if trees.feature[node] in coalition:
            return expected_value(
                left + (row[trees.feature[node]] > trees.cut[node]), coalition
            )
        return (
            sum(
                trees.cover[child] * expected_value(child, coalition)
                for child in (left, left + 1)
            )
            / trees.cover[node]
        )

    n_features = len(row)
    subsets = [
        frozenset(subset)
        for size in range(n_features + 1)
        for subset in combinations(range(n_features), size)
    ]
    payoffs = {
        coalition: sum(expected_value(root, coalition) for root in trees.roots)
        for coalition in subsets
    }
    values = np.zeros(n_features)
    for coalition in subsets:
        for feature in set(range(n_features)) - coalition:
            values[feature] += (payoffs[coalition | {feature}] - payoffs[coalition]) / (
                n_features * math.comb(n_features - 1, len(coalition))
            )
    return payoffs[frozenset()], values


def greedy_tree(
    points,
    statistics,
    depth,
    quality,
    leaf_value,
    allowed=lambda sums: True,
    min_gain=1e-12,
):
    """Return each row's leaf value in a tree grown by exhaustive search for the split with the highest ``quality`` gain."""
    parent_sums = statistics.sum(axis=0)
    best_mask, best_gain = None, min_gain
    for column in points.T if depth else ():
        for threshold in np.unique(column)[:-1]:
            child_sums = statistics[column <= threshold].sum(axis=0), statistics[
                column > threshold
            ].sum(axis=0)
            gain = sum(map(quality, child_sums)) - quality(parent_sums)
            if gain > best_gain and all(map(allowed, child_sums)):
                best_mask = column <= threshold
                best_gain = gain + 1e-10
    values = np.full(len(points), leaf_value(parent_sums))
    for mask in () if best_mask is None else (best_mask, ~best_mask):
        values[mask] = greedy_tree(
            points[mask],
            statistics[mask],
            depth - 1,
            quality,
            leaf_value,
            allowed,
            min_gain,
        )
    return values
