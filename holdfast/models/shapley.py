"""Exact Shapley values for tree models, with absent features marginalised by cover (Lundberg et al. 2020).

A tree's output is a sum over leaves, each weighted by a product with one factor per feature. For a feature in the
coalition, the factor is 1 if the row follows the leaf's path and 0 otherwise. For an absent feature, it is the
fraction of cover that follows the path. The Shapley value of factor i in this product is

    (on_path_i - frac_i) * integral over t from 0 to 1 of the product, j != i, of (t * on_path_j + (1 - t) * frac_j)

and Gauss-Legendre quadrature integrates this polynomial exactly. The result depends on the row only through the
split outcomes along the path. Adjacent leaves share most splits, so they are grouped into one lookup table indexed
by the combination of outcomes. Each row then costs one lookup per leaf group and feature.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from holdfast.models.base import to_feature_array
from holdfast.models.batches import matrix_udf
from holdfast.models.trees import TreeModel, Trees, split_outcomes

# The split limit per leaf group caps each cached lookup table at 16 kB. The table limit applies per task.
_TESTS_PER_BRANCH = 8
_MAX_CACHED_TABLES = 4096


class _PathStep(NamedTuple):
    """One step of a decision path: the (feature, threshold) split, the direction taken and its fraction of cover."""

    test: tuple[int, float]
    goes_right: int
    share: float


_Leaf = tuple[float, tuple[_PathStep, ...]]


class TreeExplainer:
    """Explains the raw output of a tree model: log-odds for boosting, probability for a forest."""

    def __init__(self, model: TreeModel) -> None:
        self._branches = [
            _LeafGroup(leaves, model.divisor)
            for leaves in _group_adjacent_leaves(_leaves(model.trees))
        ]
        self.base_value = model.intercept + sum(
            group.expected_value for group in self._branches
        )

    def attributions(self, features: Sequence[str]) -> Column:
        """Return an array column of attributions, given one SQL expression per feature."""
        return matrix_udf(self.attribute, "array<double>")(to_feature_array(features))

    def attribute(self, values: np.ndarray) -> np.ndarray:
        """Compute attributions for an (n_features, n_rows) matrix. The result has the same shape."""
        result = np.zeros(values.shape)
        evaluate_split = split_outcomes(values)
        for group_idx, group in enumerate(self._branches):
            codes = np.zeros(values.shape[1], group.masks.dtype)
            for split in reversed(group.tests):
                codes += codes
                codes += evaluate_split(*split)
            if group_idx < _MAX_CACHED_TABLES and len(group.tests) <= _TESTS_PER_BRANCH:
                table = group.full_table
                indices = codes.astype(np.intp)
            else:
                unique_codes, indices = np.unique(codes, return_inverse=True)
                table = group.table(unique_codes)
            for feature, attribution_by_code in zip(group.features, table):
                result[feature] += attribution_by_code[indices]
        return result


class _LeafGroup:
    """Adjacent leaves sharing a lookup table. A row's code has one bit per split, set if the row goes right."""

    def __init__(self, leaves: Sequence[_Leaf], divisor: int) -> None:
        self.tests = list(
            dict.fromkeys(step.test for _, path in leaves for step in path)
        )
        self.features = list(dict.fromkeys(feature for feature, _ in self.tests))
        self.values = np.array([value for value, _ in leaves]) / divisor
        split_lookup = {
            split: (self.features.index(split[0]), 1 << bit)
            for bit, split in enumerate(self.tests)
        }
        fractions, left_masks, right_masks = (
            [[fill] * len(self.features) for _ in leaves] for fill in (1.0, 0, 0)
        )
        for leaf_idx, (_, path) in enumerate(leaves):
            for split, goes_right, fraction in path:
                feature_idx, bit = split_lookup[split]
                fractions[leaf_idx][feature_idx] *= fraction
                (right_masks if goes_right else left_masks)[leaf_idx][
                    feature_idx
                ] |= bit
        self.shares = np.array(fractions)
        self.masks = np.array(
            [left_masks, right_masks], np.min_scalar_type((1 << len(self.tests)) - 1)
        )
        self.expected_value = float(self.values @ self.shares.prod(axis=1))

    @cached_property
    def full_table(self) -> np.ndarray:
        return self.table(np.arange(1 << len(self.tests), dtype=self.masks.dtype))

    def table(self, codes: np.ndarray) -> np.ndarray:
        """Build an (n_features, n_codes) lookup table of attributions, summed over the group's leaves."""
        left_masks, right_masks = self.masks[..., None]
        on_path = (codes & left_masks == 0) & (codes & right_masks == right_masks)
        fractions = self.shares[..., None]
        delta, integral = on_path - fractions, 0.0
        for t, weight in _quadrature(len(self.features)):
            factors = fractions + t * delta
            integral = integral + weight * factors.prod(axis=1, keepdims=True) / factors
        return sum(self.values[:, None, None] * delta * integral)


@cache
def _quadrature(factors: int) -> list[tuple[float, float]]:
    """Return Gauss-Legendre points and weights on [0, 1], exact for a product of ``factors - 1`` linear terms."""
    points, weights = np.polynomial.legendre.leggauss(max(1, (factors + 1) // 2))
    return list(zip((points + 1) / 2, weights / 2))


def _leaves(trees: Trees) -> Iterator[_Leaf]:
    """Yield each leaf's value and decision path in depth-first order."""
    splits = list(zip(trees.feature.tolist(), trees.cut.tolist()))
    left = trees.left.tolist()
    value = trees.value.tolist()
    cover = trees.cover.tolist()
    stack = [(root, ()) for root in trees.roots.tolist()]
    while stack:
        node, path = stack.pop()
        if left[node] == node:
            yield value[node], path
            continue
        for goes_right in (0, 1):
            child = left[node] + goes_right
            stack.append(
                (
                    child,
                    (
                        *path,
                        _PathStep(splits[node], goes_right, cover[child] / cover[node]),
                    ),
                )
            )


def _group_adjacent_leaves(leaves: Iterator[_Leaf]) -> Iterator[list[_Leaf]]:
    """Group consecutive leaves, starting a new group when a leaf would add distinct splits beyond the limit."""
    group, group_splits = [], set()
    for leaf in leaves:
        leaf_splits = {step.test for step in leaf[1]}
        if group and len(group_splits | leaf_splits) > max(
            _TESTS_PER_BRANCH, len(group_splits)
        ):
            yield group
            group, group_splits = [], set()
        group.append(leaf)
        group_splits |= leaf_splits
    if group:
        yield group
