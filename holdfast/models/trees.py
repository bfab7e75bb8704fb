"""Binary decision trees stored in flat arrays, and the tree ensemble models built on them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Any, Literal

import numpy as np
from pyspark.sql import Column

from holdfast.functions.sql import literal
from holdfast.models.base import Model, sigmoid, to_feature_array
from holdfast.models.batches import matrix_udf

# Approximate number of (tree, row) pairs per traversal batch, sized to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 1 << 14
# Cost model: traversing one level for one row takes about as long as a vectorised split evaluation on
# _TESTED_PER_STEP rows, or as propagating the outcomes of _PASSED_PER_STEP rows through a node.
_TESTED_PER_STEP = 10
_PASSED_PER_STEP = 250
# Bit-parallel traversal stores each level offset in one byte, which limits its depth. Its batch size is approximate.
_SWEEP_DEPTH = 8
_SWEEP_BYTES = 1 << 19

_ARRAY_FIELDS = ("roots", "feature", "cut", "left", "value", "cover")

# Positional indexer for the data rows (second axis) of an (n_features, n_rows) matrix.
Rows = np.ndarray | slice
ALL_ROWS = slice(None)


def split_outcomes(values: np.ndarray) -> Callable[[int, float], np.ndarray]:
    """Return a function mapping (feature, threshold) to 1 for rows that go right, cached because splits repeat."""
    # Comparing an integer array with an integer is much faster than comparing it with a float.
    cast = math.floor if values.dtype.kind == "i" else float
    return lru_cache(maxsize=4096)(
        lambda feature, threshold: (values[feature] > cast(threshold)).view(np.uint8)
    )


@dataclass
class Trees:
    """The nodes of one or more trees, stored as parallel arrays.

    A row goes to node ``left`` if its ``feature`` is at most the threshold ``cut``, otherwise to node ``left + 1``.
    Leaves point to themselves and have an infinite threshold, so traversal needs no leaf check. ``cover`` is the
    total training weight at each node.
    """

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    depth: int

    @classmethod
    def seedlings(cls, count: int) -> Trees:
        """Create ``count`` trees, each with only a root node."""
        nodes = np.arange(count)
        return cls(
            nodes,
            np.zeros(count, np.intp),
            np.full(count, np.inf),
            nodes.copy(),
            *np.zeros((2, count)),
            0,
        )

    @classmethod
    def concatenate(cls, parts: Sequence[Trees]) -> Trees:
        """Concatenate the trees in ``parts``, preserving order."""
        parts = parts or [cls.seedlings(0)]
        offsets = np.cumsum([0] + [len(part.left) for part in parts])
        arrays = {
            name: np.concatenate([getattr(part, name) for part in parts])
            for name in _ARRAY_FIELDS
        }
        for name in ("roots", "left"):
            arrays[name] += np.repeat(
                offsets[:-1], [len(getattr(part, name)) for part in parts]
            )
        return cls(**arrays, depth=max(part.depth for part in parts))

    @property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of the leaf nodes."""
        return self.left == np.arange(len(self.left))

    def split(
        self,
        leaves: Sequence[int],
        features: Sequence[int],
        thresholds: Sequence[float],
    ) -> np.ndarray:
        """Grow one level by splitting each of ``leaves`` in place, and return the indices of the left children."""
        children = len(self.left) + np.arange(2 * len(leaves))
        if len(leaves):
            self.feature[leaves], self.cut[leaves], self.left[leaves] = (
                features,
                thresholds,
                children[::2],
            )
            self.feature = np.concatenate([self.feature, np.zeros_like(children)])
            self.cut = np.concatenate([self.cut, np.full(len(children), np.inf)])
            self.left = np.concatenate([self.left, children])
            self.value = np.concatenate([self.value, np.zeros(len(children))])
            self.cover = np.concatenate([self.cover, np.zeros(len(children))])
            self.depth += 1
        return children[::2]

    def fold_up(self, node_values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate ``node_values`` bottom-up in place, applying ``combine`` to each internal node's children."""
        parents = np.flatnonzero(~self.is_leaf)
        for _ in range(self.depth):
            node_values[parents] = combine(
                node_values[self.left[parents]], node_values[self.left[parents] + 1]
            )
        return node_values

    def walk(self, values: np.ndarray, rows: Rows = ALL_ROWS) -> Iterator[np.ndarray]:
        """Yield (n_trees, n_rows) leaf indices per batch of trees, for ``rows`` of an (n_features, n_rows) matrix."""
        values = np.ascontiguousarray(values)
        batch_size = max(1, _TRAVERSAL_BATCH_SIZE // max(values[:0, rows].shape[1], 1))
        batches = (
            self.roots[start : start + batch_size, None]
            for start in range(0, len(self.roots), batch_size)
        )
        children = (
            self.left[roots]
            + (values[self.feature[roots[:, 0]]][:, rows] > self.cut[roots])
            for roots in batches
        )
        return self._descend(children, values, rows, self.depth - 1)

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in each tree as an (n_trees, n_rows) array."""
        return np.concatenate(list(self.walk(values)))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values, accumulating in tree order so the result does not depend on batching."""
        return self.add_to(np.zeros(values.shape[1]), values)

    def add_to(
        self, base_scores: np.ndarray, values: np.ndarray, rows: Rows = ALL_ROWS
    ) -> np.ndarray:
        """Return ``base_scores`` plus the leaf values for each of ``rows``, accumulated in tree order."""
        total = base_scores[rows].astype(float)
        for leaf_values in self.look_up(self.value, values, rows):
            total += leaf_values
        return total

    def look_up(
        self, node_values: np.ndarray, values: np.ndarray, rows: Rows = ALL_ROWS
    ) -> Iterator[np.ndarray]:
        """For each tree, yield the ``node_values`` entries at the leaves reached by ``rows``."""
        n_selected = values[:0, rows].shape[1]
        levels = min(self.depth, _SWEEP_DEPTH)
        thresholds = np.unique(self.cut)
        bit_parallel_cost = (
            len(thresholds) / _TESTED_PER_STEP
            + (len(self.roots) << levels) / _PASSED_PER_STEP
        )
        if bit_parallel_cost * values.shape[1] >= len(self.roots) * levels * n_selected:
            return (
                leaf_values
                for leaves in self.walk(values, rows)
                for leaf_values in node_values[leaves]
            )
        values = np.ascontiguousarray(values)
        frontiers = self._sweep(values, thresholds, levels)
        if levels == self.depth:
            return (
                node_values[nodes].take(offsets[rows], mode="clip")
                for nodes, offsets in frontiers
            )
        start_nodes = (
            nodes.take(offsets[rows], mode="clip") for nodes, offsets in frontiers
        )
        return map(
            node_values.take,
            self._descend(start_nodes, values, rows, self.depth - levels),
        )

    def _descend(
        self,
        node_batches: Iterable[np.ndarray],
        values: np.ndarray,
        rows: Rows,
        levels: int,
    ) -> Iterator:
        """Traverse ``levels`` more levels from each batch of start nodes, which has one column per selected row."""
        flat_values = values.ravel()
        row_indices = np.arange(values.shape[1])[rows]
        feature_offsets = self.feature * values.shape[1]
        for node in node_batches:
            for _ in range(levels):
                node = self.left[node] + (
                    flat_values[feature_offsets[node] + row_indices] > self.cut[node]
                )
            yield node

    def _sweep(
        self, values: np.ndarray, thresholds: np.ndarray, levels: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each tree, yield the nodes at depth ``levels`` and each row's offset into those nodes.

        The bits of an offset encode the row's left/right decisions. Traversal is bit-parallel: earlier decisions
        select the split for the next level, processing 64 rows per machine word.
        """
        split_ids, outcomes = self._outcomes(values, thresholds)
        batch_size = max(1, _SWEEP_BYTES // (outcomes[0].nbytes << max(levels, 4)))
        for start in range(0, len(self.roots), batch_size):
            nodes = self.roots[None, start : start + batch_size]
            decisions = []
            offsets = 0
            for level in range(levels):
                decision = outcomes[split_ids[nodes]]
                for ancestor_decision in reversed(decisions):
                    left_decision = decision[: len(decision) // 2]
                    decision = decision[len(decision) // 2 :]
                    decision ^= left_decision
                    decision &= ancestor_decision
                    decision ^= left_decision
                decisions.append(decision)
                offsets |= (
                    np.unpackbits(decision.view(np.uint8)).view(np.uint64) << level
                )
                left = self.left[nodes]
                nodes = np.concatenate([left, left + (left != nodes)])
            yield from zip(
                nodes.T,
                offsets.view(np.uint8).reshape(nodes.shape[1], -1)[
                    :, : values.shape[1]
                ],
            )

    def _outcomes(
        self, values: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's index into the distinct splits, and a bitmap per split of the rows that go right."""
        split_keys = thresholds.searchsorted(self.cut) * len(values) + self.feature
        is_used = np.bincount(split_keys) > 0
        threshold_indices, features = np.divmod(np.flatnonzero(is_used), len(values))
        if values.dtype == np.int8 and thresholds[0] >= 0:
            # Comparing bin indices with thresholds of the same dtype is much faster than comparing with floats.
            thresholds = np.fmin(thresholds, 127).astype(np.int8)
        outcomes = np.zeros(
            (len(features), 8 * math.ceil(values.shape[1] / 64)), np.uint8
        )
        batch_size = max(1, _SWEEP_BYTES // values[0].nbytes)
        for start in range(0, len(features), batch_size):
            batch = slice(start, start + batch_size)
            bits = np.packbits(
                values[features[batch]] > thresholds[threshold_indices[batch], None],
                axis=1,
            )
            outcomes[batch, : bits.shape[1]] = bits
        return (is_used.cumsum() - 1)[split_keys], outcomes.view(np.uint64)


@dataclass(frozen=True)
class TreeModel(Model):
    """``boosting`` adds the leaf values to an intercept to get log-odds; ``forest`` averages leaf probabilities."""

    kind: Literal["boosting", "forest"]
    trees: Trees
    intercept: float = 0.0

    @property
    def divisor(self) -> int:
        """The divisor for the sum of leaf values: the number of trees for a forest, 1 for boosting."""
        return len(self.trees.roots) if self.kind == "forest" else 1

    def raw_output(self, values: np.ndarray) -> np.ndarray:
        """Compute the raw additive output: log-odds for boosting, probability for a forest."""
        return self.intercept + self.trees.total(values) / self.divisor

    def output(self, features: Sequence[str]) -> Column:
        """Return the raw additive output as a column."""
        return matrix_udf(self.raw_output, "double")(to_feature_array(features))

    def predict(self, values: np.ndarray) -> np.ndarray:
        output = self.raw_output(values)
        return output if self.kind == "forest" else sigmoid(output)

    def to_document(self) -> dict[str, Any]:
        nodes = {name: getattr(self.trees, name).tolist() for name in _ARRAY_FIELDS}
        nodes["cut"] = np.where(self.trees.is_leaf, 0.0, self.trees.cut).tolist()
        return {
            "kind": self.kind,
            "intercept": self.intercept,
            "depth": self.trees.depth,
            **nodes,
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> TreeModel:
        """Deserialise the output of ``to_document``."""
        template = Trees.seedlings(0)
        trees = Trees(
            *(
                np.array(document[name], getattr(template, name).dtype)
                for name in _ARRAY_FIELDS
            ),
            document["depth"],
        )
        trees.cut[trees.is_leaf] = np.inf
        return cls(document["kind"], trees, document["intercept"])


def leaf_expression(
    trees: Trees, features: Sequence[str], node: int = 0, path: str = ""
) -> str:
    """Compile a shallow tree to SQL that returns a struct of the row's L/R decision ``path`` and leaf ``value``."""
    left = int(trees.left[node])
    if left == node:
        return f"struct({literal(path)} AS path, {literal(trees.value[node])} AS value)"
    left_expr = leaf_expression(trees, features, left, path + "L")
    right_expr = leaf_expression(trees, features, left + 1, path + "R")
    return f"IF({features[trees.feature[node]]} <= {literal(trees.cut[node])}, {left_expr}, {right_expr})"
