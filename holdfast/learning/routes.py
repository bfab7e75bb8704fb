"""Bitmap-based traversal of many shallow trees over one block of binned features.

Trees on binned features can only split at bin boundaries, so all trees of all models share a small set of splits.
Each split is evaluated once per block into a bitmap with one bit per cell, so a tree routes 64 cells per machine word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

from holdfast.models.trees import ALL_ROWS, Rows, Trees

# A cell's path is encoded in one byte, one bit per level. Deeper trees fall back to ``Trees.look_up``.
_MAX_DEPTH = 8
_DIGITS = np.arange(_MAX_DEPTH, dtype=np.uint64)[:, None]
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.intp
)
# Sentinel split id for leaves: its bitmap is all zeros, so no cell goes right.
_NO_CUT = -1


class SplitBitmaps:
    """Lazily computed bitmaps of the cells that go right at each split, defined by a feature and a bin."""

    def __init__(
        self, values: np.ndarray, features: np.ndarray, bins: np.ndarray
    ) -> None:
        self.values = values
        self._feature = features
        self._bin = bins.astype(values.dtype)
        self._right = np.zeros(
            (len(bins) + 1, math.ceil(values.shape[1] / 64)), np.uint64
        )
        self._untested = set(range(len(bins)))

    def test(self, split_ids: set[int]) -> None:
        """Compute the bitmaps of the given splits, skipping those already evaluated."""
        for split_id in self._untested & split_ids:
            bitmap = np.packbits(
                self.values[self._feature[split_id]] > self._bin[split_id]
            )
            self._right[split_id].view(np.uint8)[: len(bitmap)] = bitmap
            self._untested.remove(split_id)

    def by_side(self, split_id: int, side_values: np.ndarray) -> np.ndarray:
        """Select ``side_values[0]`` for cells going left and ``side_values[1]`` for the rest, eight cells at a time."""
        byte_lookup = side_values.take(_BITS_OF_BYTE, mode="clip")
        return byte_lookup.take(
            self._right[split_id].view(np.uint8), axis=0, mode="clip"
        ).ravel()[: self.values.shape[1]]

    def turns(self, levels: Sequence[np.ndarray]) -> np.ndarray:
        """Encode each cell's path as bits, least significant first, given each level's already evaluated splits."""
        node_masks = np.empty((1 << len(levels), self._right.shape[1]), np.uint64)
        right_masks = np.empty_like(node_masks[: len(levels)])
        node_masks[0] = ~self._right[_NO_CUT]
        for split_ids, right_mask in zip(levels, right_masks):
            left = node_masks[: len(split_ids)]
            right = node_masks[len(split_ids) : 2 * len(split_ids)]
            self._right.take(split_ids, axis=0, out=right, mode="wrap")
            right &= left
            np.bitwise_or.reduce(right, out=right_mask)
            if 2 * len(split_ids) < len(node_masks):
                left ^= right
        path_bits = np.unpackbits(right_masks.view(np.uint8), axis=1).view(np.uint64)
        path_bits[1:] <<= _DIGITS[1 : len(levels)]
        return np.bitwise_or.reduce(path_bits).view(np.uint8)[: self.values.shape[1]]


class TreeRouter:
    """A precomputed tree layout, reusable across blocks. ``split_offsets`` holds each feature's first split id."""

    def __init__(self, trees: Trees, split_offsets: np.ndarray) -> None:
        self._trees = trees
        self._levels = []
        self._leaves = trees.roots[:, None]
        split_ids = np.where(
            trees.is_leaf, _NO_CUT, split_offsets[trees.feature] + trees.cut
        ).astype(np.intp)
        self._cuts = set(split_ids.tolist())
        for _ in range(min(trees.depth, _MAX_DEPTH)):
            self._levels.append(split_ids[self._leaves])
            left = trees.left[self._leaves]
            self._leaves = np.concatenate([left, left + (left != self._leaves)], axis=1)

    def look_up(
        self, node_values: np.ndarray, bitmaps: SplitBitmaps, cells: Rows = ALL_ROWS
    ) -> Iterator[np.ndarray]:
        """Yield, for each tree, the ``node_values`` entry of the leaf that each of ``cells`` reaches."""
        if self._trees.depth > _MAX_DEPTH:
            yield from self._trees.look_up(node_values, bitmaps.values, cells)
            return
        bitmaps.test(self._cuts)
        for leaf_values, *levels in zip(node_values[self._leaves], *self._levels):
            if len(levels) == 1:
                yield take_unchecked(
                    bitmaps.by_side(levels[0].item(), leaf_values), cells
                )
            else:
                yield leaf_values.take(
                    take_unchecked(bitmaps.turns(levels), cells), mode="clip"
                )

    def add_to(
        self, base_scores: np.ndarray, bitmaps: SplitBitmaps, cells: Rows = ALL_ROWS
    ) -> np.ndarray:
        """Return the base score of each of ``cells`` plus its leaf values, added in tree order."""
        # For stumps, evaluating every cell is cheaper than selecting a subset for each tree.
        pre_filter, post_filter = (
            (ALL_ROWS, cells) if self._trees.depth == 1 else (cells, ALL_ROWS)
        )
        scores = take_unchecked(base_scores, pre_filter).astype(float)
        for leaf_values in self.look_up(self._trees.value, bitmaps, pre_filter):
            scores += leaf_values
        return take_unchecked(scores, post_filter)


def take_unchecked(cell_values: np.ndarray, cells: Rows) -> np.ndarray:
    """Select the values of ``cells`` without the overhead of bounds checking."""
    return (
        cell_values[cells]
        if isinstance(cells, slice)
        else cell_values.take(cells, mode="clip")
    )
