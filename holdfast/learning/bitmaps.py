"""Bit-sliced index over a block, used to filter or count 64 cells per machine word (O'Neil and Quass 1997).

A set of cells (deduplicated rows) is a bitmap stored as an array of words. Each feature has one bitmap, or slice,
per bit of a value's rank among its distinct values in the block, so a binary feature needs only one slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from holdfast.learning.blocks import Block
from holdfast.models.trees import Trees

# Process bitmaps in tiles of about this many words so that the working set fits in the CPU cache.
_TILE_WORDS = 1 << 15
# The last two slices are all-zeros and all-ones sentinels, not feature slices.
_NO_CELLS, _ALL_CELLS = -2, -1


class Bitmaps:
    """Bit-sliced index for a block of finite values.

    Each cell gets one bitmap position per set bit in its row count. Positions are grouped by label and count bit,
    so all positions in a word share the same class and row weight.
    """

    def __init__(self, block: Block) -> None:
        segments, weights = [], []
        for label in (0, 1):
            for bit in range(int(block.count.max()).bit_length()):
                cell_indices = np.flatnonzero(
                    (block.label == label) & (block.count >> bit & 1 == 1)
                )
                segments.append(
                    np.append(
                        cell_indices, np.full(-len(cell_indices) % 64, len(block.label))
                    )
                )
                weights += [np.eye(2)[label] * 2**bit] * (len(segments[-1]) // 64)
        self._cells = np.concatenate(segments).astype(
            np.min_scalar_type(len(block.label))
        )
        self._weights = np.array(weights)

        distinct_values = [np.unique(column) for column in block.values]
        cardinalities = np.array([len(values) for values in distinct_values])
        self._widths = np.array(
            [max(1, (len(values) - 1).bit_length()) for values in distinct_values]
        )
        self._first_value, self._first_slice = (
            cardinalities.cumsum() - cardinalities,
            self._widths.cumsum() - self._widths,
        )
        self._values = _encode_pairs(
            np.arange(len(cardinalities)).repeat(cardinalities),
            np.concatenate(distinct_values),
        )
        slices = [
            self.set_of(ranks >> bit & 1 == 1)
            for ranks, width in zip(
                map(np.searchsorted, distinct_values, block.values), self._widths
            )
            for bit in range(width)
        ]
        self._slices = np.array(
            [*slices, np.zeros_like(slices[0]), ~np.zeros_like(slices[0])]
        )

    def set_of(self, mask: np.ndarray) -> np.ndarray:
        """Pack a boolean mask over the cells into a bitmap."""
        return np.packbits(np.append(mask, False).take(self._cells)).view(np.uint64)

    def reaching(self, trees: Trees, root_bitmap: np.ndarray) -> np.ndarray:
        """Return, for each tree node, a bitmap of the cells in ``root_bitmap`` that reach it."""
        bitmaps = np.empty((len(trees.left), len(root_bitmap)), np.uint64)
        is_leaf = trees.is_leaf
        bitmaps[trees.roots], frontier = root_bitmap, trees.roots
        while len(frontier := frontier[~is_leaf[frontier]]):
            for width, tile in self._tiles(trees.feature[frontier]):
                nodes = frontier[tile]
                parent = bitmaps[nodes]
                right = parent & self._above(
                    trees.feature[nodes], trees.cut[nodes], width
                )
                bitmaps[trees.left[nodes]], bitmaps[trees.left[nodes] + 1] = (
                    parent ^ right,
                    right,
                )
            frontier = np.concatenate([trees.left[frontier], trees.left[frontier] + 1])
        return bitmaps

    def ranges(
        self, bitmaps: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max values of ``features`` (one column per bitmap). Empty bitmaps give (inf, -inf)."""
        flat_features = features.ravel()
        value_indices = np.tile(self._first_value[flat_features], (2, 1))
        for width, tile in self._tiles(flat_features):
            tile_bitmaps = bitmaps[tile % len(bitmaps)]
            slice_offsets = self._first_slice[flat_features[tile]]
            value_indices[0, tile] += (
                (1 << width)
                - 1
                - _max_ranks(tile_bitmaps, ~self._slices, slice_offsets, width)
            )
            value_indices[1, tile] += _max_ranks(
                tile_bitmaps, self._slices, slice_offsets, width
            )
        min_values, max_values = self._values.take(
            value_indices, mode="clip"
        ).imag.reshape(2, *features.shape)
        is_nonempty = bitmaps.any(axis=1)
        return np.where(is_nonempty, min_values, np.inf), np.where(
            is_nonempty, max_values, -np.inf
        )

    def class_counts(
        self, bitmaps: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Count rows by class, then by split side. ``features`` and ``thresholds`` have one column per bitmap."""
        flat_features = features.ravel()
        right_counts = np.empty((features.size, 2))
        for width, tile in self._tiles(flat_features):
            right = self._above(flat_features[tile], thresholds.flat[tile], width)
            right &= bitmaps[tile % len(bitmaps)]
            right_counts[tile] = self._rows(right)
        right_counts = right_counts.reshape(*features.shape, 2)
        return np.stack([self._rows(bitmaps) - right_counts, right_counts], axis=-1)

    def _rows(self, bitmaps: np.ndarray) -> np.ndarray:
        return np.bitwise_count(bitmaps).astype(float) @ self._weights

    def _tiles(self, features: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(width, indices)`` tiles over ``features``, grouped by bit width."""
        widths = self._widths[features]
        tile_size = max(1, _TILE_WORDS // len(self._weights))
        for width in np.unique(widths).tolist():
            indices = np.flatnonzero(widths == width)
            for start in range(0, len(indices), tile_size):
                yield width, indices[start : start + tile_size]

    def _above(
        self, features: np.ndarray, thresholds: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a bitmap of the cells above each feature's threshold. Ranks are compared from the lowest bit up."""
        rank = (
            np.searchsorted(
                self._values, _encode_pairs(features, thresholds), side="right"
            )
            - self._first_value[features]
            - 1
        )
        slice_offsets = self._first_slice[features]
        bitmaps = self._slices[
            np.where(rank < 0, _ALL_CELLS, np.where(rank & 1, _NO_CELLS, slice_offsets))
        ]
        for bit in range(1, width):
            is_set = (rank >= 0) & (rank >> bit & 1 == 1)
            bitmaps &= self._slices[np.where(is_set, slice_offsets + bit, _ALL_CELLS)]
            bitmaps |= self._slices[np.where(is_set, _NO_CELLS, slice_offsets + bit)]
        return bitmaps


def _max_ranks(
    bitmaps: np.ndarray, slices: np.ndarray, slice_offsets: np.ndarray, width: int
) -> np.ndarray:
    """Find each bitmap's maximum rank: from the highest bit down, narrow to the cells with that bit set, if any."""
    rank = np.zeros(len(bitmaps), np.intp)
    for bit in reversed(range(width)):
        candidates = slices[slice_offsets + bit]
        candidates &= bitmaps
        has_bit = candidates.max(axis=1) > 0
        rank += rank + has_bit
        if bit:
            candidates[~has_bit] = bitmaps[~has_bit]
            bitmaps = candidates
    return rank


def _encode_pairs(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Encode pairs as complex numbers, which sort by feature then value, so one binary search covers all features."""
    pairs = features.astype(complex)
    pairs.imag = values
    return pairs
