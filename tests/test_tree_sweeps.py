"""Tests for vectorized leaf lookup and per-tree computation of a forest's node histograms."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest

from holdfast.learning import forests
from holdfast.learning.blocks import Block
from holdfast.models.trees import ALL_ROWS, Trees


def make_unbalanced_trees(rng, depth):
    trees = Trees.seedlings(30)
    for _ in range(depth):
        leaves = np.flatnonzero(trees.is_leaf & (rng.random(len(trees.left)) < 0.9))[1:]
        trees.split(
            leaves,
            rng.integers(0, 5, len(leaves)),
            rng.integers(0, 16, len(leaves)) / 2,
        )
    return trees


@pytest.mark.parametrize("depth", [1, 4, 8, 11])
@pytest.mark.parametrize("kind", [np.int8, np.float64])
@pytest.mark.parametrize("rows", [ALL_ROWS, np.arange(0, 1001, 3)])
def test_leaf_lookup_avoids_per_row_traversal(depth, kind, rows, monkeypatch):
    rng = np.random.default_rng(depth)
    trees = make_unbalanced_trees(rng, depth)
    values = rng.choice([*range(8), 127], (5, 1001)).astype(kind)
    if kind is np.float64:
        values[:, :3] = np.nan, np.inf, -np.inf
    expected = trees.leaves(values)[:, rows]
    monkeypatch.delattr(Trees, "walk")
    np.testing.assert_array_equal(
        list(trees.look_up(np.arange(len(trees.left)), values, rows)), expected
    )


def test_histogram_peak_memory_stays_bounded_as_tree_count_grows():
    rng, num_rows = np.random.default_rng(0), 10_000
    label, *values = rng.integers(0, 2, (5, num_rows), np.int8)
    block = Block(
        0, np.array(values), label, np.zeros(num_rows), np.ones(num_rows, np.int64)
    )
    binned = SimpleNamespace(class_sizes=lambda _: np.bincount(label))
    data = SimpleNamespace(
        features=list("abcd"), bin_counts=np.full(4, 2), binned=binned
    )

    def measure_peak_memory(num_trees):
        batch = forests._BestSplitTreeBatch(
            forests.Forest(num_trees, bootstrap=False), (), 0, data
        )
        tracemalloc.start()
        try:
            assert (
                batch.measure(block).sum()
                == num_trees * batch.candidate_count * num_rows
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(25) < 1.5 * measure_peak_memory(3)
