"""Verify that boosting avoids redundant computation."""

import numpy as np
import pytest

from holdfast.learning import boosting
from holdfast.learning.blocks import Block


@pytest.fixture
def block():
    """Return a block with one 32-bin feature and a 24-level one-hot encoded categorical feature."""
    rng, num_cells = np.random.default_rng(0), 4000
    values = np.vstack(
        [rng.integers(0, 32, num_cells), np.eye(24)[:, rng.integers(0, 24, num_cells)]]
    ).astype(np.int8)
    label = (rng.random(num_cells) < values[0] / 40).astype(np.int8)
    return Block(
        0, values, label, rng.integers(0, 3, num_cells), rng.integers(1, 4, num_cells)
    )


@pytest.fixture
def cuts():
    return boosting._CutSums(np.array([32] + [2] * 24))


def test_mutually_exclusive_features_are_bundled(block, cuts):
    assert len(cuts.joint_bins(block.values)) == 2


def test_non_root_levels_aggregate_at_most_half_the_rows(block, cuts):
    row_counts = block.count * (block.fold != 1)
    booster = boosting._GradientBooster(
        boosting.Boosting(1, 4), [1], 0, cuts, np.bincount(block.label, row_counts)
    )
    block = block._replace(
        state=(cuts.joint_bins(block.values), {0: np.zeros(len(row_counts))})
    )
    rows_per_level = []
    while not booster.done:
        sums = booster.measure(block)
        rows_per_level.append(sums[2, :, -1].sum() * booster.unit)
        booster.apply(booster.decide(sums))
    assert (
        len(rows_per_level) == 4
        and rows_per_level[0] == row_counts.sum()
        and max(rows_per_level[1:]) <= row_counts.sum() / 2
    )
    tree = booster.hand_over()
    leaf_counts = np.bincount(tree.leaves(block.values)[0], row_counts)
    assert tree.cover[tree.is_leaf].tolist() == leaf_counts[tree.is_leaf].tolist()
