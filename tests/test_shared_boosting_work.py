"""Tests that boosted models share per-block computations and subsample rows once per tree rather than per level."""

import pickle
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from holdfast.learning import boosting
from holdfast.learning.blocks import Block
from holdfast.learning.boosting import AdaBoost, Boosting
from holdfast.learning.row_draws import subsample
from holdfast.models.trees import ALL_ROWS, Trees

BIN_COUNTS = np.array([128, 1, 32, 2, 5, 1])


def random_block(counts=(1,) * 19 + (3,), num_cells=3001):
    rng = np.random.default_rng(0)
    values = rng.integers(0, BIN_COUNTS[:, None], (len(BIN_COUNTS), num_cells)).astype(
        np.int8
    )
    labels = (rng.random(num_cells) < values[0] / 200).astype(np.int8)
    return Block(
        7, values, labels, rng.integers(0, 3, num_cells), rng.choice(counts, num_cells)
    )


class SingleBlockStub:
    """Stub for the cached blocks that runs tasks in-process so their function calls can be counted."""

    def __init__(self, block):
        self.block = block

    def class_sizes(self, held_out):
        return np.bincount(
            self.block.label, self.block.count * ~np.isin(self.block.fold, held_out)
        )

    def with_state(self, compute_state):
        return SingleBlockStub(
            self.block._replace(state=compute_state(pickle_round_trip(self.block)))
        )

    def advance(self, steps):
        block = pickle_round_trip(self.block)
        for step, executor_step in zip(steps, pickle_round_trip(steps)):
            step.apply(step.decide(executor_step.measure(block)))

    def release(self):
        pass


def pickle_round_trip(obj):
    return pickle.loads(pickle.dumps(obj))


def fit_and_serialize(block, learners):
    data = SimpleNamespace(
        bin_counts=BIN_COUNTS, binned=SingleBlockStub(block), unbin=lambda trees: trees
    )
    return [
        model.to_document()
        for model in boosting.fit_boosters(
            data, [(learner, [1]) for learner in learners]
        )
    ]


@pytest.fixture
def calls(monkeypatch):
    """Return a helper that patches a function to count its calls, keyed by function name."""
    call_counts = Counter()

    def count_calls(owner, name):
        original = getattr(owner, name)

        def wrapper(*args, **kwargs):
            call_counts[name] += 1
            return original(*args, **kwargs)

        monkeypatch.setattr(owner, name, wrapper)
        return call_counts

    return count_calls


def test_rows_are_subsampled_once_per_tree(calls):
    call_counts = calls(boosting, "subsample")
    fit_and_serialize(random_block(), [Boosting(20, 5, row_share=0.7)])
    assert call_counts["subsample"] == 20


@pytest.mark.parametrize(("owner", "name"), [(np, "packbits"), (Block, "in_training")])
def test_split_and_fold_masks_are_shared_across_models(calls, owner, name):
    call_counts = calls(owner, name)
    fit_and_serialize(random_block(), [Boosting(5, 3)])
    single_model_calls = call_counts.pop(name)
    fit_and_serialize(random_block(), [Boosting(5, 3)] * 6)
    assert call_counts[name] == single_model_calls


def test_disabling_subsample_cache_does_not_change_models(monkeypatch):
    early_stopping_learner = Boosting(60, 6, row_share=0.6, min_leaf=400)
    learners = [Boosting(50, 4, row_share=0.8), early_stopping_learner, AdaBoost(40)]
    expected = fit_and_serialize(random_block(), learners)
    monkeypatch.setattr(boosting, "_DRAW_ROOM", 0)
    assert fit_and_serialize(random_block(), learners) == expected


@pytest.mark.parametrize("counts", [(1,), (1, 127), (1, 128), (2, 70_000, 10**10)])
@pytest.mark.parametrize("share", [0.3, 0.9999999])
def test_cached_subsamples_are_exact_and_use_bounded_memory(counts, share):
    block = random_block(counts)._replace(state=([], {}))
    splits = boosting._CutSums(BIN_COUNTS)
    samples = [
        boosting._RowSubsample(5, tree_no, share, frozenset([1]))
        for tree_no in range(20)
    ]
    block = block._replace(
        state=boosting._refresh_block_state(
            splits, {0: Trees.seedlings(0)}, samples, block
        )
    )
    _, cache = block.state
    assert sum(len(cache.get(sample, b"")) for sample in samples) <= cache[0].nbytes / 4
    for sample in samples:
        expected = np.zeros_like(block.count)
        is_train = block.fold != 1
        expected[is_train] = subsample(
            np.random.default_rng([5, 1, sample.tree_no, 7]),
            block.count[is_train],
            share,
        )
        np.testing.assert_array_equal(sample.rows(block), expected)


@pytest.mark.parametrize("depth", [0, 1, 2, 8, 9])
@pytest.mark.parametrize("cells", [ALL_ROWS, np.arange(0, 3001, 3), np.arange(0)])
def test_bitmask_routing_matches_tree_traversal(depth, cells):
    block = random_block()
    splits = boosting._CutSums(BIN_COUNTS)
    rng = np.random.default_rng(0)
    trees = Trees.seedlings(9)
    for _ in range(depth):
        leaves = np.flatnonzero(trees.is_leaf & (rng.random(len(trees.left)) < 0.9))[1:]
        split_indices = rng.integers(0, len(splits.bin), len(leaves))
        trees.split(leaves, splits.feature[split_indices], splits.bin[split_indices])
    trees.value, initial_scores = rng.normal(size=len(trees.left)), rng.normal(
        size=len(block.label)
    )
    expected = sum(trees.value[trees.leaves(block.values)], initial_scores)[cells]
    np.testing.assert_array_equal(
        splits.routes(trees).add_to(initial_scores, splits.bits(block), cells), expected
    )


def test_memoized_results_are_not_serialized_with_block():
    block = pickle_round_trip(random_block())
    assert block.shared(Block.in_training, (1,)) is block.shared(
        Block.in_training, (1,)
    )
    assert pickle_round_trip(block).memo == {}
