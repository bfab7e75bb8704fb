"""Tests that hyperparameter search trials avoid redundant aggregation while producing the same trees."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest

from holdfast.learning import blocks, boosting, forests
from holdfast.learning.blocks import Block
from holdfast.learning.forests import Forest
from holdfast.models.trees import TreeModel

MIXED_BIN_COUNTS = [2, 32, 1, 2, 128, 2, 5, 2]


def make_random_blocks(bin_counts, counts=(1, 1, 3), block_size=1500):
    rng = np.random.default_rng(0)

    def make_block(block_id):
        values = rng.integers(
            0, np.array(bin_counts)[:, None], (len(bin_counts), block_size)
        ).astype(np.int8)
        label = rng.integers(0, 2, block_size, np.int8)
        fold = rng.integers(0, 3, block_size)
        return Block(block_id, values, label, fold, rng.choice(counts, block_size))

    return [make_block(block_id) for block_id in range(3)]


def training_set(data_blocks, bin_counts):
    class_sizes = sum(
        np.bincount(block.label, block.count * (block.fold != 1))
        for block in data_blocks
    )
    features = [f"x{i}" for i in range(len(bin_counts))]
    binned = SimpleNamespace(class_sizes=lambda _: class_sizes)
    return SimpleNamespace(
        features=features, bin_counts=np.array(bin_counts), binned=binned
    )


def train_forest_document(batch, data_blocks, max_depth):
    while not batch.done and batch.level < max_depth:
        batch.apply(batch.decide(sum(map(batch.measure, data_blocks))))
    return TreeModel("forest", batch.trees).to_document()


@pytest.mark.parametrize("bin_counts", [MIXED_BIN_COUNTS, [2] * 5, [7, 32, 3]])
@pytest.mark.parametrize("counts", [(1, 1, 3), (1, 70_000), (2, 10**10)])
@pytest.mark.parametrize("excluded", [(), ("x1",)])
def test_all_features_batch_matches_best_split_batch(bin_counts, counts, excluded):
    data_blocks = make_random_blocks(bin_counts, counts)
    params = Forest(4, 9, "all", min_leaf=3, excluded=excluded)
    data = training_set(data_blocks, bin_counts)
    (batch,) = forests._build_tree_batches(params, [1], data)
    assert isinstance(batch, forests._AllFeaturesTreeBatch)
    assert train_forest_document(batch, data_blocks, 9) == train_forest_document(
        forests._BestSplitTreeBatch(params, [1], 0, data), data_blocks, 9
    )


def test_partition_stats_keep_one_histogram_copy_for_deep_trees(monkeypatch):
    data_blocks = make_random_blocks([128] * 4)
    batch = forests._BestSplitTreeBatch(
        Forest(25, 20), [1], 0, training_set(data_blocks, [128] * 4)
    )
    train_forest_document(batch, data_blocks, 14)
    serialized_blocks = [blocks._parcel(block.number, block) for block in data_blocks]
    monkeypatch.setattr(blocks, "_settle_worker", lambda: None)
    monkeypatch.setattr(blocks, "_parcel", lambda _, payload: payload)
    tracemalloc.start()
    try:
        (histogram,) = blocks._compute_partition_stats(
            {0: batch}, iter(serialized_blocks)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(histogram, sum(map(batch.measure, data_blocks)))
    assert peak_bytes < 1.75 * histogram.nbytes


def test_adaboost_reuses_fold_row_counts_and_sums_both_classes_in_one_pass(monkeypatch):
    block = make_random_blocks(MIXED_BIN_COUNTS)[0]
    split_sums = boosting._CutSums(np.array(MIXED_BIN_COUNTS))
    groups = split_sums.joint_bins(block.values)
    counts = block.count * (block.fold != 1)
    margins = np.random.default_rng(1).normal(size=(6, len(counts)))
    class_sizes = np.bincount(block.label, counts)
    block = block._replace(state=(groups, dict(enumerate(margins))), memo={})
    is_left = np.vstack(
        [
            block.values[split_sums.feature] <= split_sums.bin[:, None],
            np.ones(len(counts)),
        ]
    ).T
    bincount_calls = []
    original_bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: bincount_calls.append(1) or original_bincount(*args),
    )
    for booster_id, margin in enumerate(margins):
        booster = boosting._AdaBooster(
            boosting.AdaBoost(), [1], booster_id, split_sums, class_sizes
        )
        weight = np.exp(np.where(block.label == 1, -margin, margin) / 2) * counts
        row_stats = np.array(
            [weight * (block.label == 0), weight * (block.label == 1), counts]
        )
        np.testing.assert_array_equal(
            booster.measure(block)[:, 0], np.rint(row_stats / booster.unit) @ is_left
        )
    assert len(bincount_calls) == len(groups) * (len(margins) + 1)
