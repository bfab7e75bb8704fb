"""Tests for training block serialization and per-task memory usage."""

import pickle
import tracemalloc

import numpy as np

from holdfast.learning import blocks, logistic


def make_mostly_binary_block(num_cells=4001):
    rng = np.random.default_rng(0)
    values = np.vstack(
        [rng.normal(size=(2, num_cells)), rng.integers(0, 2, (30, num_cells))]
    )
    label, fold = rng.integers(0, 2, (2, num_cells), np.int8)
    return blocks.Block(0, values, label, fold, rng.choice([1, 70_000], num_cells))


def test_block_serialization_is_compact_and_lossless():
    block = make_mostly_binary_block()
    serialized = pickle.dumps(block)
    assert len(serialized) < block.values.nbytes / 8
    for expected, actual in zip(block[1:5], pickle.loads(serialized)[1:5]):
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_task_memory_does_not_grow_with_block_count(monkeypatch):
    monkeypatch.setattr(blocks, "_settle_worker", lambda: None)
    packed_block = blocks._parcel(0, make_mostly_binary_block())
    solver = logistic._NewtonSolver(logistic.Logistic(), (), np.ones(2), 32)

    def measure_peak_memory(num_blocks):
        tracemalloc.start()
        try:
            list(
                blocks._compute_partition_stats(
                    {0: solver}, iter([packed_block] * num_blocks)
                )
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(40) < 1.2 * measure_peak_memory(4)
