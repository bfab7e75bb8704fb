"""Compare bitmap-based extra trees with the same trees trained by scanning every cell."""

from dataclasses import replace

import numpy as np
import pandas as pd

from holdfast.learning import forests
from holdfast.learning.bitmaps import Bitmaps
from holdfast.learning.blocks import Block
from holdfast.learning.training_set import TrainingSet


def test_bitmap_ranges_and_class_counts_match_brute_force():
    rng, num_cells = np.random.default_rng(0), 700
    values = np.array(
        [rng.normal(size=num_cells), *rng.integers(0, [[2], [5], [1]], (3, num_cells))]
    )
    block = Block(
        0,
        values,
        rng.integers(0, 2, num_cells),
        np.zeros(num_cells),
        rng.choice([1, 1, 2, 7, 10**10], num_cells),
    )
    masks = rng.random((5, num_cells)) < np.array([[1], [0.5], [0.1], [0.01], [0]])
    features = np.indices((4, 5))[0]
    thresholds = np.tile([0.0, -9.0, 2.5, 9.0, 0.5], (4, 1))
    bitmaps = Bitmaps(block)
    bitsets = np.array([bitmaps.set_of(mask) for mask in masks])
    (mins, maxes), counts = bitmaps.ranges(bitsets, features), bitmaps.class_counts(
        bitsets, features, thresholds
    )
    for idx in np.ndindex(4, 5):
        mask = masks[idx[1]]
        node_values = values[idx[0], mask]
        assert (mins[idx], maxes[idx]) == (
            node_values.min(initial=np.inf),
            node_values.max(initial=-np.inf),
        )
        expected = np.bincount(
            2 * block.label[mask] + (node_values > thresholds[idx]),
            block.count[mask],
            4,
        )
        assert counts[idx].ravel().tolist() == expected.tolist()


def test_extra_trees_are_identical_with_and_without_bitmaps(frame, monkeypatch):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(0, [2, 5, 300, 2], (3000, 4)), columns=["a", "b", "c", "label"]
    )
    fits = [
        (forests.extra_trees(30), ()),
        (replace(forests.extra_trees(3), depth=6, min_leaf=9), (1,)),
    ]
    with TrainingSet(
        frame(pdf.assign(id=pdf.index)), "id", "label", list("abc"), folds=3
    ) as data:
        bitmap_models = [
            model.to_document() for model in forests.fit_forests(data, fits)
        ]
        monkeypatch.setattr(forests, "_bitmaps", lambda _: None)
        assert [
            model.to_document() for model in forests.fit_forests(data, fits)
        ] == bitmap_models
