"""Decision trees, random forests (Breiman 2001) and extremely randomised trees (Geurts et al. 2006).

The trees of all requested forests are trained together, one level per pass. Each pass aggregates class counts by
active node, candidate feature and bin. Counts are integers, so the trees do not depend on how the data is partitioned.

Random thresholds are sampled from unbinned values, so each level needs an extra pass to compute per-node feature
ranges. While those trees have few nodes, both passes use cell bitmaps instead of traversing the trees for each cell.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Literal, NamedTuple

import numpy as np

from holdfast.functions.draws import DEFAULT_SEED
from holdfast.learning.bitmaps import Bitmaps
from holdfast.learning.blocks import Block
from holdfast.learning.row_draws import resample
from holdfast.learning.training_set import TrainingSet
from holdfast.models.trees import TreeModel, Trees

# Forests are trained in batches of this many trees. Each batch's counts are reduced independently.
_TREES_PER_BATCH = 25
# Bitmap cost scales with node count and traversal cost with depth. Above this many nodes per tree, traversal is faster.
_BITMAP_NODES = 1024


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for trees split by weighted Gini impurity. The defaults give a class-balanced random forest.

    ``excluded`` lists features that must not be used for splits.
    """

    trees: int = 200
    depth: int = 8
    features_per_split: Literal["sqrt", "log2", "all"] = "sqrt"
    bootstrap: bool = True
    random_cuts: bool = False
    balanced: bool = True
    min_split: int = 2
    min_leaf: int = 1
    excluded: tuple[str, ...] = ()
    seed: int = DEFAULT_SEED


def decision_tree(depth: int = 6) -> Forest:
    """Return settings for a single class-balanced tree trained on all rows and features."""
    return Forest(trees=1, depth=depth, features_per_split="all", bootstrap=False)


def extra_trees(trees: int = 200) -> Forest:
    """Return settings for class-balanced extra trees: no bootstrap, and one random threshold per candidate feature."""
    return Forest(trees=trees, bootstrap=False, random_cuts=True)


def fit_forests(
    data: TrainingSet, fits: Sequence[tuple[Forest, Collection[int]]]
) -> list[TreeModel]:
    """Fit one model per ``(settings, held-out folds)`` pair. Forests with the same split strategy share each pass."""
    models = {}
    for batch_cls in (_BestSplitTreeBatch, _RandomSplitTreeBatch):
        forests = {
            model_id: _build_tree_batches(settings, held_out, data)
            for model_id, (settings, held_out) in enumerate(fits)
            if settings.random_cuts == (batch_cls is _RandomSplitTreeBatch)
        }
        if not forests:
            continue
        blocks = (
            data.exact.with_state(_bitmaps)
            if batch_cls is _RandomSplitTreeBatch
            else data.binned
        )
        try:
            trained_batches = iter(
                blocks.finish(
                    [batch for batches in forests.values() for batch in batches]
                )
            )
        finally:
            if batch_cls is _RandomSplitTreeBatch:
                blocks.release()
        for model_id, batches in forests.items():
            trees = Trees.concatenate(
                [batch.trees for batch in islice(trained_batches, len(batches))]
            )
            models[model_id] = TreeModel(
                "forest",
                trees if batch_cls is _RandomSplitTreeBatch else data.unbin(trees),
            )
    return [models[model_id] for model_id in range(len(fits))]


def _build_tree_batches(
    settings: Forest, held_out: Collection[int], data: TrainingSet
) -> list[_TreeBatch]:
    best_split_cls = (
        _AllFeaturesTreeBatch
        if settings.features_per_split == "all"
        else _BestSplitTreeBatch
    )
    batch_cls = _RandomSplitTreeBatch if settings.random_cuts else best_split_cls
    return [
        batch_cls(settings, held_out, start, data)
        for start in range(0, settings.trees, _TREES_PER_BATCH)
    ]


def _bitmaps(block: Block) -> Bitmaps | None:
    return Bitmaps(block) if np.isfinite(block.values).all() else None


class _Splits(NamedTuple):
    """Each active node's best split, left-child and total class counts, and which candidates remain splittable."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    total: np.ndarray
    can_split: np.ndarray


class _TreeBatch(ABC):
    """A batch of trees from one forest, along with their active nodes (those that can still be split)."""

    def __init__(
        self,
        settings: Forest,
        held_out: Collection[int],
        first_tree: int,
        class_sizes: np.ndarray,
        is_varying: dict[str, bool],
    ) -> None:
        self.settings = settings
        self.held_out = held_out
        self.first_tree = first_tree
        self.class_weights = (
            class_sizes.sum() / (2 * class_sizes) if settings.balanced else np.ones(2)
        )
        self.count_type = np.int32 if class_sizes.sum() < 2**30 else np.int64
        is_allowed = np.array([name not in settings.excluded for name in is_varying])
        max_features_fn = {"sqrt": math.sqrt, "log2": math.log2, "all": int}[
            settings.features_per_split
        ]
        self.candidate_count = max(1, int(max_features_fn(is_allowed.sum())))

        num_trees = min(_TREES_PER_BATCH, settings.trees - first_tree)
        self.trees = Trees.seedlings(num_trees)
        self._describe(self.trees.roots, np.tile(class_sizes, (num_trees, 1)))
        self.level = 0
        self._open(
            np.arange(num_trees),
            np.tile(is_allowed & list(is_varying.values()), (num_trees, 1)),
        )

    @property
    def done(self) -> bool:
        return self.level >= self.settings.depth or not len(self.nodes)

    @abstractmethod
    def measure(self, block: Block) -> np.ndarray:
        """Compute one block's partial aggregates for the active nodes."""

    def _random(self, *stream_ids: int) -> np.random.Generator:
        return np.random.default_rng([self.settings.seed, self.first_tree, *stream_ids])

    def _open(self, nodes: np.ndarray, usable: np.ndarray) -> None:
        """Activate ``nodes`` and sample each one's candidates from the features not known to be constant in it."""
        self.nodes, self.usable = nodes, usable
        sort_keys = self._random(1, self.level).random(usable.shape) + ~usable
        self.candidates = sort_keys.argsort(axis=1)[:, : self.candidate_count].astype(
            np.int16
        )

    def _describe(self, nodes: np.ndarray, class_counts: np.ndarray) -> None:
        """Set each node's cover and positive rate. A root with an empty bootstrap sample keeps its full-data values."""
        weights = class_counts * self.class_weights
        has_rows = weights.any(axis=1)
        self.trees.cover[nodes[has_rows]] = weights[has_rows].sum(axis=1)
        self.trees.value[nodes[has_rows]] = weights[has_rows, 1] / weights[
            has_rows
        ].sum(axis=1)

    def _visits(
        self, block: Block
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per tree, the node slots, cell indices and row counts of the sampled cells in active nodes.

        Processing one tree at a time keeps the working set in the CPU cache.
        """
        trees = self.trees
        samples = [block.count] * len(trees.roots)
        if self.settings.bootstrap:
            samples = resample(
                self._random(2, block.number), block.count, len(trees.roots)
            )
        node_to_slot = np.full(len(trees.left), -1)
        node_to_slot[self.nodes] = np.arange(len(self.nodes))
        for slots, row_counts in zip(
            trees.look_up(node_to_slot, block.values), samples
        ):
            cells = np.flatnonzero((slots >= 0) & (row_counts > 0))
            yield slots[cells], cells, row_counts[cells].astype(self.count_type)

    def _gini_gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the weighted Gini impurity decrease, in a form that is exactly 0 when the class ratios are equal."""
        negative, positive = self.class_weights
        left_weight = negative * left[0] + positive * left[1]
        right_weight = negative * right[0] + positive * right[1]
        imbalance = (left[1] * right[0] - left[0] * right[1]) * (negative * positive)
        return (
            2
            * imbalance**2
            / np.maximum(
                left_weight * right_weight * (left_weight + right_weight), 1e-300
            )
        )

    def apply(self, splits: _Splits) -> None:
        settings = self.settings
        self._describe(self.nodes, splits.total)
        np.put_along_axis(self.usable, self.candidates, splits.can_split, axis=1)
        to_split = np.flatnonzero(splits.gain > 0)
        left = self.trees.split(
            self.nodes[to_split], splits.feature[to_split], splits.cut[to_split]
        )

        # Nodes without a valid split stay active and resample their candidate features for the next pass.
        to_retry = np.flatnonzero(splits.gain == 0)
        nodes = np.concatenate([left, left + 1, self.nodes[to_retry]])
        counts = np.vstack(
            [
                splits.left[to_split],
                splits.total[to_split] - splits.left[to_split],
                splits.total[to_retry],
            ]
        )
        self._describe(nodes, counts)
        self.level += 1
        usable = self.usable[np.concatenate([to_split, to_split, to_retry])]
        has_min_rows = counts.sum(axis=1) >= max(
            settings.min_split, 2 * settings.min_leaf
        )
        is_active = (
            counts.all(axis=1)
            & has_min_rows
            & usable.any(axis=1)
            & (self.level < settings.depth)
        )
        self._open(nodes[is_active], usable[is_active])


class _BestSplitTreeBatch(_TreeBatch):
    """Evaluates a split at every bin boundary of each candidate feature."""

    merge = np.add

    def __init__(
        self,
        settings: Forest,
        held_out: Collection[int],
        first_tree: int,
        data: TrainingSet,
    ) -> None:
        self.bin_counts = data.bin_counts
        is_varying = dict(zip(data.features, self.bin_counts > 1))
        super().__init__(
            settings,
            held_out,
            first_tree,
            data.binned.class_sizes(held_out),
            is_varying,
        )

    @property
    def measurement_bytes(self) -> int:
        return (
            2
            * int(self.bin_counts[self.candidates].sum())
            * np.dtype(self.count_type).itemsize
        )

    def measure(self, block: Block) -> np.ndarray:
        counts = np.zeros(self.measurement_bytes, np.uint8).view(self.count_type)
        self.measure_into(counts, block)
        return counts

    def measure_into(self, counts: np.ndarray, block: Block) -> None:
        """Accumulate the block's class counts into ``counts``, ordered by node, candidate feature and bin."""
        block = block.without(self.held_out)
        widths = self.bin_counts[self.candidates]
        count_offsets = 2 * (widths.cumsum().reshape(widths.shape) - widths).T.copy()
        value_offsets = len(block.label) * self.candidates.T.astype(np.intp, order="C")
        bin_class_codes = 2 * block.values.astype(np.uint8) + block.label.astype(
            np.uint8
        )
        for slots, cells, row_counts in self._visits(block):
            for count_offset, value_offset in zip(count_offsets, value_offsets):
                value_idx = value_offset.take(slots, mode="clip")
                count_idx = count_offset.take(slots, mode="clip")
                value_idx += cells
                count_idx += bin_class_codes.take(value_idx, mode="clip")
                np.add.at(counts, count_idx, row_counts)

    def decide(self, total: np.ndarray) -> _Splits:
        widths = self.bin_counts[self.candidates].ravel()
        offsets = widths.cumsum() - widths
        cumulative = np.hstack(
            [np.zeros((2, 1)), total.reshape(-1, 2).T.cumsum(axis=1, dtype=np.float64)]
        )
        left = cumulative[:, 1:] - cumulative[:, offsets].repeat(widths, axis=1)
        right = (
            cumulative[:, offsets + widths].repeat(widths, axis=1) - cumulative[:, 1:]
        )
        bins = np.arange(widths.sum()) - offsets.repeat(widths)

        usable = (
            np.take_along_axis(self.usable, self.candidates, axis=1)
            .ravel()
            .repeat(widths)
        )
        is_valid = usable & (
            np.minimum(left[0] + left[1], right[0] + right[1]) >= self.settings.min_leaf
        )
        gain = np.where(is_valid, self._gini_gain(left, right), 0.0)
        node_offsets = offsets[:: self.candidate_count]
        node_widths = np.diff(node_offsets, append=len(gain))
        max_gain_idx = np.flatnonzero(
            gain == np.maximum.reduceat(gain, node_offsets).repeat(node_widths)
        )
        best = max_gain_idx[np.searchsorted(max_gain_idx, node_offsets)]
        feature = self.candidates.ravel()[
            np.searchsorted(offsets, best, side="right") - 1
        ]
        is_selected = (self.candidates == feature[:, None]) & (gain[best, None] > 0)
        can_split = (
            np.add.reduceat(is_valid, offsets, dtype=np.int64).reshape(
                is_selected.shape
            )
            > is_selected
        )
        return _Splits(
            feature,
            bins[best],
            gain[best],
            left[:, best].T,
            (left[:, best] + right[:, best]).T,
            can_split,
        )


class _AllFeaturesTreeBatch(_BestSplitTreeBatch):
    """Builds histograms for every feature in every node, avoiding a per-cell lookup of candidate features.

    Binary features (flags) are counted only where set, and are packed so that one addition updates a whole machine
    word of counters. They are padded to a word boundary with at least one always-set flag, which counts all rows.
    """

    def __init__(
        self,
        settings: Forest,
        held_out: Collection[int],
        first_tree: int,
        data: TrainingSet,
    ) -> None:
        super().__init__(settings, held_out, first_tree, data)
        self.is_flag = self.bin_counts == 2
        self.filled_flags = 2 * (int(self.is_flag.sum()) // 2 + 1)
        self.other_bins = int(self.bin_counts[~self.is_flag].sum())

    @property
    def measurement_bytes(self) -> int:
        return (
            2
            * len(self.nodes)
            * (self.other_bins + self.filled_flags)
            * np.dtype(self.count_type).itemsize
        )

    def measure_into(self, counts: np.ndarray, block: Block) -> None:
        """Accumulate the block's counts by node and class: non-binary feature bins first, then packed flag words."""
        block = block.without(self.held_out)
        stride = 2 * len(self.nodes)
        widths = self.bin_counts[~self.is_flag]
        bin_offsets = stride * (
            block.values[~self.is_flag] + (widths.cumsum() - widths)[:, None]
        )
        flags = np.ones((len(block.label), self.filled_flags), self.count_type)
        flags[:, : self.is_flag.sum()] = block.values[self.is_flag].T
        words = flags.view(np.int64).T.copy()
        word_counts = (
            counts[stride * self.other_bins :].view(np.int64).reshape(-1, stride)
        )
        for slots, cells, row_counts in self._visits(block):
            indices = 2 * slots + block.label[cells]
            weights = row_counts.astype(np.int64)
            for bin_offset in bin_offsets:
                np.add.at(
                    counts, bin_offset.take(cells, mode="clip") + indices, row_counts
                )
            for histogram, word in zip(word_counts, words):
                np.add.at(histogram, indices, word.take(cells, mode="clip") * weights)

    def decide(self, total: np.ndarray) -> _Splits:
        return super().decide(self._by_candidate(total))

    def _by_candidate(self, total: np.ndarray) -> np.ndarray:
        """Unpack the class counts and reorder them by node, candidate feature and bin."""
        stride = 2 * len(self.nodes)
        first_bin = self.bin_counts.cumsum() - self.bin_counts
        non_binary_counts, words = np.split(total, [stride * self.other_bins])
        flags = (
            words.reshape(-1, stride, 8 // total.itemsize)
            .swapaxes(1, 2)
            .reshape(-1, stride)
        )
        by_bin = np.empty((self.bin_counts.sum(), stride), self.count_type)
        set_counts = flags[: self.is_flag.sum()]
        by_bin[~self.is_flag.repeat(self.bin_counts)] = non_binary_counts.reshape(
            -1, stride
        )
        by_bin[first_bin[self.is_flag]], by_bin[first_bin[self.is_flag] + 1] = (
            flags[-1] - set_counts,
            set_counts,
        )

        widths = self.bin_counts[self.candidates]
        offsets = (
            first_bin[self.candidates] - widths.cumsum().reshape(widths.shape) + widths
        )
        source_idx = (
            len(self.nodes) * offsets + np.arange(len(self.nodes))[:, None]
        ).repeat(widths.ravel())
        source_idx += len(self.nodes) * np.arange(len(source_idx))
        return by_bin.reshape(-1, 2).take(source_idx, axis=0).ravel()


class _RandomSplitTreeBatch(_TreeBatch):
    """Evaluates one threshold per candidate feature, sampled uniformly between its minimum and maximum in the node."""

    def __init__(
        self,
        settings: Forest,
        held_out: Collection[int],
        first_tree: int,
        data: TrainingSet,
    ) -> None:
        is_varying = dict.fromkeys(data.features, True)
        super().__init__(
            settings, held_out, first_tree, data.exact.class_sizes(held_out), is_varying
        )
        # Thresholds with shape (candidates, nodes), set once this level's feature ranges are known.
        self.cuts: np.ndarray | None = None

    @property
    def merge(self) -> np.ufunc:
        return np.maximum if self.cuts is None else np.add

    @property
    def measurement_bytes(self) -> int:
        return 4 * self.candidates.size * np.dtype(self.count_type).itemsize

    def measure(self, block: Block) -> np.ndarray:
        """Return ``(-min, max)`` per candidate and node on a level's first pass, then left and right class counts."""
        bitmaps, trees = block.state, self.trees
        if (
            bitmaps is None
            or self.settings.bootstrap
            or len(trees.left) > _BITMAP_NODES * len(trees.roots)
        ):
            return self._measure_by_cell(block)
        node_bitmaps = bitmaps.reaching(
            trees, bitmaps.set_of(block.in_training(self.held_out))
        )[self.nodes]
        if self.cuts is None:
            mins, maxs = bitmaps.ranges(node_bitmaps, self.candidates.T)
            return np.stack([-mins, maxs], axis=1)
        counts = bitmaps.class_counts(node_bitmaps, self.candidates.T, self.cuts)
        return counts.reshape(self.candidate_count, -1).astype(self.count_type)

    def _measure_by_cell(self, block: Block) -> np.ndarray:
        block = block.without(self.held_out)
        value_offsets = len(block.label) * self.candidates.T.astype(np.intp, order="C")
        # An unpickled array has its own copy of the float dtype, which makes ``ufunc.at`` many times slower.
        flat_values = block.values.view(np.float64)

        def iter_candidate_values(
            slots: np.ndarray, cells: np.ndarray
        ) -> Iterator[np.ndarray]:
            return (
                flat_values.take(value_offset[slots] + cells, mode="clip")
                for value_offset in value_offsets
            )

        if self.cuts is None:
            bounds = np.full((self.candidate_count, 2, len(self.nodes)), -np.inf)
            for slots, cells, _ in self._visits(block):
                for (negated_mins, maxs), values in zip(
                    bounds, iter_candidate_values(slots, cells)
                ):
                    np.maximum.at(negated_mins, slots, -values)
                    np.maximum.at(maxs, slots, values)
            return bounds
        counts = np.zeros((self.candidate_count, 4 * len(self.nodes)), self.count_type)
        for slots, cells, row_counts in self._visits(block):
            indices = 4 * slots + 2 * block.label[cells]
            for histogram, thresholds, values in zip(
                counts, self.cuts, iter_candidate_values(slots, cells)
            ):
                np.add.at(histogram, indices + (values > thresholds[slots]), row_counts)
        return counts

    def decide(self, total: np.ndarray) -> np.ndarray | _Splits:
        if self.cuts is None:
            mins, maxs = np.nan_to_num([-total[:, 0], total[:, 1]], posinf=0, neginf=0)
            thresholds = mins + self._random(3, self.level).random(mins.shape) * (
                maxs - mins
            )
            return np.where(thresholds < maxs, thresholds, mins)
        left, right = total.reshape(self.candidate_count, -1, 2, 2).T.astype(float)
        min_child_rows = np.minimum(left[0] + left[1], right[0] + right[1])
        can_split = np.take_along_axis(self.usable, self.candidates, axis=1) & (
            min_child_rows > 0
        )
        gain = np.where(
            can_split & (min_child_rows >= self.settings.min_leaf),
            self._gini_gain(left, right),
            0.0,
        )
        best = np.arange(len(gain)), gain.argmax(axis=1)
        counts = left[:, *best].T, (left + right)[:, *best].T
        return _Splits(
            self.candidates[best], self.cuts.T[best], gain[best], *counts, can_split
        )

    def apply(self, decision: np.ndarray | _Splits) -> None:
        if self.cuts is None:
            self.cuts = decision
        else:
            self.cuts = None
            super().apply(decision)
