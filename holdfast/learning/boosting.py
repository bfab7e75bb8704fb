"""Gradient boosting (Friedman 2001), its regularised second-order form (Chen and Guestrin 2016) and AdaBoost.

Each pass aggregates every model's gradients and Hessians to the left of each candidate split in each active leaf.
The sums use fixed-point arithmetic, so they are exact and the trees do not depend on how the data is partitioned.
The margin (running log-odds) of each cell (a group of identical rows) is cached with the blocks every few trees, so
a pass only evaluates the trees added since the last refresh. Row subsamples for upcoming trees are cached at the same
time and reused across their levels. After a split, only the smaller child is aggregated; its sibling is derived by
subtraction from the parent.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from holdfast.functions.draws import DEFAULT_SEED
from holdfast.learning.blocks import Block, Blocks
from holdfast.learning.routes import SplitBitmaps, TreeRouter, take_unchecked
from holdfast.learning.row_draws import subsample
from holdfast.learning.training_set import TrainingSet
from holdfast.models.base import sigmoid
from holdfast.models.trees import ALL_ROWS, Rows, TreeModel, Trees

PASSES_PER_REFRESH = 32
# Recompute margins from scratch after this many refreshes to bound the lineage needed to recover a lost partition.
_MAX_CHAINED_REFRESHES = 6
# Memory budget for cached subsamples, as a fraction of the margins' size. The rest are resampled on every pass.
_DRAW_ROOM = 0.25
# Features are aggregated in groups, each with at most this many joint bins (combinations of feature bins).
_JOINT_BINS = 256


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for boosted trees with log loss. The defaults give standard, unweighted gradient boosting.

    Leaf values are Newton steps, regularised by ``l1`` and ``l2`` and scaled by ``rate``. Splits fit the residuals by
    least squares, or also use the Hessians if ``second_order`` is set. ``weigh_positives`` balances the classes.
    """

    trees: int = 200
    depth: int = 4
    rate: float = 0.1
    second_order: bool = False
    weigh_positives: bool = False
    l1: float = 0.0
    l2: float = 0.0
    split_penalty: float = 0.0
    min_child_weight: float = 0.0
    min_split: int = 2
    min_leaf: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    seed: int = DEFAULT_SEED


def regularized_boosting(trees: int = 200, depth: int = 4) -> Boosting:
    """Return settings for second-order boosting with L2 leaf regularisation and balanced class weights."""
    return Boosting(
        trees,
        depth,
        rate=0.3,
        second_order=True,
        weigh_positives=True,
        l2=1.0,
        min_child_weight=1.0,
    )


@dataclass(frozen=True)
class AdaBoost:
    """Hyperparameters for AdaBoost with Gini decision stumps, weighted by ``alpha = rate * ln((1 - error) / error)``.

    The model's log-odds are the sum of the stump outputs: ``alpha`` for class 1 and ``-alpha`` for class 0.
    """

    trees: int = 200
    rate: float = 1.0


def fit_boosters(
    data: TrainingSet, fits: Sequence[tuple[Boosting | AdaBoost, Collection[int]]]
) -> list[TreeModel]:
    """Fit one model per ``(settings, held-out folds)`` pair, sharing each pass over the data."""
    cuts = _CutSums(data.bin_counts)
    booster_classes = {Boosting: _GradientBooster, AdaBoost: _AdaBooster}
    boosters = [
        booster_classes[type(settings)](
            settings, held_out, model_id, cuts, data.binned.class_sizes(held_out)
        )
        for model_id, (settings, held_out) in enumerate(fits)
    ]
    finished = [booster.hand_over() for booster in boosters]
    with closing(_with_margins(data.binned, boosters, finished, cuts)) as passes:
        for blocks, active_boosters in passes:
            blocks.advance(active_boosters)
    finished = [
        Trees.concatenate([trees, booster.hand_over()])
        for trees, booster in zip(finished, boosters)
    ]
    return [
        TreeModel("boosting", data.unbin(trees), booster.intercept)
        for booster, trees in zip(boosters, finished)
    ]


def _with_margins(
    binned: Blocks, boosters: Sequence[_Booster], finished: list[Trees], cuts: _CutSums
) -> Iterator[tuple[Blocks, list[_Booster]]]:
    """Yield the blocks (with cached joint bins, margins and subsamples) and the active boosters for each pass.

    Trees are appended to ``finished`` in place as they are added to the cached margins.
    """
    base_blocks = blocks = binned.with_state(
        lambda block: (cuts.joint_bins(block.values), {})
    )
    cached_blocks, passes = [], 0
    try:
        while active_boosters := [booster for booster in boosters if not booster.done]:
            if passes % PASSES_PER_REFRESH == 0:
                added = {
                    booster.number: booster.hand_over() for booster in active_boosters
                }
                for model_id, trees in added.items():
                    finished[model_id] = Trees.concatenate([finished[model_id], trees])
                if passes % (PASSES_PER_REFRESH * _MAX_CHAINED_REFRESHES) == 0:
                    blocks, added = base_blocks, {
                        model_id: finished[model_id] for model_id in added
                    }
                samples = [
                    sample
                    for booster in active_boosters
                    for sample in booster.draws_within(PASSES_PER_REFRESH)
                ]
                blocks = blocks.with_state(
                    partial(_refresh_block_state, cuts, added, samples)
                )
                cached_blocks.append(blocks)
            yield blocks, active_boosters
            passes += 1
            if len(cached_blocks) > 1:
                cached_blocks.pop(0).release()
    finally:
        for blocks in (*reversed(cached_blocks), base_blocks):
            blocks.release()


def _refresh_block_state(
    cuts: _CutSums,
    added: dict[int, Trees],
    draws: Sequence[_RowSubsample],
    block: Block,
) -> tuple[list[_JointBins], dict[int | _RowSubsample, np.ndarray | bytes]]:
    """Return the block's joint bins and a new cache of margins by model number and packed row counts by subsample."""
    (joint_bins, cache), zeros, bitmaps = (
        block.state,
        np.zeros(len(block.label)),
        cuts.bits(block),
    )
    new_cache = {
        model: cuts.routes(trees).add_to(cache.get(model, zeros), bitmaps)
        for model, trees in added.items()
    }
    remaining_bytes = _DRAW_ROOM * len(added) * zeros.nbytes
    for sample in draws:
        packed = cache.get(sample) or sample.packed(block)
        remaining_bytes -= len(packed)
        if remaining_bytes < 0:
            break
        new_cache[sample] = packed
    return joint_bins, new_cache


class _RowSubsample(NamedTuple):
    """A seeded random subsample of the training rows for one tree."""

    seed: int
    tree_no: int
    share: float
    held_out: frozenset[int]

    def packed(self, block: Block) -> bytes:
        """Sample the block and encode it as the sampled counts of multi-row cells, then a bitmap of sampled cells."""
        rng = np.random.default_rng([self.seed, 1, self.tree_no, block.number])
        train_counts = block.shared(_training_rows, self.held_out)
        row_counts = np.zeros_like(train_counts)
        train_cells = block.shared(_training_cells, self.held_out)
        row_counts[train_cells] = subsample(
            rng, take_unchecked(train_counts, train_cells), self.share
        )
        return (
            row_counts[block.shared(_repeated_cells)].tobytes()
            + np.packbits(row_counts > 0).tobytes()
        )

    def rows(self, block: Block) -> np.ndarray:
        """Return the sampled row count of each cell, recomputing the sample on a cache miss."""
        (_, cache), repeated_cells = block.state, block.shared(_repeated_cells)
        packed = cache.get(self) or self.packed(block)
        counts = np.frombuffer(
            packed,
            block.shared(_training_rows, self.held_out).dtype,
            len(repeated_cells),
        )
        is_sampled = np.unpackbits(
            np.frombuffer(packed, np.uint8, offset=counts.nbytes),
            count=len(block.label),
        )
        row_counts = is_sampled.astype(counts.dtype, copy=False)
        row_counts[repeated_cells] = counts
        return row_counts


def _training_rows(block: Block, held_out: frozenset[int]) -> np.ndarray:
    """Return each cell's row count, or zero if it is held out, in the smallest signed dtype that fits."""
    return block.count.astype(
        np.min_scalar_type(-1 - block.count.max())
    ) * block.in_training(held_out)


def _training_cells(block: Block, held_out: frozenset[int]) -> np.ndarray:
    return np.flatnonzero(block.in_training(held_out))


def _repeated_cells(block: Block) -> np.ndarray:
    return np.flatnonzero(block.count > 1)


def _loss_slopes(block: Block) -> np.ndarray:
    """Return the derivative of the log of each cell's exponential loss with respect to its log-odds."""
    return 0.5 - block.label


class _JointBins(NamedTuple):
    """A block's feature group: each cell's joint bin (``combination``) and which bins are left of each of ``cuts``."""

    combination: np.ndarray
    cuts: np.ndarray
    is_left: np.ndarray


def _joint_bins(block: Block) -> list[_JointBins]:
    """Cast the block's joint bins from their compact cached dtypes to the dtypes used for aggregation."""
    groups, _ = block.state
    return [
        _JointBins(
            group.combination.astype(np.intp), group.cuts, group.is_left.astype(float)
        )
        for group in groups
    ]


def _joint_bins_by_class(block: Block) -> list[np.ndarray]:
    """Return each cell's joint bin per feature group, with class 1 bins offset to follow class 0 bins."""
    return [
        group.combination + len(group.is_left) * block.label.astype(np.intp)
        for group in block.shared(_joint_bins)
    ]


class _CutSums:
    """Aggregates per-cell statistics to the left of each candidate split.

    Most features are binary, and many are interdependent. Building a joint histogram over the observed bin
    combinations and then marginalising it is much faster than building one histogram per feature.
    """

    def __init__(self, bin_counts: np.ndarray) -> None:
        self.bin_counts = bin_counts
        self.feature = np.arange(len(bin_counts)).repeat(bin_counts - 1)
        self.bin = np.concatenate([np.arange(num_bins - 1) for num_bins in bin_counts])

    def bits(self, block: Block) -> SplitBitmaps:
        """Return bitmaps marking which side of each split the block's cells fall on."""
        return SplitBitmaps(block.values, self.feature, self.bin)

    def routes(self, trees: Trees) -> TreeRouter:
        """Build a router for trees that use these candidate splits."""
        return TreeRouter(
            trees, self.feature.searchsorted(np.arange(len(self.bin_counts)))
        )

    def joint_bins(self, values: np.ndarray) -> list[_JointBins]:
        """Greedily add each feature to the group whose bin count grows by the smallest factor, within the limit."""
        groups = []
        empty_group = ([], np.zeros(values.shape[1], np.uint16), 1)
        for feature, num_bins in enumerate(self.bin_counts.tolist()):
            candidates = []
            column = values[feature].astype(np.uint16)
            for idx, (features, combination, size) in enumerate([*groups, empty_group]):
                codes = combination * num_bins + column
                observed = np.bincount(codes) > 0
                if observed.sum() <= _JOINT_BINS:
                    candidates.append(
                        (
                            observed.sum() / size,
                            idx,
                            [*features, feature],
                            codes,
                            observed,
                        )
                    )
            _, idx, features, codes, observed = min(candidates)
            groups[idx : idx + 1] = [
                (
                    features,
                    (observed.cumsum() - 1).astype(np.uint16).take(codes),
                    observed.sum(),
                )
            ]
        return [self._describe(values, *group) for group in groups]

    def _describe(
        self,
        values: np.ndarray,
        features: list[int],
        combination: np.ndarray,
        size: int,
    ) -> _JointBins:
        example_cells = np.zeros(size, np.intp)
        cuts = np.flatnonzero(np.isin(self.feature, features))
        example_cells[combination] = np.arange(len(combination))
        is_left = values[self.feature[cuts], example_cells[:, None]] <= self.bin[cuts]
        return _JointBins(combination.astype(np.uint8), cuts, is_left)

    def sum(
        self,
        block: Block,
        cells: Rows,
        slots: np.ndarray,
        slot_count: int,
        statistics: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Return left-side sums with shape (statistics, slots, splits + 1); the last entry is the slot total."""
        result = np.empty((len(statistics) * slot_count, len(self.bin) + 1))
        for combination, cuts, is_left in block.shared(_joint_bins):
            indices = (
                take_unchecked(combination, cells) + slots * len(is_left)
                if slot_count > 1
                else take_unchecked(combination, cells)
            )
            sums = np.array(
                [
                    np.bincount(indices, statistic, slot_count * len(is_left))
                    for statistic in statistics
                ]
            )
            sums = sums.reshape(-1, len(is_left))
            result[:, cuts] = sums @ is_left
        result[:, -1] = sums.sum(axis=1)
        return result.reshape(len(statistics), slot_count, -1)

    def sum_by_class(self, block: Block, statistic: np.ndarray) -> np.ndarray:
        """Return left-side sums over all cells with shape (classes, splits + 1); the last entry is the class total."""
        result = np.empty((2, len(self.bin) + 1))
        for indices, (_, cuts, is_left) in zip(
            block.shared(_joint_bins_by_class), block.shared(_joint_bins)
        ):
            sums = np.bincount(indices, statistic, 2 * len(is_left)).reshape(2, -1)
            result[:, cuts] = sums @ is_left
        result[:, -1] = sums.sum(axis=1)
        return result

    def count_rows(self, block: Block, held_out: frozenset[int]) -> np.ndarray:
        """Count the training rows to the left of each split, followed by the total."""
        return self.sum_by_class(
            block, block.shared(_training_rows, held_out).astype(float)
        ).sum(axis=0)


class _BestSplits(NamedTuple):
    """The best split of each active leaf (-1 if none), with its left-child and total statistics."""

    cut: np.ndarray
    left: np.ndarray
    total: np.ndarray


class _Booster(ABC):
    """Training state of one model: the current ``tree`` and the ``recent`` trees not yet in the cached margins."""

    intercept = 0.0
    merge = np.add

    def __init__(
        self,
        settings,
        held_out: Collection[int],
        number: int,
        cuts: _CutSums,
        class_sizes: np.ndarray,
    ) -> None:
        self.settings = settings
        self.number = number
        self.cuts = cuts
        self.sizes = class_sizes
        self.held_out = frozenset(held_out)
        # Fixed-point unit. Weight sums never exceed twice the row count, so integer multiples of it add exactly.
        self.unit = 2.0 ** (math.ceil(math.log2(class_sizes.sum())) - 50)
        self.recent = Trees.seedlings(0)
        self.tree, self.tree_no = Trees.seedlings(1), 0
        self.done = not (settings.trees and len(cuts.bin))
        # The leaves to aggregate in the next pass, the previous level's sums, and which of its leaves were split.
        self.measured = self.tree.roots
        self.sums = None
        self.was_split = None
        # Routers for the recent trees and the current tree, built lazily on each task's first block.
        self.routes: tuple[TreeRouter, TreeRouter] | None = None

    def __getstate__(self) -> dict:
        """Exclude the previous level's sums when pickling, since tasks do not need them."""
        return {**vars(self), "sums": None}

    @property
    def measurement_bytes(self) -> int:
        return 24 * (len(self.cuts.bin) + 1) * len(self.measured)

    def hand_over(self) -> Trees:
        """Return and clear the recent trees, which are then assumed to be included in the cached margins."""
        trees, self.recent, self.routes = self.recent, Trees.seedlings(0), None
        return trees

    def draws_within(self, passes: int) -> list[_RowSubsample]:
        """Return the subsamples needed for the next ``passes`` passes, assuming every tree reaches maximum depth."""
        return []

    def _routes(self) -> tuple[TreeRouter, TreeRouter]:
        self.routes = self.routes or (
            self.cuts.routes(self.recent),
            self.cuts.routes(self.tree),
        )
        return self.routes

    def _margins(self, block: Block, cells: Rows = ALL_ROWS) -> np.ndarray:
        """Return the total log-odds contribution of all completed trees for ``cells``."""
        (_, cache), (recent_router, _) = block.state, self._routes()
        return recent_router.add_to(
            cache[self.number], block.shared(self.cuts.bits), cells
        )

    def decide(self, total: np.ndarray) -> np.ndarray:
        """Return the aggregated sums unchanged, since the next level also needs them."""
        return total

    def apply(self, sums: np.ndarray) -> None:
        self.sums, self.routes = (
            self._of_all_leaves(sums) if self.tree.depth else sums
        ), None
        left = self.sums[:, :, :-1] * self.unit
        total = self.sums[:, :, -1:] * self.unit
        gain = self._gain(left, total - left, total)
        leaves = np.arange(len(gain))
        best = gain.argmax(axis=1)
        self._take(
            _BestSplits(
                np.where(np.isfinite(gain[leaves, best]), best, -1),
                left[:, leaves, best],
                total[:, :, 0],
            )
        )

    def _of_all_leaves(self, sums: np.ndarray) -> np.ndarray:
        """Return the sums of all leaves in node order, deriving the measured leaves' siblings by subtraction."""
        children = (self.sums[:, self.was_split] - sums).repeat(2, axis=1)
        children[:, self.measured - len(self.tree.left)] = sums
        return np.hstack([self.sums[:, ~self.was_split], children])

    def _grow(self, splits: _BestSplits) -> np.ndarray:
        """Apply the splits to the current tree and return the statistics of its resulting leaves in node order."""
        has_split = splits.cut >= 0
        cut = splits.cut[has_split]
        left = splits.left[:, has_split]
        total = splits.total[:, has_split]
        parents = np.flatnonzero(self.tree.is_leaf)[has_split]
        children = self.tree.split(parents, self.cuts.feature[cut], self.cuts.bin[cut])
        self.measured, self.was_split = children + (2 * left[2] > total[2]), has_split
        return np.hstack(
            [
                splits.total[:, ~has_split],
                np.dstack([left, total - left]).reshape(len(total), -1),
            ]
        )

    def _finish_tree(self, values: np.ndarray, covers: np.ndarray) -> None:
        tree = self.tree
        tree.value[tree.is_leaf], tree.cover[tree.is_leaf] = values, covers
        tree.fold_up(tree.cover, np.add)
        self.recent = Trees.concatenate([self.recent, tree])
        self.tree, self.tree_no = Trees.seedlings(1), self.tree_no + 1
        self.measured, self.done = self.tree.roots, self.tree_no == self.settings.trees

    @abstractmethod
    def measure(self, block: Block) -> np.ndarray:
        """Return three fixed-point sums per measured leaf and split; the third is the row count."""

    @abstractmethod
    def _gain(
        self, left: np.ndarray, right: np.ndarray, total: np.ndarray
    ) -> np.ndarray:
        """Return split gains with shape (leaves, splits), using ``-inf`` for invalid splits."""

    @abstractmethod
    def _take(self, splits: _BestSplits) -> None:
        """Grow the current tree by one level, and start a new tree if it is complete."""


class _GradientBooster(_Booster):
    @property
    def intercept(self) -> float:
        return (
            0.0
            if self.settings.weigh_positives
            else math.log(self.sizes[1] / self.sizes[0])
        )

    def draws_within(self, passes: int) -> list[_RowSubsample]:
        if self.settings.row_share >= 1:
            return []
        num_trees = math.ceil((self.tree.depth + passes) / max(self.settings.depth, 1))
        return [
            self._draw(tree_no)
            for tree_no in range(self.tree_no, self.settings.trees)[:num_trees]
        ]

    def _draw(self, tree_no: int) -> _RowSubsample:
        return _RowSubsample(
            self.settings.seed, tree_no, self.settings.row_share, self.held_out
        )

    def measure(self, block: Block) -> np.ndarray:
        row_counts = self._sample(block)
        cells, slots = self._in_measured_leaves(block, row_counts > 0)
        scaled_counts = take_unchecked(row_counts, cells) * (1 / self.unit)
        derivatives = self._derivatives(
            self.intercept + self._margins(block, cells),
            take_unchecked(block.label, cells),
        )
        cell_stats = [
            *(np.rint(derivative * scaled_counts) for derivative in derivatives),
            scaled_counts,
        ]
        return self.cuts.sum(block, cells, slots, len(self.measured), cell_stats)

    def _sample(self, block: Block) -> np.ndarray:
        """Return the number of rows per cell used to train the current tree."""
        if self.settings.row_share >= 1:
            return block.shared(_training_rows, self.held_out)
        return self._draw(self.tree_no).rows(block)

    def _in_measured_leaves(
        self, block: Block, is_sampled: np.ndarray
    ) -> tuple[Rows, np.ndarray]:
        """Return the sampled cells to aggregate in this pass and their slots (leaf positions in ``self.measured``)."""
        if not self.tree.depth:
            return (
                ALL_ROWS if is_sampled.all() else np.flatnonzero(is_sampled)
            ), np.zeros(1, np.intp)
        (_, current_router), node_to_slot = self._routes(), np.full(
            len(self.tree.left), -1, np.int32
        )
        node_to_slot[self.measured] = np.arange(len(self.measured))
        (slots,) = current_router.look_up(node_to_slot, block.shared(self.cuts.bits))
        cells = np.flatnonzero(is_sampled & (slots >= 0))
        return cells, take_unchecked(slots, cells).astype(np.intp)

    def _derivatives(
        self, log_odds: np.ndarray, label: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the residual (negative gradient) and Hessian for a single row of each cell."""
        prob = sigmoid(log_odds)
        if not self.settings.weigh_positives:
            return label - prob, prob * (1 - prob)
        weight = take_unchecked(np.array([1.0, self.sizes[0] / self.sizes[1]]), label)
        return weight * (label - prob), weight * prob * (1 - prob)

    def _shrunk(self, residual: np.ndarray) -> np.ndarray:
        return residual - residual.clip(-self.settings.l1, self.settings.l1)

    def _gain(
        self, left: np.ndarray, right: np.ndarray, total: np.ndarray
    ) -> np.ndarray:
        settings = self.settings

        def score_node(sums: np.ndarray) -> np.ndarray:
            residual, hessian, row_counts = sums
            weight = hessian if settings.second_order else row_counts
            return self._shrunk(residual) ** 2 / np.maximum(weight + settings.l2, 1e-12)

        gain = score_node(left) + score_node(right) - score_node(total)
        _, hessian, row_counts = np.minimum(left, right)
        is_valid = (row_counts >= settings.min_leaf) & (
            hessian >= settings.min_child_weight
        )
        is_valid &= (total[2] >= settings.min_split) & (
            gain > settings.split_penalty + 1e-12
        )
        if settings.feature_share < 1:
            ranks = np.random.default_rng([settings.seed, 2, self.tree_no]).permutation(
                len(self.cuts.bin_counts)
            )
            is_valid &= ranks[self.cuts.feature] < max(
                1, round(settings.feature_share * len(ranks))
            )
        return np.where(is_valid, gain, -np.inf)

    def _take(self, splits: _BestSplits) -> None:
        residual, hessian, row_counts = self._grow(splits)
        if self.tree.depth >= self.settings.depth or (splits.cut < 0).all():
            step = self._shrunk(residual) / np.maximum(
                hessian + self.settings.l2, 1e-12
            )
            self._finish_tree(self.settings.rate * step, row_counts)


class _AdaBooster(_Booster):
    # Normalises the weights to sum to the row count, preserving fixed-point precision as the loss decreases.
    log_scale = 0.0

    def measure(self, block: Block) -> np.ndarray:
        """Sum per-class weights and row counts. There is no subsampling, so models on a fold share the row counts."""
        weight = np.exp(
            np.minimum(
                self._margins(block) * block.shared(_loss_slopes) + self.log_scale, 100
            )
        )
        weight *= block.shared(_training_rows, self.held_out) * (1 / self.unit)
        scaled_counts = block.shared(self.cuts.count_rows, self.held_out) * (
            1 / self.unit
        )
        return np.vstack(
            [self.cuts.sum_by_class(block, np.rint(weight, out=weight)), scaled_counts]
        )[:, None]

    def _gain(
        self, left: np.ndarray, right: np.ndarray, total: np.ndarray
    ) -> np.ndarray:
        def impurity(sums: np.ndarray) -> np.ndarray:
            return sums[0] * sums[1] / np.maximum(sums[0] + sums[1], 1e-300)

        return np.where(
            np.minimum(left[2], right[2]) > 0,
            -impurity(left) - impurity(right),
            -np.inf,
        )

    def _take(self, splits: _BestSplits) -> None:
        neg_weight, pos_weight, row_counts = self._grow(splits)
        error = (
            np.minimum(neg_weight, pos_weight).sum() / (neg_weight + pos_weight).sum()
        )
        if splits.cut[0] < 0 or not 0 < error < 0.5:
            self.done = True
            return
        alpha = self.settings.rate * math.log((1 - error) / error)
        self._finish_tree(np.where(pos_weight > neg_weight, alpha, -alpha), row_counts)
        self.log_scale -= math.log(
            error * math.exp(alpha / 2) + (1 - error) * math.exp(-alpha / 2)
        )
