"""Training data that is prepared once and reused across fits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.features import bin_number
from holdfast.functions.sql import (
    quote_identifier,
    quote_identifiers,
    to_aliased_columns,
)
from holdfast.learning.blocks import Blocks
from holdfast.models.trees import Trees
from holdfast.operators.ordering import cumulative_value_counts
from holdfast.operators.reshape import stack
from holdfast.operators.splitting import assign_shuffled_folds
from holdfast.session import RunOnce

FOLD = "fold_no"
# A part is the unit a fit holds out: a whole fold, or one (outer fold, inner fold) pair in a nested set.
PART = "_part_no"


class TrainingSet:
    """Training rows with a unique key, a 0/1 label and numeric features without missing values.

    With ``folds``, rows are assigned to shuffled stratified folds for cross-validation. ``nested`` adds the same
    number of inner folds for nested cross-validation. For trees, each feature is discretised into at most ``max_bins``
    bins of roughly equal frequency. Use it as a context manager to release the cached blocks.

    With ``merge=False``, the exact values are packed within their existing partitions. This avoids two shuffles, which
    cost far more than the few passes of a logistic fit, but the coefficients' last digits may depend on partitioning.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        label: str,
        features: Sequence[str],
        folds: int = 0,
        max_bins: int = 32,
        nested: bool = False,
        merge: bool = True,
    ) -> None:
        if not 2 <= max_bins <= 128 or not 0 <= folds <= 128:
            raise ValueError("max_bins must be from 2 to 128, and folds at most 128")
        self.rows = rows
        self._inner = folds if nested else 1
        if folds:
            assigned_df = assign_shuffled_folds(
                rows, key, label, folds * self._inner, name=PART
            )
            self.rows = assigned_df.withColumn(
                FOLD, F.expr(f"int({PART} DIV {self._inner})")
            )
        self.key = key
        self.label = label
        self.features = list(features)
        self.folds = range(folds)
        self._max_bins, self._merge = max_bins, merge
        self._cuts, self._exact, self._binned = (
            RunOnce(self._find_cuts),
            RunOnce(self._pack_values),
            RunOnce(self._pack_bins),
        )

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_) -> None:
        for blocks in filter(None, (self._exact.result, self._binned.result)):
            blocks.release()

    @property
    def cuts(self) -> list[np.ndarray]:
        """Each feature's candidate split thresholds: midpoints between adjacent values at its exact quantiles."""
        return self._cuts()

    @property
    def exact(self) -> Blocks:
        """Blocks of unbinned feature values."""
        return self._exact()

    @property
    def binned(self) -> Blocks:
        """Blocks of bin indices."""
        return self._binned()

    @property
    def bin_counts(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array([len(thresholds) + 1 for thresholds in self.cuts])

    def folds_within(
        self, held_out: frozenset[int] = frozenset()
    ) -> list[frozenset[int]]:
        """Return the parts of each outer fold or, given ``held_out``, of each inner fold of the remaining rows."""
        parts = [
            part
            for part in range(len(self.folds) * self._inner)
            if part not in held_out
        ]
        if not held_out:
            return [
                frozenset(part for part in parts if part // self._inner == fold)
                for fold in self.folds
            ]
        if self._inner == 1:
            raise ValueError("folds within folds need a nested training set")
        return [
            frozenset(part for part in parts if part % self._inner == fold)
            for fold in self.folds
        ]

    def unbin(self, trees: Trees) -> Trees:
        """Convert the trees' split thresholds from bin indices to feature values, in place."""
        is_internal = ~trees.is_leaf
        split_offsets = np.cumsum(self.bin_counts - 1) - (self.bin_counts - 1)
        trees.cut[is_internal] = np.concatenate(self.cuts)[
            split_offsets[trees.feature[is_internal]]
            + trees.cut[is_internal].astype(np.intp)
        ]
        return trees

    def _find_cuts(self) -> list[np.ndarray]:
        feature_exprs = {
            str(index): f"double({name})"
            for index, name in enumerate(quote_identifiers(self.features))
        }
        ranked_df = cumulative_value_counts(
            stack(self.rows, feature_exprs, "feature", "x"),
            ["feature"],
            "x",
            {"place": "1"},
        )
        quantile_bin = f"{self._max_bins} * (seen - row_count) DIV seen_total"
        bins = ranked_df.groupBy(
            "feature",
            *to_aliased_columns(
                bin=f"IF(place_total <= {self._max_bins}, place, {quantile_bin})"
            ),
        )
        bin_ranges = [[] for _ in self.features]
        for row in bins.agg(
            *to_aliased_columns(low="min(value)", high="max(value)")
        ).collect():
            bin_ranges[int(row.feature)].append((row.low, row.high))

        def compute_thresholds(ranges: list[tuple[float, float]]) -> np.ndarray:
            lows, highs = np.array(sorted(ranges)).reshape(-1, 2).T
            midpoints = highs[:-1] / 2 + lows[1:] / 2
            return np.where(midpoints < lows[1:], midpoints, highs[:-1])

        return [compute_thresholds(ranges) for ranges in bin_ranges]

    def _pack_values(self) -> Blocks:
        feature_exprs = [f"double({name})" for name in quote_identifiers(self.features)]
        return self._pack(
            feature_exprs, Blocks.pack if self._merge else Blocks.in_place
        )

    def _pack_bins(self) -> Blocks:
        feature_exprs = [
            bin_number(*feature)
            for feature in zip(quote_identifiers(self.features), self.cuts)
        ]
        return self._pack(
            feature_exprs, partial(Blocks.pack, bins=self.bin_counts.tolist())
        )

    def _pack(
        self, feature_exprs: Sequence[str], pack_fn: Callable[..., Blocks]
    ) -> Blocks:
        return pack_fn(
            self.rows,
            feature_exprs,
            quote_identifier(self.label),
            PART if self.folds else "0",
        )
